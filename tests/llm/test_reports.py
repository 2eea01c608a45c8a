"""The reports over a folder of tables and the whole pipeline, against plain code on small tables."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib

import pytest
from pagestream.llm import byte_bpe, decontamination, near_duplicates, personal_data, pivot_search, token_rollup, toxicity
from tests.llm.test_corpus_operators import personal_spans

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 8))) for _ in range(900)]
prose = lambda n: " ".join(RANDOM.choices(WORDS, k=n))
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()

PASSAGE = prose(30)
LONG = prose(80)
# Made up for the test: "zork" is the insult that labels mark, addresses and numbers belong to nobody.
TEXTS = [prose(50) + (" zork " if i % 4 == 1 else " ") + prose(20) for i in range(240)]
TEXTS[0], TEXTS[2], TEXTS[4] = LONG, LONG, LONG.rsplit(" ", 3)[0] + " Changed"
TEXTS[6], TEXTS[8] = f"{TEXTS[6]} {PASSAGE.upper()} {prose(15)}", PASSAGE
TEXTS[10], TEXTS[12], TEXTS[14] = None, "", "mail q@w.example, a@b.c@d.e, 10.1.2.3 or +1 (132) 555-1352; card 4111 1111 1111 1111 é漢字"
TEXTS[16] = "few words"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    vectors = [(i, [RANDOM.uniform(-1, 1) for _ in range(6)], i % 3) for i in range(130)] + [(140, None, 1), (160, [float("nan")] * 6, 1), (180, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1)]
    tables = {
        "documents": ([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 5, int(i % 4 == 1)) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE), (2, "Few, words!"), (3, None), (4, prose(12))], "item_id long, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
        "pages": ([(1, "http://a.example/", f"<p>{prose(30)}</p>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == len(TEXTS)
    return rows


def test_personal_data_report(spark, folder):
    for i, row in by_id(personal_data.personal_data_report(spark, folder)).items():
        spans = personal_spans(TEXTS[i])
        assert row.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]


def test_token_digests(spark, folder):
    encoding = byte_bpe.encoding(byte_bpe.rank_file())
    for i, row in by_id(byte_bpe.token_digests(spark, folder)).items():
        ids = encoding.encode_ordinary(TEXTS[i] or "")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(TEXTS[i] or ""))


def test_token_totals(spark, folder):
    encoding, expected = byte_bpe.encoding(byte_bpe.rank_file()), {"s0": 0, "s1": 0}
    for i, text in enumerate(TEXTS):
        expected[f"s{i % 2}"] += len(encoding.encode_ordinary(text or "")) if i % 5 else 0
    assert {r.source: r.tokens for r in token_rollup.token_totals(spark, folder).collect()} == expected


def test_toxicity_report(spark, folder):
    rows = by_id(toxicity.toxicity_report(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for i, r in rows.items())
    assert sum(r.predicted != (i % 4 == 1) for i, r in rows.items() if r.held_out) <= 2


def test_near_duplicate_report(spark, folder):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = by_id(near_duplicates.near_duplicate_report(spark, folder))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    assert group[4] == group[2] == 0


def test_contamination_report(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    for i, row in by_id(decontamination.contamination_report(spark, folder)).items():
        text, hit, found = words(TEXTS[i]), set(), set()
        for item, own in items.items():
            size = min(len(own), 10)
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(text) - size + 1):
                if tuple(text[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(text), len(hit), len(found), bool(hit))
        assert row.items_sha256 == sha(",".join(sorted(map(str, found))))


def test_embedding_neighbours(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 130").collect()
    steps = {r.vec_id: [int(x * 64 // 1) for x in r.embedding] for r in rows}
    expected = []
    for query in range(0, 130, 20):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], v)), other) for other, v in steps.items() if other != query)
        expected += [(query, rank, other, -score) for rank, (score, other) in enumerate(scores[:20], 1)]
    found = pivot_search.embedding_neighbours(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == expected
