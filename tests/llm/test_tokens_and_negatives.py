"""Trie encoding, token alignment and hard negatives against the tokenizers' own libraries and brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagestream.llm import hard_negatives, token_alignment, trie_bpe
from tests.llm.test_corpus_operators import documents, prose

RANDOM = random.Random(11)
# Made-up texts: nulls, special strings, white space, scripts, one very long word, and repeats.
TEXTS = [None, "", " ", "<|endoftext|> x<|endoftext|>", "</s><s> a", "we'll  they'd\t\n\n  end ", "漢字かなéß" * 30, "ab" * 3000, "▁under", "\x00\x1f\x85 ՘ 😀", prose(60), prose(60) * 4, "twice", "twice"]


def test_trie_encoding_equals_the_tokenizer(spark):
    path = trie_bpe.model_file()
    own = Tokenizer.from_file(path)
    rows = trie_bpe.decode(trie_bpe.encode(documents(spark, TEXTS), path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = own.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (len(want), want)
        assert r.decoded == own.decode(want, skip_special_tokens=False)
    assert trie_bpe.encode(documents(spark, TEXTS).limit(0), path).count() == 0


def test_trie_encoding_of_random_words_with_a_trie_that_is_often_renewed(monkeypatch):
    monkeypatch.setattr(trie_bpe, "KNOWN_WORDS", 50)
    own, mine = Tokenizer.from_file(trie_bpe.model_file()), trie_bpe.TrieEncoder(trie_bpe.model_file())
    for n in range(1500):
        text = "".join(RANDOM.choices(["the", " ", "in", "g", "a", "aa", "é", "er", "\n", "0", "'s", "漢"], k=n % 40))
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == own.encode(text).ids


def test_incomplete_characters_decode_to_replacement_characters(spark):
    path = trie_bpe.model_file()
    ids = Tokenizer.from_file(path).encode("漢").ids[:1]
    rows = spark.createDataFrame([(1, 1, np.array(ids, "<u4").tobytes())], trie_bpe.IDS)
    assert trie_bpe.decode(rows, path).first().decoded == Tokenizer.from_file(path).decode(ids)


def ends(tokens: list[bytes]) -> dict[int, int]:
    return {int(end): k for k, end in enumerate(np.cumsum([len(t) for t in tokens]))}


def test_alignment_equals_comparing_every_token_pair(spark):
    paths = trie_bpe.model_file(), trie_bpe.model_file(name=token_alignment.PIECES)
    tools, own = token_alignment.aligner(*paths), Tokenizer.from_file(paths[0])
    own.encode_special_tokens = True
    aligned = token_alignment.align_tokens(documents(spark, TEXTS), *paths)
    rows = {r.doc_id: r for r in aligned.collect()}
    links, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = own.encode(f" {text}").ids, tools.second.encode(text or "")
        parts = [[tools.bytes[side][k] for k in ids] for side, ids in enumerate((a, b))]
        if not text or b"".join(parts[1]) != f" {text}".encode():
            assert tuple(rows[i])[1:] == (0, 0, 0, "", [])
            continue
        end_a, end_b = map(ends, parts)
        common = sorted(end_a.keys() & end_b.keys())
        links[i] = [(a[end_a[e]], b[end_b[e]]) for e in common]
        counts.update(links[i])
        cut_a, cut_b = ([-1, *(side[e] for e in common)] for side in (end_a, end_b))
        groups = [",".join(map(str, a[p + 1:q + 1])) + "|" + ",".join(map(str, b[r + 1:s + 1])) for p, q, r, s in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])]
        assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (len(a), len(b), ";".join(groups))
        assert Counter({(x.a, x.b): x.n for x in rows[i].links}) == Counter(links[i])
        if len(a) < 200:
            span = lambda side: [(e - len(t), e) for e, t in zip(np.cumsum([len(t) for t in parts[side]]), parts[side])]
            assert rows[i].n_overlaps == sum(p < s and r < q for p, q in span(0) for r, s in span(1))
    assert 4 not in links or rows[4].n_a > 0
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = {(i, len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for i, pairs in links.items()}
    assert {tuple(r) for r in token_alignment.rate_links(aligned).collect()} == want


def test_link_ratings_do_not_depend_on_the_join(spark, monkeypatch):
    paths = trie_bpe.model_file(), trie_bpe.model_file(name=token_alignment.PIECES)
    aligned = token_alignment.align_tokens(documents(spark, TEXTS), *paths)
    few = {tuple(r) for r in token_alignment.rate_links(aligned).collect()}
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert {tuple(r) for r in token_alignment.rate_links(aligned).collect()} == few
    assert token_alignment.rate_links(aligned.limit(0)).count() == 0


def brute_force(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    rows = [r for r in rows if None not in r]
    want = set()
    for anchor, label, v in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            want |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fitting)}
    return want


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = [(i, i % 4, [RANDOM.randint(-9, 9) + 4 * (k == i % 5) for k in range(19)] if i % 9 else [2] * 19) for i in range(400)]
    rows += [(1000, None, [1] * 19), (1005, 1, None), (1010, 77, [1] * 19)]
    for scale in (1, 10**8):  # sums held as floats and as 64-bit integers
        table = [(i, label, v and [x * scale for x in v]) for i, label, v in rows]
        found = hard_negatives.mine_hard_negatives(spark.createDataFrame(table, "vec_id long, label long, v array<long>"), F.col("vec_id") % 5 == 0, 3, 2)
        assert {tuple(r) for r in found.collect()} == brute_force(table, 5, 3, 2)
    empty = spark.createDataFrame([], "vec_id long, label long, v array<long>")
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0


def test_later_dimensions_are_read_for_fewer_candidates(spark):
    rows = [(i, 0, [1000 - i, 500, *RANDOM.choices(range(-3, 4), k=30)]) for i in range(500)]
    block = hard_negatives.VerticalBlock(spark.createDataFrame(rows, "vec_id long, label long, v array<long>").toArrow(), 32)
    left = []
    def watched(low, high, needed=hard_negatives.among_highest(5)):
        left.append(len(low))
        return needed(low, high)
    places, _ = block.scan(np.array(rows[0][2]), block.ids != 0, watched)
    assert left[0] == 499 and left[1] < 100 and set(places) >= {1, 2, 3, 4, 5}
