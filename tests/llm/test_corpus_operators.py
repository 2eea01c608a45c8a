"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagestream.llm import (
    byte_bpe, chat_format, decontamination, language_id, near_duplicates, personal_data, pivot_search, token_rollup, toxicity)
from pagestream.session import new_run_dir

DOCUMENT = "doc_id long, text string, lang string, source string, a string, id long"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdeéß漢", k=RANDOM.randint(1, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def documents(spark, texts):
    """Rows with clashing extra columns."""
    return spark.createDataFrame([(i, t, "en", "s", "x", -i) for i, t in enumerate(texts)], DOCUMENT)


#: Patterns of the kinds that results count, tried at every place of a text.
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def personal_spans(text):
    return [(k, *m.span()) for k, pattern in PERSONAL.items() for m in re.finditer(pattern, text or "") if personal_data.valid(k, m.group())]


def test_personal_data_in_random_characters():
    for _ in range(5000):
        text = "".join(RANDOM.choices("ab1.2_@@.-+% é", k=RANDOM.randint(1, 40)))
        assert [s for s in personal_data.spans_of(text) if s[0] in PERSONAL] == personal_spans(text)


@pytest.mark.parametrize("scan, text", [
    (personal_data.spans_of, "1" * 1_000_000), (personal_data.spans_of, "a" * 1_000_000 + "@b"), (personal_data.spans_of, "+1(" * 300_000),
    (language_id.visible_text, "<!--" * 100_000), (language_id.visible_text, "<script " * 100_000 + ">"), (language_id.declared_language, "<html lang " * 100_000)],
    ids=["digits", "name", "plus", "comments", "scripts", "roots"])
def test_very_long_runs_take_seconds(scan, text):
    began = time.process_time()
    assert not scan(text) or scan is language_id.visible_text
    assert time.process_time() - began < 20


def test_personal_data_matches_whole_text_patterns(spark):
    # made-up addresses and numbers
    texts = [None, "", "a@b.c@d.e x@@y.org 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112 +1 (132) 555-1352", "see https://x.example/a?b. IBAN DE89 3704 0044 0532 0130 00", "é" * 50 + "q@w.example" * 3, "0" * 5000 + ".1.1.1"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] in PERSONAL] == personal_spans(text)
    assert {s[0] for s in found[4]} >= {"url", "account"}


def test_account_numbers_end_before_the_words_that_follow():
    # made-up numbers
    for text, number in [("IBAN DE89 3704 0044 0532 0130 00 for rent", "DE89 3704 0044 0532 0130 00"), ("account 1234 5678 is closed now", "1234 5678"),
                         ("account 12345678 for 3 months", "12345678"), ("Konto GB29 NWBK 6016 1331 9268 19 of 2 people", "GB29 NWBK 6016 1331 9268 19")]:
        assert [text[a:b] for kind, a, b in personal_data.spans_of(text) if kind == "account"] == [number]
    assert not [s for s in personal_data.spans_of("IBAN DE88 3704 0044 0532 0130 00 for rent") if s[0] == "account"]


def test_token_ids_equal_whole_text_encoding_in_any_chunks(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "OVERLAP", 40)
    texts = [None, "", "a" * 900, " " * 700, "we'll   they'd\t\n\n" * 60, prose(300), "漢字かな" * 200]
    path = byte_bpe.rank_file()
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path, chunk=150), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == byte_bpe.encoding(path).encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_toxicity_on_held_out_documents(spark):
    # made-up insults: "zork" and words that begin with "blim"
    bad = lambda k: RANDOM.choice(["zork", f"blim{VOCABULARY[k]}"])
    texts = [prose(40) + (f" {bad(i)} " if i % 3 == 0 else " ") + prose(20) for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 200").select("doc_id", F.expr("cast(doc_id % 3 = 0 as int)").alias("toxic"))
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    wrong = sum((r.score >= 0.5) != (r.doc_id % 3 == 0) for r in rows if 200 <= r.doc_id < 300)
    assert wrong <= 3
    assert all(0 <= r.score < 0.5 and not r.spans for r in rows if r.doc_id >= 300)
    unlabelled = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count()
    assert unlabelled == len(texts)


def test_marginals_equal_sums_over_all_paths():
    emission, first = np.array([0.3, -1.0, 2.0, 0.5, -0.2]), np.array([True, False, False, True, False])
    step = np.log([[0.7, 0.3], [0.4, 0.6]])
    got = toxicity.marginals(emission, first, step)
    for part in ([0, 1, 2], [3, 4]):
        total, on = 0.0, np.zeros(len(part))
        for path in np.ndindex(*[2] * len(part)):
            weight = np.exp(sum(emission[part] * path) + sum(step[a, b] for a, b in zip(path, path[1:])))
            total, on = total + weight, on + weight * np.array(path)
        assert np.allclose(got[part], on / total)


def test_languages_use_text_markup_and_host(spark):
    german, english = "der die und nicht ein ich haus ", "the and of that house with "
    model = language_id.fit_languages(spark.createDataFrame([(1, german * 20, "de"), (2, english * 20, "en"), (3, None, "fr")], "doc_id long, text string, lang string"))
    pages = [(i, "http://a.example.de/x", f"<html lang='de'><script>the and</script><p>{german}</p>") for i in range(8)]
    pages += [(10, "http://a.example.de/y", "<p></p>"), (11, "http://b.example.com/", f"<html lang='de'><p>{english * 9}"), (12, None, None), (13, "http://[bad", english)]
    rows = {r.page_id: r for r in language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(rows) == len(pages)
    assert (rows[0].lang, rows[10].lang, rows[11].lang, rows[13].lang) == ("de", "de", "en", "en")


def test_text_that_readers_see():
    seen = {"a<!-- b --> c": "a c", "<head>t</head >x<header>y": "x y", "<SCRIPT>a</script>b<script>c": "b c", "1 < 2": "1 < 2", "a<!-- b > c": "a c", "<!-->x": "x", "": ""}
    assert {html: language_id.visible_text(html) for html in seen} == seen
    assert language_id.declared_language("<html class=x><html a lang = 'DE-at'>") == "de"


def test_languages_without_anything_to_learn_from(spark):
    model = language_id.fit_languages(spark.createDataFrame([(1, None, "fr")], "doc_id long, text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>text</p>"), (1, None, None)], "page_id long, url string, html string")
    assert [r.lang for r in language_id.identify_languages(pages, model).collect()] == ["und", "und"]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_top_products_equal_brute_force(spark, n):
    vectors = [(i, [RANDOM.randint(-9, 9) for _ in range(6)] if i % 7 else [3] * 6) for i in range(n)] + [(1000, None)]
    rows = pivot_search.top_products(spark.createDataFrame(vectors, "vec_id long, v array<long>"), F.col("vec_id") % 5 == 0, 4).collect()
    want = set()
    for q, v in vectors[:-1]:
        if q % 5 == 0:
            scored = sorted((-int(np.dot(v, w)), i) for i, w in vectors[:-1] if i != q)[:4]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)}
    assert {tuple(r) for r in rows} == want


def edited(text: str, places: int) -> str:
    words = text.split(" ")
    for _ in range(places):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY)
    return " ".join(words)


def components(sets: list[set], least: int) -> list[int]:
    root = list(range(len(sets)))
    for i, s in enumerate(sets):
        for j in range(i):
            if s and 100 * len(s & sets[j]) >= least * len(s | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [prose(120) for _ in range(12)]
    texts = [None, "", "  ", "One two", "one TWO", *base, *[edited(b, 2) for b in base for _ in range(5)], base[0], base[0].upper().replace("É", "é").replace("SS", "ß")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        n = min(5, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set())
    rows = sorted(near_duplicates.near_duplicate_groups(documents(spark, texts)).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == list(zip(map(len, sets), components(sets, 75)))
    assert near_duplicates.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_every_link_in_a_crowded_bucket_is_found(spark):
    passage = prose(70)
    texts = [f"{passage} {prose(50)}" for _ in range(150)]
    texts += [edited(t, 1) for t in texts[::3]]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split(" ") for t in texts)]
    rows = sorted(near_duplicates.near_duplicate_groups(documents(spark, texts)).collect())
    assert [r.component_id for r in rows] == components(sets, 75)


def test_token_ledger_books_each_batch_once(spark):
    ledger = token_rollup.TokenLedger(spark, new_run_dir(spark, "ledger-test"))
    changes = lambda *rows: spark.createDataFrame(rows, "doc_id long, tokenizer string, source string, lang string, n_tokens long")
    assert ledger.totals().count() == 0
    first = changes((1, "t", "a", "en", 10), (2, "t", "a", None, 5), (2, "t", "a", None, 5), (3, "t", "b", "en", 7))
    assert ledger.commit(1, first) and not ledger.commit(1, first)
    assert ledger.commit(2, changes((1, "t", "b", "en", 12), (3, "t", "b", "en", None), (9, "t", "b", "en", None)))
    assert {tuple(r) for r in ledger.totals().collect()} == {("b", "en", "t", 1, 12), ("a", None, "t", 1, 5)}


def test_token_ledger_with_crashes_and_folded_state(spark, monkeypatch):
    ledger, held = token_rollup.TokenLedger(spark, new_run_dir(spark, "ledger-test"), fold_every=2, buckets=3), {}
    write = token_rollup.write_text_file
    for batch in range(1, 6):
        rows = {RANDOM.randrange(12): (RANDOM.choice("ab"), RANDOM.choice([None, 3, 8])) for _ in range(6)}
        held |= rows
        changes = spark.createDataFrame([(d, "t", s, "en", n) for d, (s, n) in rows.items()], "doc_id long, tokenizer string, source string, lang string, n_tokens long")
        if batch % 2:
            with monkeypatch.context() as crash, pytest.raises(ZeroDivisionError):
                crash.setattr(token_rollup, "write_text_file", lambda *_: 1 / 0)
                ledger.commit(batch, changes)
        assert ledger.commit(batch, changes) and token_rollup.write_text_file is write
        expected = {s: [n for source, n in held.values() if source == s and n] for s in "ab"}
        assert {r.source: (r.documents, r.tokens) for r in ledger.totals().collect()} == {s: (len(n), sum(n)) for s, n in expected.items() if n}
    assert len(ledger.entries.pending()) == 1


def test_chat_round_trip_and_templates_that_rewrite_history(spark):
    # made-up chat turns that hold control strings
    rows = [(1, 1, "assistant", "</s>[INST] \\ok [/INST]"), (1, 0, "user", "<s>[user]"), (2, 0, None, None), (2, 0, "assistant", "x"), (2, 1, "assistant", "y\\")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(chats)).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "<s>[user]"), ("assistant", "</s>[INST] \\ok [/INST]")]
    assert (read[1].loss_text, read[2].loss_text) == ("</s>[INST] \\ok [/INST]", "xy\\")
    last_only = lambda turns: f"{len(turns)}:" + "".join(t for _, t in turns[-1:])
    assert all(r.rewrites_history for r in chat_format.format_conversations(chats, last_only).collect())


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_contamination_equals_brute_force(spark, block):
    items = [prose(25), prose(14), "Only, three words", None, "", prose(11)]
    texts = [None, "", prose(50), f"{prose(9)}. {items[0].upper()}! {prose(9)}", f"{items[1]} {items[1]}", "only THREE... words and only three", items[5], " ".join(items[0].split(" ")[:9])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_contamination(documents(spark, texts), bench, block).collect()
    for r in rows:
        mine, covered, hit = words(texts[r.doc_id]), set(), set()
        for i, item in enumerate(map(words, items)):
            n = min(10, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(mine) - n + 1):
                    if item[a:a + n] == mine[b:b + n]:
                        covered |= set(range(b, b + n))
                        hit.add(i)
        assert (r.n_words, {k for h in r.hits for k in range(h.start, h.end)}, r["items"]) == (len(mine), covered, sorted(hit))
    clean = decontamination.remove_contamination(documents(spark, texts), bench, block)
    assert decontamination.find_contamination(clean, bench).where("size(hits) > 0").count() == 0
    assert {r.doc_id for r in clean.collect()} >= {0, 1, 2, 3, 7}


def test_passages_are_cut_whole_for_any_number_of_blocks(spark):
    item = prose(40)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [item, f"before {item} after", "apart"])
    for block in (5, 1_000_000):
        named = docs.withColumns({name: F.lit("x") for name in ("hits", "clean", "_clean", "_hit_id")})
        kept = decontamination.remove_contamination(named, bench, block)
        assert kept.columns == named.columns
        clean = {r.doc_id: r.text.split() for r in kept.collect()}
        assert clean == {1: ["before", "after"], 2: ["apart"]}


def test_documents_without_an_id_stay(spark):
    # made-up insult: "zork"
    texts = [prose(30) + (" zork " if i % 2 else " ") + prose(9) for i in range(60)]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", F.expr("cast(doc_id % 2 as int)").alias("toxic")))
    unnamed = docs.withColumn("doc_id", F.expr("if(doc_id < 4, null, doc_id)"))
    clean = toxicity.drop_toxic(unnamed, model)
    assert sorted(r.text for r in clean.where("doc_id is null").collect()) == sorted([texts[0], texts[2]])
    assert near_duplicates.drop_near_duplicates(clean).where("doc_id is null").count() == 2
    bench = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    assert decontamination.remove_contamination(clean, bench).where("doc_id is null").count() == 1


def test_one_block_of_windows_is_held_at_a_time(spark, monkeypatch):
    held, hold = [], decontamination._held
    def watched(*block):
        assert not any(os.path.exists(h._path) for h in held)
        held.append(hold(*block))
        return held[-1]
    monkeypatch.setattr(decontamination, "_held", watched)
    bench = spark.createDataFrame([(1, prose(40))], "item_id long, text string")
    assert decontamination.find_contamination(documents(spark, [prose(20)]), bench, 10).count() == 1
    assert len(held) > 1
