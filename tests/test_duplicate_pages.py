"""Titles that readers take for the same, and the pages that share them; all titles are made up."""

from __future__ import annotations

import pytest

from pagestream import jobs
from pagestream.operators.duplicates import duplicate_candidates, title_key


@pytest.mark.parametrize("one,other", [
    ("Café_au_lait", "CAFÉ  au Lait "), ("Straße", "STRASSE"), ("İstanbul", "istanbul"), ("_a__b_", "A B"), ("ΣΊΣΥΦΟΣ", "σισυφος"), ("ạ́", "ạ")])
def test_titles_that_match(one, other):
    assert title_key(one) == title_key(other)


@pytest.mark.parametrize("one,other", [("a-b", "a b"), ("ﬁ x", "f x"), ("a", "а"), ("x²", "x2"), ("", "_a")])
def test_titles_that_differ(one, other):
    assert title_key(one) != title_key(other)


def test_only_younger_pages_of_the_same_domain_are_listed(spark):
    rows = [("a", 3, "Été"), ("a", 1, "ete"), ("a", 2, "ETE_"), ("A", 9, "ete"), ("b", 4, "ete"), ("a", 5, "other"), ("c", 6, ""), ("c", 7, "_")]
    found = duplicate_candidates(spark.createDataFrame(rows, "domain string, page_id long, page_title string"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, "ETE_", 1, "ete"), ("a", 3, "Été", 1, "ete"), ("c", 7, "_", 6, "")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_of_the_whole_archive(spark, data_root, folder):
    base, groups = f"{data_root}/{folder}", {}
    pages = [tuple(r)[:3] for r in jobs.page_store_upsert(spark, base).collect()]
    for page_id, domain, title in pages:
        groups.setdefault((domain, title_key(title)), []).append((page_id, title))
    want = {(domain, page_id, title, *min(group)) for (domain, _), group in groups.items() for page_id, title in group if page_id != min(group)[0]}
    assert {tuple(r) for r in jobs.duplicate_page_candidates(spark, base).collect()} == want and want
