"""Erasing users from stored tables, fields of the feed's payloads, and words in new titles."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from pagestream import jobs
from pagestream.operators import profile, tables, trends
from pagestream.plans.erasure import ErasableStore
from pagestream.plans.store import project
from pagestream.schemas import FEED_MESSAGE, PAGE_EVENT
from tests.compare import norm

DAY = dt.datetime(2026, 3, 9, 10)


def multiset(df):
    return collections.Counter(norm(tuple(r)) for r in df.collect())


def event(user, page, title, hours=0, domain="a.example"):
    values = {"domain": domain, "request_id": f"r{user}-{page}-{hours}", "user_id": user, "user_text": f"user {user}", "user_is_bot": False,
              "created_at": DAY + dt.timedelta(hours=hours), "page_title": title, "page_id": page}
    return tuple(values[name] for name in PAGE_EVENT.names)


def ids(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "user_id long")


def test_erased_users_leave_no_row_and_do_not_return(spark, scratch_dir):
    first = [event(1, 10, "Old title"), event(2, 10, "New title", 1), event(2, 11, "Theirs alone", 30), event(3, 12, "Kept", 30)]
    later = [event(2, 13, "Later", 50), event(1, 14, "Later too", 50)]
    store = ErasableStore(spark, scratch_dir)
    store.merge(spark.createDataFrame(first, PAGE_EVENT), "feed", 0)
    store.merge(spark.createDataFrame(later, PAGE_EVENT), "feed", 1)
    changes = {r.table_name: tuple(r)[1:] for r in store.erase(ids(spark, 2, 99, 2**40)).collect()}
    assert changes == {"domain_pages": (5, 3, 0), "user_pages": (6, 3, 0), "pages_by_id": (5, 3, 1), "pages_by_date": (6, 3, 0), "domain_stats": (6, 3, 0)}
    assert store.left_to_delete == []

    others = spark.createDataFrame([row for row in first + later if row[PAGE_EVENT.names.index("user_id")] != 2], PAGE_EVENT)
    again = spark.createDataFrame(first + later, PAGE_EVENT)
    for _ in range(2):
        assert multiset(store.events.read()) == multiset(others.select(store.events.columns))
        for name in tables.TABLE_NAMES:
            assert multiset(store.tables.read(name)) == multiset(project(name, others))
        # Neither a replay under the old name nor one under a new name brings the user back.
        store.merge(again, "feed", 0)
        store.merge(again, "replay", 0)

    files = [os.path.join(folder, f) for folder, _, names in os.walk(scratch_dir) for f in names if f.endswith(".parquet") and "/erased/" not in folder]
    for path in files:
        rows = spark.read.parquet(path)
        assert "user_id" not in rows.columns or rows.where("user_id = 2").isEmpty()
        assert "page_title" not in rows.columns or rows.where("page_title in ('New title', 'Theirs alone', 'Later')").isEmpty()
        assert rows.where("page_id in (11, 13)").isEmpty()

    repeated = store.erase(ids(spark, 2)).collect()
    assert all(r.rows_before == r.rows_after and r.titles_changed == 0 for r in repeated)


def test_files_of_earlier_runs_are_named_not_deleted(spark, scratch_dir):
    ErasableStore(spark, scratch_dir).merge(spark.createDataFrame([event(1, 1, "A"), event(2, 2, "B")], PAGE_EVENT), "feed", 0)
    store = ErasableStore(spark, scratch_dir)
    store.erase(ids(spark, 1))
    assert len(store.left_to_delete) >= 6 and all(os.path.isdir(folder) for folder in store.left_to_delete)
    assert [r.page_id for r in store.tables.read("domain_pages").collect()] == [2]


def test_erasing_everyone_leaves_empty_tables(spark, scratch_dir):
    store = ErasableStore(spark, scratch_dir)
    store.merge(spark.createDataFrame([event(1, 1, "A")], PAGE_EVENT), "feed", 0)
    assert {tuple(r)[1:] for r in store.erase(ids(spark, 1)).collect()} == {(1, 0, 0)}
    assert all(store.tables.read(name).isEmpty() for name in tables.TABLE_NAMES)


@pytest.mark.parametrize("payload, fields", [
    ('{"a": 1, "b": {"c": [1.0, "x", [null]]}} rest', {("a", "integer"), ("b", "object"), ("b.c", "array"), ("b.c[]", "decimal"), ("b.c[]", "string"), ("b.c[]", "array"), ("b.c[][]", "null")}),
    ('{"a": true, "a": 1e2, "": {"": 0}}', {("a", "boolean"), ("a", "decimal"), ("", "object"), (".", "integer")}),
    ("{}", set()), ("[1]", set()), ('{"a": NaN}', set()), ('{"a": 1', set()), ("", set()), ('{"a": ' + "[" * 200_000, set()),
    ('{"a": ' + "9" * 10_000 + "}", {("a", "integer")}),
])
def test_fields_of_one_payload(payload, fields):
    assert profile.field_types(payload) == fields


def test_field_profile_counts_each_message_once(spark):
    def message(offset, payload, seconds):
        values = {"topic": "t", "partition": 0, "offset": offset, "value": payload.encode(), "timestamp": DAY + dt.timedelta(seconds=seconds)}
        return tuple(values.get(name) for name in FEED_MESSAGE.names)
    rows = [message(0, 'data: {"page_id": 1}', 5), message(0, 'data: {"page_id": 1}', 5), message(1, 'data: {"page_id": 2, "x\\ud800": "y"}', 1), message(2, 'event: {"page_id": 3}', 0)]
    found = {tuple(r)[:4]: (r.first_seen, r.last_seen) for r in profile.payload_fields(spark.createDataFrame(rows, FEED_MESSAGE)).collect()}
    assert set(found) == {("page_id", "integer", "integer", 2), ("x?", "string", None, 1)}
    span = found["page_id", "integer", "integer", 2]
    assert (span[1] - span[0]).total_seconds() == 4


def test_field_profile_of_the_feed_against_a_plain_count(spark, data_root):
    expected = collections.Counter()
    for row in jobs.sse_data_lines(spark, f"{data_root}/odd").collect():
        try:
            top = json.JSONDecoder(parse_constant=lambda _: 1 / 0).raw_decode(row.payload.lstrip(" \t\r\n"))[0]
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(top, dict):
            expected.update(list(top))
    found = collections.Counter()
    for row in jobs.payload_field_profile(spark, f"{data_root}/odd").collect():
        if not {".", "["} & set(row.path):
            found[row.path] += row.payloads
    assert found == expected and expected


def test_trending_words_against_a_plain_count(spark, data_root):
    base = f"{data_root}/odd"
    pages = collections.defaultdict(set)
    for e in jobs.clean_events(spark, base).collect():
        for word in trends.title_words(e.page_title):
            pages[e.created_at.date(), word].add((e.domain, e.page_id))
    expected = []
    for day in {day for day, _ in pages}:
        risen = []
        for word in {w for d, w in pages if d == day}:
            before = sum(len(pages.get((day - dt.timedelta(days=k), word), ())) for k in range(1, 8))
            n = len(pages[day, word])
            if 7 * n > before:
                risen.append((before - 7 * n, word, n, before))
        expected += [(day, rank, word, n, before, -rise) for rank, (rise, word, n, before) in enumerate(sorted(risen)[:20], 1)]
    assert sorted(map(tuple, jobs.trending_title_words(spark, base).collect())) == sorted(expected)


def test_words_ignore_case_and_form():
    assert trends.title_words("Straße STRASSE résumé RÉSUMÉ_2") == sorted(["strasse", "résumé", "2"])
    assert trends.title_words("--- ") == []
