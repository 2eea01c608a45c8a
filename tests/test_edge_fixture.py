"""Twelve hand-made page events that hit the window bounds, replays, renames and key collisions.

All times are on 2024-01-15 UTC. With as_of = 12:30 the report window is [05:00, 11:00).
The rows are made up for the test.
"""

from __future__ import annotations

import pytest

from pagestream.operators import lookups, parse, reports, tables
from pagestream.schemas import ARCHIVED_EVENT

AS_OF = "2024-01-15T12:30:00Z"

ROWS = [
    # domain, request_id, user_id, user_text, is_bot, time, title, page_id
    ("en", "r1", 1, "ann", False, "04:59:59", "Before", 10),
    ("en", "r2", 1, "ann", False, "05:00:00", "Start", 11),
    ("en", "r2", 1, "ann", False, "05:00:00", "Start", 11),
    ("de", "r4", 1, "ann2", False, "06:10:00", "Anfang", 11),
    ("en", "r5", 2, "bot", True, "06:20:00", "Same", 12),
    ("de", "r6", 2, "bot", True, "06:20:00", "Same", 13),
    ("en", "r7", 3, "cy", False, "10:59:59", "Last", 14),
    ("fr", "r8", 3, "cy", False, "11:00:00", "End", 15),
    ("en", "r9", 4, "di", False, "07:00:00", "Again", 12),
    ("en", "r10", 3, "cy", False, "05:30:00", "Late", 16),
    ("en", "r11", None, "192.0.2.1", False, "08:00:00", "Anon", 17),
    ("en", None, 1, "ann", False, "08:00:00", "NoReq", 18),
]


@pytest.fixture(scope="module")
def events(spark):
    data = [((None, None, d, r, "page-create", None), None, (u, t, b, 1), f"2024-01-15T{ts}Z", p, title, 0, 1, "")
            for d, r, u, t, b, ts, title, p in ROWS]
    archive = spark.createDataFrame(data, ARCHIVED_EVENT)
    return parse.archive_clean_events(archive).cache()


def test_clean_and_table_sizes(events):
    assert events.count() == 10
    sizes = [tables.TABLE_BUILDERS[t](events).count() for t in tables.TABLE_NAMES]
    assert sizes == [8, 8, 8, 9, 9]


def test_lookups(events):
    dp, up, pid = tables.domain_pages(events), tables.user_pages(events), tables.pages_by_id(events)
    assert sorted(r.domain for r in lookups.all_domains(dp).collect()) == ["de", "en", "fr"]
    assert [tuple(r) for r in lookups.pages_of_user(up, 1).collect()] == [(10, "Before"), (11, "Anfang")]
    assert [tuple(r) for r in lookups.page_lookup(pid, 11).collect()] == [(11, "Anfang", "de")]
    assert [tuple(r) for r in lookups.page_lookup(pid, 12).collect()] == [(12, "Again", "en")]
    assert lookups.page_lookup(pid, 99).collect() == []
    assert [tuple(r) for r in lookups.domain_page_count(dp, "en").collect()] == [("en", 5)]
    assert [tuple(r) for r in lookups.domain_page_count(dp, "xx").collect()] == [("xx", 0)]


def test_users_in_range(events):
    pbd = tables.pages_by_date(events)
    got = sorted(tuple(r) for r in lookups.pages_by_users_in_range(
        pbd, "2024-01-15T05:00:00", "2024-01-15T11:00:00").collect())
    assert got == [(1, "ann", 2), (2, "bot", 2), (3, "cy", 2), (4, "di", 1)]
    inclusive = {r.user_id: r.number_of_pages for r in lookups.pages_by_users_in_range(
        pbd, "2024-01-15T05:00:00", "2024-01-15T11:00:00", inclusive_end=True).collect()}
    assert inclusive[3] == 3
    with pytest.raises(ValueError):
        lookups.pages_by_users_in_range(pbd, "2024-01-15T11:00:00", "2024-01-15T05:00:00")


def test_reports(events):
    ds, pbd = tables.domain_stats(events), tables.pages_by_date(events)
    hourly = sorted((r.time_start[11:13], r.domain, r.created_pages)
                    for r in reports.hourly_domain_stats(ds, AS_OF).collect())
    assert hourly == [("05", "en", 2), ("06", "de", 2), ("06", "en", 1), ("07", "en", 1), ("10", "en", 1)]
    first = sorted((r.time_start[11:13], r.domain, r.created_pages)
                   for r in reports.domain_totals_by_first_hour(ds, AS_OF).collect())
    assert first == [("05", "en", 5), ("06", "de", 2)]
    bots = sorted(tuple(r) for r in reports.bot_pages_by_domain(ds, AS_OF).collect())
    assert bots == [("de", 1), ("en", 1)]
    top = [(r.rank, r.user_id, r.user_name, list(r.page_titles), r.total_pages)
           for r in reports.top_users(pbd, AS_OF, 3).orderBy("rank").collect()]
    assert top == [(1, 1, "ann", ["Start", "Anfang"], 2), (2, 2, "bot", ["Same", "Same"], 2),
                   (3, 3, "cy", ["Late", "Last"], 2)]


def test_documents_are_single_rows(events, spark):
    ds, pbd = tables.domain_stats(events), tables.pages_by_date(events)
    bot_doc = reports.bot_stats_doc(ds, AS_OF).collect()
    assert len(bot_doc) == 1 and bot_doc[0].time_start == "2024-01-15T05:00"
    assert [tuple(s) for s in bot_doc[0].statistics] == [("de", 1), ("en", 1)]
    empty = events.limit(0)
    assert reports.bot_stats_doc(tables.domain_stats(empty), AS_OF).collect()[0].statistics == []
    assert reports.top_users_doc(tables.pages_by_date(empty), AS_OF).collect()[0].users == []
    assert reports.domain_list_doc(tables.domain_pages(empty)).collect()[0].domains == []
    users = reports.top_users_doc(pbd, AS_OF).collect()[0].users
    assert [u.user_id for u in users] == [1, 2, 3, 4]


def test_laws(events):
    """Hourly counts sum to the per-domain totals; bot counts never exceed them."""
    ds = tables.domain_stats(events)
    hourly = {}
    for r in reports.hourly_domain_stats(ds, AS_OF).collect():
        hourly[r.domain] = hourly.get(r.domain, 0) + r.created_pages
    totals = {r.domain: r.created_pages for r in reports.domain_totals_by_first_hour(ds, AS_OF).collect()}
    assert hourly == totals
    for r in reports.bot_pages_by_domain(ds, AS_OF).collect():
        assert r.created_by_bots <= totals[r.domain]


def test_tables_ignore_order_and_replays(events):
    doubled = events.unionByName(events).orderBy("page_title")
    for name in tables.TABLE_NAMES:
        a = tables.TABLE_BUILDERS[name](events)
        b = tables.TABLE_BUILDERS[name](doubled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
