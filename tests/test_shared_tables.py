"""Stored tables with several writers, stops and crashes: no row is lost, doubled or overwritten."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from pagestream import jobs
from pagestream.operators import parse, reports, tables
from pagestream.plans import merged
from pagestream.plans.history import RefreshHistory, refresh_documents
from pagestream.plans.hourly import HourlyCounts
from pagestream.plans.ingest import merge_page_store
from pagestream.plans.store import KeyedTableStore, project
from pagestream.schemas import PAGE_EVENT
from pagestream.streaming.aggregates import UpsertSink
from tests.compare import norm
from tests.test_plans import plan_of


def multiset(df):
    return collections.Counter(norm(tuple(r)) for r in df.collect())


class Stopped(RuntimeError):
    """Stands for a crash."""


def run_until(query, error: str | None = None) -> None:
    if error is None:
        query.awaitTermination()
    else:
        with pytest.raises(Exception, match=error):
            query.awaitTermination()


def test_both_streams_at_once_equal_one_build(spark, data_root):
    base = f"{data_root}/odd"
    both = jobs.clean_events(spark, base).unionByName(parse.feed_clean_events(jobs.messages(spark, base)))
    assert multiset(jobs.backfill_with_live_ingest(spark, base)) == multiset(project("pages_by_id", both))


def events(spark, *rows):
    """Made-up events: (page_id, title, second)."""
    at = dt.datetime(2026, 3, 5, 12)
    values = [("a.example", "r", 7, "u", False, at + dt.timedelta(seconds=second), title, page) for page, title, second in rows]
    return spark.createDataFrame(values, PAGE_EVENT)


def test_a_crash_during_compaction_leaves_the_table_whole(spark, scratch_dir, monkeypatch):
    store = KeyedTableStore(spark, scratch_dir)
    store.build(events(spark, (1, "a", 0), (2, "b", 0)), ["pages_by_id"])
    store.merge(events(spark, (2, "c", 5), (3, "d", 0)), ["pages_by_id"], seq=0)
    want = [(1, "a"), (2, "c"), (3, "d")]
    titles = lambda: sorted((r.page_id, r.page_title) for r in store.read("pages_by_id").collect())

    def crash(*_):
        raise Stopped
    with monkeypatch.context() as patched:
        patched.setattr(merged, "write_text_file", crash)
        with pytest.raises(Stopped):
            store.compact("pages_by_id")
    assert titles() == want
    with monkeypatch.context() as patched:
        patched.setattr(merged, "publish_folder", crash)
        with pytest.raises(Stopped):
            store.merge(events(spark, (4, "e", 0)), ["pages_by_id"], seq=1)
    assert titles() == want
    old_reader = store.read("pages_by_id")
    store.merge(events(spark, (4, "e", 0)), ["pages_by_id"], seq=1)
    store.compact("pages_by_id")
    assert titles() == [*want, (4, "e")]
    assert old_reader.count() == 3


def test_running_counts_survive_a_crash_in_any_batch(spark, scratch_dir, monkeypatch):
    sink = UpsertSink(spark, scratch_dir, ["domain"], "n", compact_every=2)
    batch = lambda **counts: spark.createDataFrame(list(counts.items()), "domain string, n long")
    sink.write(batch(a=1, b=1), 0)
    with monkeypatch.context() as patched:
        patched.setattr(merged, "write_text_file", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            sink.write(batch(a=2), 1)
    assert dict(map(tuple, sink.read().collect())) == {"a": 2, "b": 1}
    sink.write(batch(a=2), 1)
    sink.write(batch(b=5, c=1), 2)
    assert dict(map(tuple, sink.read().collect())) == {"a": 2, "b": 5, "c": 1}


def test_a_second_page_store_merge_starts_from_the_first(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    first = multiset(jobs.page_store_upsert(spark, base, scratch_dir))
    assert multiset(jobs.page_store_upsert(spark, base, scratch_dir)) == first
    nothing = spark.createDataFrame([], "page_id long, domain string, page_title string, created_at timestamp")
    grown = merge_page_store(spark, scratch_dir, nothing, events(spark, (2_000_000_000, "new", 0)))
    assert multiset(grown) - first == collections.Counter([(2_000_000_000, "a.example", "new", dt.datetime(2026, 3, 5, 12))])


def test_lookups_read_one_partition_with_a_pushed_key(spark, data_root, scratch_dir):
    store = KeyedTableStore(spark, scratch_dir)
    clean = jobs.clean_events(spark, f"{data_root}/sf0.01")
    store.build(clean, ["user_pages", "pages_by_id", "domain_pages"])
    for table, key, value in [("user_pages", "user_id", 1001), ("pages_by_id", "page_id", 230001), ("domain_pages", "domain", "data.wikifolio.example")]:
        found = store.lookup(table, value)
        plan = plan_of(found)
        assert "PartitionFilters: [isnotnull(part" in plan and f"EqualTo({key},{value})" in plan
        assert multiset(found) == multiset(project(table, clean.where(F.col(key) == value)))
    assert "EqualTo(performer.user_id,1001)" in plan_of(jobs.pages_of_user(spark, f"{data_root}/sf0.01"))


def arrivals(spark, *rows):
    """Made-up events: (page_id, hour of creation, hour of arrival or None, title)."""
    day = dt.datetime(2026, 3, 5)
    at = lambda hour: None if hour is None else day + dt.timedelta(hours=hour)
    values = [("a.example", "r", 7, "u", page % 2 == 1, at(created), title, page, at(arrived)) for page, created, arrived, title in rows]
    return spark.createDataFrame(values, StructType([*PAGE_EVENT.fields, StructField("arrival", TimestampType())]))


def test_hourly_counts_after_repeats_earlier_arrivals_and_a_crash(spark, scratch_dir, monkeypatch):
    counts = HourlyCounts(spark, scratch_dir, compact_every=2)
    batches = [[(1, 3, 9, "a"), (2, 3, 4, "b")], [(1, 3, 5, "a"), (2, 3, 8, "b"), (3, 3, None, "c")], [(1, 3, 5, "a")], [(4, 30, 31, "d"), (2, 3, 3.5, "b")]]
    counts.add(arrivals(spark, *batches[0]), 0)
    with monkeypatch.context() as patched:
        patched.setattr(counts.keys, "add", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            counts.add(arrivals(spark, *batches[1]), 1)
    for k, batch in enumerate(batches[1:], 1):
        counts.add(arrivals(spark, *batch), k)
    got = sorted((r.hour.hour, r.arrived.year > 1 and r.arrived.hour, r.pages) for r in counts.cells().collect())
    assert got == [(3, False, 1), (3, 3, 1), (3, 5, 1), (6, 7, 1)]


def test_rolling_reports_from_counts_equal_a_recount_after_every_batch(spark, data_root, scratch_dir):
    events = jobs.clean_events_with_arrival(spark, f"{data_root}/odd").withColumn("b", F.pmod(F.xxhash64("request_id", "arrival"), F.lit(3))).persist()
    counts = HourlyCounts(spark, scratch_dir, compact_every=2)
    for k, b in enumerate([2, 0, 2, 1]):
        counts.add(events.where(F.col("b") == b).drop("b"), k)
        if k in (1, 3):
            log = project("domain_stats", events.where(F.col("b") != 1) if k == 1 else events)
            assert multiset(counts.rolling_domain_stats()) == multiset(reports.rolling_domain_stats(log))
            assert multiset(counts.rolling_bot_stats()) == multiset(reports.rolling_bot_stats(log))


def test_a_repeated_refresh_replaces_only_its_own_documents(spark, scratch_dir):
    history = RefreshHistory(spark, scratch_dir)
    documents = refresh_documents(arrivals(spark, (1, 3, 3, "a"), (2, 3, 7, "late")))
    history.store(documents)
    pages = lambda: {r.refresh_at.hour: sum(s.pages for s in r.statistics) for r in history.read().collect() if r.report == "domain_stats"}
    assert pages() == {5: 1, 6: 1, 7: 1, 8: 2, 9: 2, 10: 2}
    more = refresh_documents(arrivals(spark, *[(page, 3, 3, "x") for page in range(5)]))
    history.store(more.where("hour(refresh_at) = 6"))
    assert pages() == {5: 1, 6: 5, 7: 1, 8: 2, 9: 2, 10: 2}
    titles = {r.refresh_at.hour: r.users[0].page_titles for r in history.read().collect() if r.report == "top_users"}
    assert titles[5] == ["a"] and titles[8] == ["a", "late"] and len(titles) == 6
