"""The keyed table store: delta merges in any order, re-runs and compaction give the one-shot tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from pagestream import jobs
from pagestream.operators import tables
from pagestream.plans.refresh import SnapshotStore, refresh_from_store, window_from_store
from pagestream.plans.store import KeyedTableStore, project
from tests.compare import norm
from tests.test_plans import plan_of


def _multiset(df):
    return collections.Counter(norm(tuple(r)) for r in df.collect())


def test_out_of_order_batches_reruns_and_compaction(spark, data_root, scratch_dir):
    events = jobs.clean_events(spark, f"{data_root}/odd").withColumn(
        "b", F.pmod(F.xxhash64("request_id", "page_title"), F.lit(5))).persist()
    store = KeyedTableStore(spark, f"{scratch_dir}/store", compact_every=2)
    order = [3, 0, 4, 1, 2]
    for seq, b in enumerate(order):
        store.merge(events.where(F.col("b") == b).drop("b"), seq=seq)
        if seq == 2:
            # A re-run of the same batch rewrites its own delta; a replay under a new
            # sequence adds only copies. Neither may change any table.
            store.merge(events.where(F.col("b") == b).drop("b"), seq=seq)
            merged_so_far = events.where(F.col("b").isin(order[:3])).drop("b")
            for t in tables.TABLE_NAMES:
                assert _multiset(store.read(t)) == _multiset(project(t, merged_so_far))
    store.merge(events.where(F.col("b") == 1).drop("b"))
    full = events.drop("b")
    for t in tables.TABLE_NAMES:
        assert _multiset(store.read(t)) == _multiset(project(t, full))
        store.compact(t)
        assert _multiset(store.read(t)) == _multiset(project(t, full))


def test_reports_from_the_store_equal_reports_from_the_archive(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    store = KeyedTableStore(spark, f"{scratch_dir}/tables")
    store.build(jobs.clean_events(spark, base))
    from_store = refresh_from_store(SnapshotStore(spark, f"{scratch_dir}/snap"), store, jobs.DEFAULT_AS_OF)
    assert _multiset(from_store) == _multiset(jobs.report_refresh(spark, base))
    plan = plan_of(window_from_store(store, "domain_stats", jobs.DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(part" in plan and ">= 2026-03-09)" in plan
