"""Console sink and snapshot reset: small operational pieces."""

from __future__ import annotations

from pagestream.plans.refresh import SNAPSHOT_SCHEMAS, SnapshotStore


def test_snapshots_read_empty_then_reset(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/snapshots")
    for report, schema in SNAPSHOT_SCHEMAS.items():
        empty = store.read(report)
        assert empty.schema == schema and empty.isEmpty()
    store.replace("bot_stats", spark.createDataFrame([("a", "b", [("x.example", 2)])], SNAPSHOT_SCHEMAS["bot_stats"]))
    assert store.read("bot_stats").count() == 1
    store.read("bot_stats").collect()
    assert store.read("bot_stats").count() == 1
    store.reset()
    assert all(store.read(r).isEmpty() for r in SNAPSHOT_SCHEMAS)
