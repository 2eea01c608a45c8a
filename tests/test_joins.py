"""Skew-safe joins: same rows as a plain join, with a hot key spread over several tasks."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from pagestream.operators.joins import hot_keys, skew_safe_join


def test_hot_key_is_split_and_rows_are_unchanged(spark):
    # Made-up skewed input: key 1 holds half of the large side.
    large = spark.range(40000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "a"), (3, "b"), (5, "c"), (7, "d"), (1, "e")], "k LONG, s STRING")
    assert [r.k for r in hot_keys(large, ["k"]).collect()] == [1]
    saved = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.coalescePartitions.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_safe_join(small, large, ["k"])
        got = collections.Counter(tuple(r) for r in joined.select("k", "s", "v").collect())
        want = collections.Counter(tuple(r) for r in small.join(large, "k").select("k", "s", "v").collect())
        assert got == want
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 0.5 * sum(sizes)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
