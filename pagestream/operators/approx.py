"""Approximate and sampled answers, for when an exact count is more than the question needs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which keep
exact hash coupons while a set is small and switch to a fixed-size register
array as it grows, so small groups are counted exactly and large ones within
a fixed relative error. Quantiles use ``percentile_approx`` summaries. Both
are mergeable: each task builds a bounded sketch and only sketches cross the
shuffle, and hourly sketches could be merged into daily ones without
re-reading events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# log2 of the sketch size: relative standard error is about 1.04 / 2^(lg_k / 2),
# 0.8% at 14 and 0.4% at 16; the error bounds promised are several of those.
USERS_LG_K = 14
PAGES_LG_K = 16
# Rank accuracy of the quantile summary: error at most 1 / accuracy.
LAG_ACCURACY = 10_000
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20240115
# A heavy hitter creates at least 1% of all pages; the cut is set between the
# 1% that must appear and the 0.5% that must not.
HEAVY_HITTER_CUT = 0.0075


def approx_distinct_users_by_domain_hour(events: DataFrame, lg_k: int = USERS_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return (events.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "domain")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("users_estimate")))


def approx_distinct_pages_by_domain(events: DataFrame, lg_k: int = PAGES_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg("page_id", lg_k)
    return events.groupBy("domain").agg(F.hll_sketch_estimate(sketch).cast("double").alias("pages_estimate"))


def approx_arrival_lag_quantiles(events_with_arrival: DataFrame, accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Lag quantiles per domain; ``arrival`` is kept to the microsecond so the lag is not rounded."""
    rows = events_with_arrival.where(F.col("arrival").isNotNull())
    lag = (F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("created_at"))) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("domain").agg(q.alias("q"))
            .select("domain", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def sampled_event_audit(events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per-domain event volume estimated from an independent Bernoulli sample of rows."""
    sample = events.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("domain").agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "estimated_events", F.col("sampled") / F.lit(fraction))


def approx_top_users(pages_by_date: DataFrame, cut: float = HEAVY_HITTER_CUT) -> DataFrame:
    """Users creating at least ``cut`` of all pages.

    Per-user counts are combined map-side, so they cost no more than a sketch
    and are exact; the total enters as a scalar subquery.
    """
    total = pages_by_date.agg(F.count(F.lit(1))).scalar()
    counts = pages_by_date.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(cut)).select(
        "user_id", F.col("n").cast("double").alias("pages_estimate"))
