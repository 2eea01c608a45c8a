"""Health checks of the feed and the archive: drops, replays, delays and lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestream.operators.parse import archive_drop_status

OFFSET_BLOCK = 1 << 20


def dropped_event_profile(archive: DataFrame) -> DataFrame:
    """Per domain: archived rows and how many the cleaning step keeps or drops, by reason."""
    status = archive.select(F.col("meta.domain").alias("domain"), archive_drop_status(archive).alias("s"))
    counts = [F.count_if(F.col("s") == F.lit(s)).alias(s) for s in ["kept", "missing", "bad_id", "bad_time"]]
    return status.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"), *counts)


def request_replay_audit(archive: DataFrame) -> DataFrame:
    """Request ids received more than once: number of copies and of distinct whole rows.

    Whole rows are grouped first (nulls group together), which also collapses
    exact replays before the per-request count.
    """
    rows = archive.where(F.col("meta.request_id").isNotNull())
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    per_request = variants.groupBy(F.col("meta.request_id").alias("request_id")).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_request.where(F.col("copies") >= 2)


def arrival_lag_seconds(events: DataFrame) -> DataFrame:
    """``lag_seconds``: whole seconds from ``created_at`` to ``arrival``, rounded down."""
    return events.withColumn(
        "lag_seconds", F.unix_seconds(F.col("arrival")) - F.unix_seconds(F.col("created_at")))


def arrival_lag_by_hour(events_with_arrival: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event hour: events, events later than the threshold, and the largest lag."""
    lagged = arrival_lag_seconds(events_with_arrival)
    return lagged.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_events"),
        F.max("lag_seconds").alias("max_lag_seconds"))


def late_event_audit(events_with_arrival: DataFrame, hours: int = 6, lag_hours: int = 1) -> DataFrame:
    """Per domain: events, and those too late for some (partial) or all (missed) refreshes of their hour.

    An hour h is reported by the refreshes at h + lag + 1 ... h + lag + hours;
    each sees the events that arrived before it.
    """
    h = F.date_trunc("hour", "created_at")
    first_refresh = h + F.make_interval(hours=F.lit(lag_hours + 1))
    last_refresh = h + F.make_interval(hours=F.lit(lag_hours + hours))
    arrival = F.col("arrival")
    rows = events_with_arrival.where(arrival.isNotNull())
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((arrival >= first_refresh) & (arrival < last_refresh)).alias("partial"),
        F.count_if(arrival >= last_refresh).alias("missed"))


def topic_offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of missing offsets between each partition's smallest and largest present offset.

    Offsets are cut into fixed blocks so that no task orders a whole topic
    partition: gaps inside a block come from a window over that block, and
    gaps spanning blocks from a window over the (much smaller) per-block
    minimum and maximum.
    """
    ids = messages.select("topic", "partition", "offset").distinct().withColumn(
        "block", F.floor(F.col("offset") / block))
    inner_w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (ids.withColumn("prev", F.lag("offset").over(inner_w))
             .where(F.col("offset") - F.col("prev") > 1)
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_first"),
                     (F.col("offset") - 1).alias("gap_last")))
    bounds = ids.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("block")
    outer = (bounds.withColumn("prev_hi", F.lag("hi").over(outer_w))
             .where(F.col("lo") - F.col("prev_hi") > 1)
             .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_first"),
                     (F.col("lo") - 1).alias("gap_last")))
    gaps = inner.unionByName(outer)
    return gaps.withColumn("missing", F.col("gap_last") - F.col("gap_first") + 1)


def parse_reject_profile(quarantined: DataFrame) -> DataFrame:
    """Rejected event lines per (hour of the message timestamp, reason)."""
    return quarantined.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("lines"))
