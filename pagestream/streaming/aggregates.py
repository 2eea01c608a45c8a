"""Running counts kept current from a stream of clean page events.

Each query is checkpointed. Results are written by ``foreachBatch`` as
upserts keyed by their grouping columns: a re-run batch writes the same
values again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagestream.operators import tables
from pagestream.plans.hourly import HourlyCounts
from pagestream.plans.merged import MergedTable
from pagestream.plans.store import BUCKETS, KeyedTableStore, bucket_of
from pagestream.session import path_exists, read_text_file, shared_dir, write_text_file

LATE_ALLOWANCE_HOURS = 1


class UpsertSink:
    """A result table kept current from update-mode micro-batches, key by key.

    Values only grow, so the greatest value per key wins. Each batch is stored under
    its number and never overwrites another; every ``compact_every`` batches they are
    folded together.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], value: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.value = value
        self.compact_every = compact_every

    def _table(self, schema: T.StructType) -> MergedTable:
        bucket = bucket_of(F.struct(*self.key), BUCKETS)
        latest = lambda rows: rows.groupBy(*self.key).agg(F.max(self.value).alias(self.value))
        return MergedTable(self.spark, self.root, schema, bucket, latest, self.key)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.key, self.value)
        if not path_exists(self.spark, f"{self.root}/SCHEMA"):
            write_text_file(self.spark, f"{self.root}/SCHEMA", rows.schema.json())
        table = self._table(rows.schema)
        table.add(rows, "", batch_id)
        if len(table.pending()) >= self.compact_every:
            table.compact()

    def read(self) -> DataFrame:
        schema = read_text_file(self.spark, f"{self.root}/SCHEMA")
        if schema is None:
            raise FileNotFoundError(f"no results under {self.root}")
        return self._table(T.StructType.fromJson(json.loads(schema))).read()


def _run(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_domain_counts(events: DataFrame, allowance_hours: int = LATE_ALLOWANCE_HOURS) -> DataFrame:
    """Distinct creation-log keys per (hour, domain), with a bounded lateness allowance.

    Every event arriving within the allowance of its event time is counted.
    When ``events`` carry their ``arrival`` time, events stamped more than the
    allowance after they arrived (a skewed clock) are left out, and so are those
    without one, whose event time may lie anywhere ahead. The remaining
    ones may still be stamped up to one allowance ahead of their arrival, so
    the watermark trails the newest event time by two allowances; that keeps
    every on-time event while the deduplication and window state stay bounded.
    """
    allowance = F.make_interval(hours=F.lit(allowance_hours))
    if "arrival" in events.columns:
        skewed = F.col("created_at") > F.col("arrival") + allowance
        events = events.where(~skewed)
    delay = f"{2 * allowance_hours} hours"
    keyed = (events.select(*tables.DOMAIN_STATS_KEY).withWatermark("created_at", delay)
             .dropDuplicates(tables.DOMAIN_STATS_KEY))
    counts = keyed.groupBy(F.window("created_at", "1 hour"), "domain").agg(
        F.count(F.lit(1)).alias("created_pages"))
    return counts.select(F.col("window.start").alias("time_start"), "domain", "created_pages")


def bot_pages_per_domain(events: DataFrame) -> DataFrame:
    """Distinct bot creation-log keys per domain over all time; late events of any age count.

    Without a lateness bound the deduplication state holds every bot key
    seen; it lives in the state store, spread over the shuffle partitions.
    """
    keyed = events.where(F.col("user_is_bot")).select(*tables.DOMAIN_STATS_KEY).dropDuplicates(
        tables.DOMAIN_STATS_KEY)
    return keyed.groupBy("domain").agg(F.count(F.lit(1)).alias("created_by_bots"))


def user_page_totals(events: DataFrame) -> DataFrame:
    """Distinct (user_id, created_at, page_id) per user over all time."""
    keyed = events.select(*tables.PAGES_BY_DATE_KEY).dropDuplicates(tables.PAGES_BY_DATE_KEY)
    return keyed.groupBy("user_id").agg(F.count(F.lit(1)).alias("pages"))


def user_latest_names(events: DataFrame) -> DataFrame:
    """Each user's name at their greatest (created_at, page_id, user_text)."""
    latest = F.max(F.struct("created_at", "page_id", "user_text")).alias("latest")
    return events.groupBy("user_id").agg(latest)


class RunningCounts:
    """Checkpointed running aggregates of a clean-event stream under one root."""

    def __init__(self, spark: SparkSession, root: str):
        shared_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def hourly(self, events: DataFrame, available_now: bool = True) -> tuple[StreamingQuery, UpsertSink]:
        sink = UpsertSink(self.spark, f"{self.root}/hourly", ["time_start", "domain"], "created_pages")
        return _run(hourly_domain_counts(events), sink.write, self._checkpoint("hourly"), "update",
                    available_now), sink

    def bots(self, events: DataFrame, available_now: bool = True) -> tuple[StreamingQuery, UpsertSink]:
        sink = UpsertSink(self.spark, f"{self.root}/bots", ["domain"], "created_by_bots")
        return _run(bot_pages_per_domain(events), sink.write, self._checkpoint("bots"), "update",
                    available_now), sink

    def users(self, events: DataFrame,
              available_now: bool = True) -> tuple[list[StreamingQuery], tuple[UpsertSink, UpsertSink]]:
        totals = UpsertSink(self.spark, f"{self.root}/user_pages", ["user_id"], "pages")
        names = UpsertSink(self.spark, f"{self.root}/user_names", ["user_id"], "latest")
        q1 = _run(user_page_totals(events), totals.write, self._checkpoint("user_pages"), "update", available_now)
        q2 = _run(user_latest_names(events), names.write, self._checkpoint("user_names"), "update",
                  available_now)
        return [q1, q2], (totals, names)


def user_counts_result(totals: UpsertSink, names: UpsertSink) -> DataFrame:
    return totals.read().join(names.read(), "user_id").select(
        "user_id", "pages", F.col("latest.user_text").alias("last_name"))


def merge_domain_stats(store: KeyedTableStore):
    """A ``foreachBatch`` function merging each batch's clean events into the creation log."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, names=["domain_stats"], seq=batch_id)
    return merge


def replay_into_domain_stats(spark: SparkSession, events: DataFrame, root: str,
                             available_now: bool = True) -> tuple[StreamingQuery, KeyedTableStore]:
    """Stream clean events into the stored creation log: replays add nothing, late events are kept."""
    store = KeyedTableStore(spark, f"{root}/tables")
    query = _run(events, merge_domain_stats(store), f"{root}/checkpoints/domain_stats", "append",
                 available_now)
    return query, store


def keep_hourly_counts(counts: HourlyCounts, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream clean events with their ``arrival`` into stored hourly counts; events of any age count, repeats don't."""
    return _run(events, counts.add, checkpoint, "append", available_now)
