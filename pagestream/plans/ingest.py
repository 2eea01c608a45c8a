"""Batch ingestion and maintenance of the keyed tables."""

from __future__ import annotations

import uuid
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.functions.columns import iso_instant
from pagestream.operators import parse, tables
from pagestream.plans.merged import MergedTable
from pagestream.plans.store import BUCKETS, KeyedTableStore, bucket_of, project
from pagestream.schemas import PAGE_EVENT, STORED_PAGE
from pagestream.session import read_text_file, shared_dir, write_text_file


def ingest_messages(spark: SparkSession, messages: DataFrame, out_root: str) -> DataFrame:
    """Captured messages to clean events and the five keyed tables under ``out_root``.

    Clean events go to ``clean_events`` (replaced on a re-run of the same
    input); the keyed tables are merged, so a second run changes nothing.
    Returns the stored clean events.
    """
    shared_dir(spark)
    events_path = f"{out_root}/clean_events"
    parse.feed_clean_events(messages).write.mode("overwrite").parquet(events_path)
    events = spark.read.schema(PAGE_EVENT).parquet(events_path)
    # Named by its content, the same input is the same batch however often it is run.
    content = events.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64(F.struct("*"), F.lit(1))), F.lit(0)), F.coalesce(F.sum(F.xxhash64(F.struct("*")) % 1_000_003), F.lit(0))).first()
    KeyedTableStore(spark, f"{out_root}/tables").merge(events, seq=f"{md5(repr(tuple(content)).encode()).hexdigest()}-0")
    return events


def quarantine_messages(spark: SparkSession, messages: DataFrame, out_root: str) -> DataFrame:
    """Rejected event lines with their reason, stored in ``quarantine`` beside the clean events."""
    path = f"{out_root}/quarantine"
    lines = parse.decode_lines(parse.distinct_messages(messages),
                               keep=["topic", "partition", "offset", "timestamp"])
    parse.quarantine_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _current_generation(spark: SparkSession, root: str) -> str | None:
    return read_text_file(spark, f"{root}/CURRENT")


def publish_generation(spark: SparkSession, root: str, generation: str) -> None:
    """Point readers at ``generation`` by rewriting the small CURRENT marker."""
    write_text_file(spark, f"{root}/CURRENT", generation)


def rebuild_tables(spark: SparkSession, events: DataFrame, root: str) -> KeyedTableStore:
    """Rebuild all five tables into a new generation, then publish it.

    Readers keep the previous generation until all five new tables are
    written; the switch is one write of the CURRENT marker.
    """
    shared_dir(spark)
    generation = f"g-{uuid.uuid4().hex[:12]}"
    store = KeyedTableStore(spark, f"{root}/{generation}")
    store.build(events)
    publish_generation(spark, root, generation)
    return store


def current_tables(spark: SparkSession, root: str) -> KeyedTableStore | None:
    generation = _current_generation(spark, root)
    return KeyedTableStore(spark, f"{root}/{generation}") if generation else None


def arrival_batches(archive: DataFrame, k: int) -> DataFrame:
    """Number archived rows by arrival (meta.dt) into ``k`` consecutive batches 0..k-1.

    Cut points are approximate quantiles of the arrival time, so no task has
    to order the whole archive; rows without a readable arrival go last.
    """
    arrival = F.unix_micros(iso_instant("meta.dt"))
    with_arrival = archive.withColumn("_arrival", arrival)
    if k <= 1:
        return with_arrival.withColumn("batch", F.lit(0)).drop("_arrival")
    probs = [i / k for i in range(1, k)]
    cuts = with_arrival.agg(F.percentile_approx("_arrival", probs, 10_000).alias("c")).first()["c"] or []
    batch = F.lit(0)
    for c in cuts:
        batch = batch + F.when(F.col("_arrival") >= F.lit(c), 1).otherwise(0)
    batch = F.when(F.col("_arrival").isNull(), F.lit(k - 1)).otherwise(batch)
    return with_arrival.withColumn("batch", batch.cast("int")).drop("_arrival")


def stage_batches(spark: SparkSession, archive: DataFrame, k: int, path: str) -> DataFrame:
    """Write the archive's clean events once, partitioned by arrival batch, so each batch read is pruned."""
    events = parse.archive_clean_events(arrival_batches(archive, k), keep=["batch"])
    events.write.mode("overwrite").partitionBy("batch").parquet(path)
    return spark.read.schema(events.schema).parquet(path)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, with ``surplus``: how much more often ``left`` has them.

    Both tables are read once and combined before their only shuffle.
    """
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def merge_in_sequence(spark: SparkSession, archive: DataFrame, k: int, root: str,
                      verify: bool = True, compact_every: int = 6) -> KeyedTableStore:
    """Merge the archive into the five tables batch by batch, in arrival order.

    Each batch becomes a delta of every table before the next is merged;
    deltas are folded into the base every ``compact_every`` batches and once
    more at the end. With ``verify`` the final tables are compared with a
    one-shot build and a difference raises.
    """
    shared_dir(spark)
    staged = stage_batches(spark, archive, k, f"{root}/staged")
    store = KeyedTableStore(spark, f"{root}/merged", compact_every=compact_every)
    for b in range(k):
        store.merge(staged.where(F.col("batch") == F.lit(b)).drop("batch"), seq=b)
    store.compact_all()

    def check(name: str) -> None:
        if not differing_rows(store.read(name), project(name, staged.drop("batch"))).isEmpty():
            raise AssertionError(f"{name}: batch-by-batch merge differs from a one-shot build")

    if verify:
        store.each_table(check)
    return store


PAGE_VERSION_COLUMNS = ["page_id", "domain", "page_title", "created_at"]


def append_then_compact(spark: SparkSession, archive: DataFrame, root: str, k: int = 24,
                        compact_every: int = 6) -> DataFrame:
    """Append ``k`` arrival batches to the page table as deltas, folding them in every ``compact_every``.

    Reads between compactions resolve the latest version per (page_id,
    domain) over the base and the pending deltas; the result is the table as
    read after the last batch, whatever the compaction schedule.
    """
    shared_dir(spark)
    staged = stage_batches(spark, archive, k, f"{root}/staged")
    store = KeyedTableStore(spark, f"{root}/tables", compact_every=compact_every)
    for b in range(k):
        batch = staged.where(F.col("batch") == F.lit(b)).drop("batch")
        store.merge(batch, names=["pages_by_id"], seq=b)
    return store.read("pages_by_id").select(*PAGE_VERSION_COLUMNS)


def upsert_page_store(store: DataFrame, events: DataFrame) -> DataFrame:
    """Merge clean events into a keyed page table: newer versions win, new pages are added.

    Candidates are the stored rows plus each event's (page_id, domain,
    page_title, created_at); the greatest (created_at, page_title) per key
    wins, so merging the same events again changes nothing.
    """
    incoming = events.select(F.col("page_id").cast("long").alias("page_id"), "domain", "page_title", "created_at")
    current = store.select("page_id", "domain", "page_title", "created_at")
    return tables.latest_by_key(current.unionByName(incoming), ["page_id", "domain"],
                                ["created_at", "page_title"]).select(*PAGE_VERSION_COLUMNS)


def merge_page_store(spark: SparkSession, root: str, initial: DataFrame, events: DataFrame) -> DataFrame:
    """Merge clean events into the page store under ``root`` and return it.

    The first merge starts from ``initial``; every later one from the result of the
    one before, which it replaces.
    """
    shared_dir(spark)
    resolve = lambda rows: tables.latest_by_key(rows, tables.PAGES_BY_ID_KEY, ["created_at", "page_title"]).select(*PAGE_VERSION_COLUMNS)
    store = MergedTable(spark, root, STORED_PAGE, bucket_of(F.col("page_id"), BUCKETS), resolve, tables.PAGES_BY_ID_KEY)
    if not store.exists():
        store.replace(initial.select(*PAGE_VERSION_COLUMNS))
    store.add(events.withColumn("page_id", F.col("page_id").cast("long")), uuid.uuid4().hex, 0)
    store.compact()
    return store.read()
