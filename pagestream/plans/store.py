"""The five keyed tables stored as Parquet, with idempotent merges.

Parquet has no primary keys, so each table is laid out so that a key always lands in
the same storage partition: the user, page and domain tables in a hash bucket of their
leading key column, so that a lookup by it reads one partition; the two time-keyed
tables by the UTC date of the event. Because the winner among equal keys is the
greatest version and not the last arrival, merging batches in any order, or merging
one twice, gives the same table as a one-shot build. ``merged`` has the storage itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestream.operators import tables
from pagestream.plans.merged import PARTITION_COLUMN, MergedTable
from pagestream.schemas import PAGE_EVENT
from pagestream.session import shared_dir

# Hash buckets of the key-partitioned tables. Choose as many as give partitions of
# some GB at the target scale; the default suits a single machine.
BUCKETS = 16
# Deltas kept before a merge folds them into the base; 0 leaves that to a job of its own.
COMPACT_EVERY = 0

# How each table is resolved when existing rows meet new ones.
_VERSIONED = {
    "user_pages": (tables.USER_PAGES_KEY, ["created_at", "page_title"]),
    "pages_by_id": (tables.PAGES_BY_ID_KEY, ["created_at", "page_title"]),
    "pages_by_date": (tables.PAGES_BY_DATE_KEY, ["page_title", "user_text"]),
}
_COLUMNS = {
    "domain_pages": ["domain", "page_id"],
    "user_pages": ["user_id", "page_id", "page_title", "created_at"],
    "pages_by_id": ["page_id", "domain", "page_title", "created_at"],
    "pages_by_date": ["user_id", "created_at", "page_id", "page_title", "user_text"],
    "domain_stats": ["domain", "created_at", "user_is_bot", "page_id"],
}


def bucket_of(value: Column, buckets: int) -> Column:
    return F.format_string("%03d", F.pmod(F.xxhash64(value), F.lit(buckets)))


def partition_of(table: str, buckets: int = BUCKETS) -> Column:
    """The storage partition of a row: event date for time-keyed tables, else a hash bucket of the leading key column."""
    if table in ("pages_by_date", "domain_stats"):
        return F.date_format("created_at", "yyyy-MM-dd")
    return bucket_of(F.col(tables.TABLE_KEYS[table][0]), buckets)


def resolve(table: str, rows: DataFrame) -> DataFrame:
    """One row per key of ``table`` under its winner rule."""
    if table in _VERSIONED:
        key, order = _VERSIONED[table]
        return tables.latest_by_key(rows, key, order).select(*_COLUMNS[table])
    return rows.select(*_COLUMNS[table]).distinct()


def project(table: str, events: DataFrame) -> DataFrame:
    """The rows one batch of clean events contributes to ``table``, already resolved.

    Rows with a null in any key column are left out, so a table never holds a
    partial key even if fed events that skipped cleaning.
    """
    keyed = events.dropna(subset=tables.TABLE_KEYS[table])
    return tables.TABLE_BUILDERS[table](keyed).select(*_COLUMNS[table])


class KeyedTableStore:
    """The five keyed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, compact_every: int = COMPACT_EVERY):
        shared_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.buckets = buckets
        self.tables = {name: self._table(name) for name in tables.TABLE_NAMES}

    def _table(self, name: str) -> MergedTable:
        schema = T.StructType([PAGE_EVENT[c] for c in _COLUMNS[name]])
        return MergedTable(self.spark, f"{self.root}/{name}", schema, partition_of(name, self.buckets),
                           lambda rows: resolve(name, rows), tables.TABLE_KEYS[name])

    def exists(self, table: str) -> bool:
        return self.tables[table].exists()

    # -- reading -----------------------------------------------------------

    def read_with_partition(self, table: str) -> DataFrame:
        """The current table with its storage partition column."""
        return self.tables[table].read_with_partition()

    def read(self, table: str) -> DataFrame:
        return self.tables[table].read()

    def lookup(self, table: str, value: int | str) -> DataFrame:
        """The rows of a key-partitioned table whose leading key column is ``value``.

        The value's hash bucket becomes a partition filter, so one storage partition
        is read, and in it only row groups whose statistics and Bloom filter match.
        """
        leading = tables.TABLE_KEYS[table][0]
        key = F.lit(value).cast(PAGE_EVENT[leading].dataType)
        return self.tables[table].rows_where((F.col(PARTITION_COLUMN) == bucket_of(key, self.buckets)) & (F.col(leading) == key))

    # -- writing -----------------------------------------------------------

    def each_table(self, work, names: list[str] | None = None) -> None:
        """Run ``work(table)`` for every table; the tables are independent, so their
        Spark jobs are submitted concurrently and share the cluster."""
        names = names or tables.TABLE_NAMES
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for future in [pool.submit(work, t) for t in names]:
                future.result()

    def build(self, events: DataFrame, names: list[str] | None = None) -> None:
        """Write tables from scratch from all clean events."""
        self.each_table(lambda table: self.tables[table].replace(project(table, events)), names)

    def merge(self, events: DataFrame, names: list[str] | None = None, seq: int | str | None = None) -> None:
        """Merge one batch of clean events into every table.

        ``seq`` is the batch's number, or the writer's name, a hyphen and the number. A
        batch that is run again must keep it; writers at the same time must have
        different names. Without one, the batch counts as the only one of a new writer.
        """
        writer, _, number = f"{uuid.uuid4().hex}-0".rpartition("-") if seq is None else str(seq).rpartition("-")
        batch = events.persist()
        try:
            self.each_table(lambda table: self._merge_one(table, batch, writer, int(number)), names)
        finally:
            batch.unpersist()

    def _merge_one(self, table: str, batch: DataFrame, writer: str, number: int) -> None:
        # A delta holds the batch's rows as they are: keys are resolved when the
        # table is read and when deltas are folded in, so writing needs no shuffle.
        target = self.tables[table]
        target.add(batch.dropna(subset=tables.TABLE_KEYS[table]), writer, number)
        if self.compact_every and len(target.pending()) >= self.compact_every:
            target.compact()

    def compact(self, table: str) -> None:
        """Fold a table's pending deltas into its base; for one job at a time."""
        self.tables[table].compact()

    def compact_all(self, names: list[str] | None = None) -> None:
        self.each_table(self.compact, names)

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        counts = None
        for table in names or tables.TABLE_NAMES:
            one = self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count")
            counts = one if counts is None else counts.unionByName(one)
        return counts


def scan_domain_stats(store: KeyedTableStore, domain: str, lo, hi) -> DataFrame:
    """Creation-log rows of one domain with lo <= created_at < hi, reading only the dates in range.

    The date partitions to read are derived from the bounds, so the scan
    prunes partitions before any file is opened; the domain and time tests
    are pushed into the Parquet reader.
    """
    first = lo.strftime("%Y-%m-%d")
    last = (hi - _dt.timedelta(microseconds=1)).strftime("%Y-%m-%d")
    rows = store.read_with_partition("domain_stats").where(
        (F.col(PARTITION_COLUMN) >= F.lit(first)) & (F.col(PARTITION_COLUMN) <= F.lit(last))
        & (F.col("domain") == F.lit(domain))
        & (F.col("created_at") >= F.lit(lo).cast("timestamp")) & (F.col("created_at") < F.lit(hi).cast("timestamp")))
    return rows.select(*_COLUMNS["domain_stats"])
