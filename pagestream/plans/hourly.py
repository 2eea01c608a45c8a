"""Hourly page counts kept current batch by batch, by the hour in which pages first arrived.

Two stored tables carry the counts from batch to batch: the hour in which each key of
the creation log first arrived, and the number of pages per cell (hour of creation,
domain, bot flag, hour of arrival). A batch is compared only with the stored keys of
the days it touches. What it really adds, or moves to an earlier arrival, becomes a
small set of signed changes to the cells; repeated events change nothing. A report for
any time then counts just what had arrived by then, without reading an event again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.operators import reports, tables
from pagestream.plans.merged import PARTITION_COLUMN, MergedTable
from pagestream.schemas import ARRIVED_KEY, HOURLY_CELL
from pagestream.session import shared_dir

CELL = ["hour", "domain", "user_is_bot", "arrived"]
#: The arrival hour of events without a readable arrival time: before any other.
ALWAYS = "0001-01-02 00:00:00"


def arrival_hour(arrival: Column) -> Column:
    return F.coalesce(F.date_trunc("hour", arrival), F.lit(ALWAYS).cast("timestamp"))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest ``arrived`` of each creation-log key."""
    return rows.groupBy(*tables.DOMAIN_STATS_KEY).agg(F.min("arrived").alias("arrived"))


def _cells(keys: DataFrame, arrived: str, sign: int) -> DataFrame:
    return keys.select(F.date_trunc("hour", "created_at").alias("hour"), "domain", "user_is_bot", F.col(arrived).alias("arrived"), F.lit(sign).cast("long").alias("pages"))


def summed(cells: DataFrame) -> DataFrame:
    """Cells with their changes added up; cells that have become empty go."""
    return cells.groupBy(*CELL).agg(F.sum("pages").alias("pages")).where("pages <> 0")


class HourlyCounts:
    """The stored keys and cells under ``root``; batches come from one writer, in the order of their numbers."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 12):
        shared_dir(spark)
        day = lambda column: F.date_format(column, "yyyy-MM-dd")
        self.keys = MergedTable(spark, f"{root}/keys", ARRIVED_KEY, day("created_at"), first_arrivals, tables.DOMAIN_STATS_KEY)
        self.counts = MergedTable(spark, f"{root}/cells", HOURLY_CELL, day("hour"), summed, CELL)
        self.compact_every = compact_every

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count a batch of clean events with their ``arrival``.

        The changes of the cells are stored before the keys that caused them. A batch
        run again after a crash in between finds its changes stored and only adds the keys.
        """
        new = first_arrivals(events.withColumn("arrived", arrival_hour(F.col("arrival")))).persist()
        try:
            changes = _cells(new, "arrived", 1)
            if self.keys.exists():
                days = [r[0] for r in new.select(F.date_format("created_at", "yyyy-MM-dd")).distinct().collect()]
                known = self.keys.rows_where(F.col(PARTITION_COLUMN).isin(days)).withColumnRenamed("arrived", "before")
                moved = new.join(known, tables.DOMAIN_STATS_KEY, "left").where("before is null or arrived < before")
                changes = _cells(moved, "arrived", 1).union(_cells(moved.where("before is not null"), "before", -1))
            self.counts.add(summed(changes), "", batch_id)
            self.keys.add(new, "", batch_id)
        finally:
            new.unpersist()
        for table in (self.counts, self.keys):
            if len(table.pending()) >= self.compact_every:
                table.compact()

    def cells(self) -> DataFrame:
        """``hour, domain, user_is_bot, arrived, pages``: pages created in an hour that first arrived in another."""
        return self.counts.read()

    def rolling_domain_stats(self) -> DataFrame:
        """The hourly report of every refresh with all that has arrived so far, from the stored counts alone."""
        return reports.rolling_domain_counts(self.cells().groupBy("hour", "domain").agg(F.sum("pages").alias("created_pages")))

    def rolling_bot_stats(self) -> DataFrame:
        """The bot report of every refresh with all that has arrived so far, from the stored counts alone."""
        return reports.rolling_bot_counts(self.cells().where("user_is_bot").groupBy("hour", "domain").agg(F.sum("pages").alias("n")))

    def seen_by(self, lo, hi, refresh) -> DataFrame:
        """Pages per (hour, domain) with lo <= hour < hi that had arrived before ``refresh``; reads only those days."""
        at = lambda t: F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        days = F.col(PARTITION_COLUMN).between(lo.strftime("%Y-%m-%d"), hi.strftime("%Y-%m-%d"))
        rows = self.counts.rows_where(days & (F.col("hour") >= at(lo)) & (F.col("hour") < at(hi)))
        return rows.where(F.col("arrived") < at(refresh)).groupBy("hour", "domain").agg(F.sum("pages").alias("created_pages"))


def revisions(cells: DataFrame) -> DataFrame:
    """How each hourly count of a domain grew with the hours in which pages arrived.

    ``arrived_hour`` is null for pages without a readable arrival time. The counts of
    one hour and domain have a row for each hour of arrival at most, so the running
    totals are small windows.
    """
    bots = F.sum(F.when(F.col("user_is_bot"), F.col("pages")).otherwise(0))
    added = cells.groupBy("arrived", "hour", "domain").agg(F.sum("pages").alias("added_pages"), bots.alias("bots"))
    so_far = Window.partitionBy("hour", "domain").orderBy("arrived").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("arrived") != F.lit(ALWAYS).cast("timestamp"), F.col("arrived"))
    return added.select(known.alias("arrived_hour"), F.col("hour").alias("time_start"), "domain", "added_pages",
                        F.sum("added_pages").over(so_far).alias("created_pages"), F.sum("bots").over(so_far).alias("created_by_bots"))
