"""Report refresh: compute the three report documents and replace their snapshots.

A snapshot is one small Parquet folder per report, replaced as a whole. The
three documents are computed and written to a staging folder first; only when
all three exist are the snapshots switched, so a failed refresh leaves the
previous ones in place. Reading never clears anything, and a snapshot that
was never written reads as an empty result of the right schema.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestream.functions.columns import parse_utc
from pagestream.operators import reports
from pagestream.plans.hourly import HourlyCounts
from pagestream.plans.store import PARTITION_COLUMN, KeyedTableStore
from pagestream.schemas import BOT_DOC, HOURLY_DOC, TOP_USERS_DOC
from pagestream.session import read_text_file, write_text_file

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "domain_stats": HOURLY_DOC,
    "bot_stats": BOT_DOC,
    "top_users": TOP_USERS_DOC,
}


class SnapshotStore:
    """Report snapshots under one root: ``<root>/<report>/<version>`` plus a CURRENT marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, report: str) -> str:
        return f"{self.root}/{report}/CURRENT"

    def _current_version(self, report: str) -> str | None:
        return read_text_file(self.spark, self._marker(report))

    def stage(self, report: str, doc: DataFrame) -> str:
        version = f"v-{uuid.uuid4().hex[:12]}"
        doc.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{report}/{version}")
        return version

    def publish(self, report: str, version: str) -> None:
        write_text_file(self.spark, self._marker(report), version)

    def replace(self, report: str, doc: DataFrame) -> None:
        self.publish(report, self.stage(report, doc))

    def read(self, report: str) -> DataFrame:
        schema = SNAPSHOT_SCHEMAS[report]
        version = self._current_version(report)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{report}/{version}")

    def reset(self) -> None:
        """Replace every snapshot with an empty one; only on explicit request."""
        for report, schema in SNAPSHOT_SCHEMAS.items():
            self.replace(report, self.spark.createDataFrame([], schema))


def compute_reports(domain_stats: DataFrame, pages_by_date: DataFrame,
                    as_of: str | _dt.datetime) -> dict[str, DataFrame]:
    return {
        "domain_stats": reports.hourly_domain_stats_doc(domain_stats, as_of),
        "bot_stats": reports.bot_stats_doc(domain_stats, as_of),
        "top_users": reports.top_users_doc(pages_by_date, as_of),
    }


def refresh_reports(snapshots: SnapshotStore, domain_stats: DataFrame, pages_by_date: DataFrame,
                    as_of: str | _dt.datetime) -> DataFrame:
    """Compute all three reports, stage them, then switch the snapshots.

    Returns one row per stored document: report, window labels and the
    number of entries it holds.
    """
    docs = compute_reports(domain_stats, pages_by_date, as_of)
    staged = {name: snapshots.stage(name, doc) for name, doc in docs.items()}
    for name, version in staged.items():
        snapshots.publish(name, version)
    hourly = snapshots.read("domain_stats").select(
        F.lit("domain_stats").alias("report"), "time_start", "time_end",
        F.size("statistics").cast("long").alias("items"))
    bots = snapshots.read("bot_stats").select(
        F.lit("bot_stats").alias("report"), "time_start", "time_end",
        F.size("statistics").cast("long").alias("items"))
    top = snapshots.read("top_users").select(
        F.lit("top_users").alias("report"), "time_start", "time_end", F.size("users").cast("long").alias("items"))
    return hourly.unionByName(bots).unionByName(top)


def window_from_store(store: KeyedTableStore, table: str, as_of: str | _dt.datetime) -> DataFrame:
    """A date-partitioned keyed table restricted to the report window of ``as_of``.

    The window's dates become a partition filter, so only one or two days of
    the stored table are listed and read; the exact time test follows.
    """
    lo, hi = reports.report_window(as_of)
    first, last = lo.strftime("%Y-%m-%d"), (hi - _dt.timedelta(microseconds=1)).strftime("%Y-%m-%d")
    rows = store.read_with_partition(table).where(
        (F.col(PARTITION_COLUMN) >= F.lit(first)) & (F.col(PARTITION_COLUMN) <= F.lit(last)))
    return reports.window_rows(rows.drop(PARTITION_COLUMN), as_of)


def refresh_from_store(snapshots: SnapshotStore, store: KeyedTableStore, as_of: str | _dt.datetime) -> DataFrame:
    """Refresh the three reports from the stored keyed tables, reading only the window's dates."""
    return refresh_reports(snapshots, window_from_store(store, "domain_stats", as_of),
                           window_from_store(store, "pages_by_date", as_of), as_of)


def refresh_from_counts(snapshots: SnapshotStore, counts: HourlyCounts, as_of: str | _dt.datetime) -> None:
    """Replace the hourly snapshot from streamed counts, with the pages that had arrived before the hour of ``as_of``."""
    lo, hi = reports.report_window(as_of)
    seen = counts.seen_by(lo, hi, reports.floor_hour(parse_utc(as_of)))
    snapshots.replace("domain_stats", reports.hour_documents(reports.labelled_counts(seen)))
