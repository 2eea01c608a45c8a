"""Reading the input tables and the stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestream.schemas import ARCHIVED_EVENT, FEED_MESSAGE


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table (file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic messages (key, value, topic, partition, offset, timestamp, timestampType)."""
    return spark.read.schema(FEED_MESSAGE).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive of received page-creation payloads."""
    return spark.read.schema(ARCHIVED_EVENT).parquet(path)

