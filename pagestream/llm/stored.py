"""Intermediate tables: written once to the shared folder and read back, which cuts lineage for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.session import new_run_dir

BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    Later steps read files that every executor reaches, so a lost executor
    costs a re-read, never a recomputation of what came before.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows_of(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the stored one-column table ``keys``.

    The keys are broadcast only when they are few (counted first); a longer
    list takes an ordinary shuffled join.
    """
    few = keys.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(keys) if few else keys, key, "left_semi")
