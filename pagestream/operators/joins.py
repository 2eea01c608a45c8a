"""Equi-joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task, so a key holding a third of
a table makes one task do a third of the work. Keys holding at least
``hot_fraction`` of the large side are found first; there are at most
``1 / hot_fraction`` of them, so that list is small by construction and is
broadcast. Rows of a hot key on the large side are spread over ``salts``
buckets by a hash of their other columns, and the matching rows of the small
side are repeated once per bucket; other keys join as usual (bucket 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32
HOT_FRACTION = 0.01
_SALT = "_salt"
_HOT = "_hot"


def hot_keys(large: DataFrame, key: list[str], hot_fraction: float = HOT_FRACTION) -> DataFrame:
    """Keys holding at least ``hot_fraction`` of the rows: at most ``1 / hot_fraction`` of them.

    The large side is aggregated once per key (combined map-side); the total
    is the sum of those counts.
    """
    counts = large.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(hot_fraction)).select(*key, F.lit(True).alias(_HOT))


def _spread(large: DataFrame, hot: DataFrame, key: list[str], salts: int) -> DataFrame:
    others = [F.col(c) for c in large.columns if c not in key]
    salt: Column = F.pmod(F.xxhash64(*others), F.lit(salts)) if others else F.lit(0)
    return (large.join(F.broadcast(hot), key, "left")
            .withColumn(_SALT, F.when(F.col(_HOT).isNotNull(), salt).otherwise(F.lit(0)).cast("int"))
            .drop(_HOT))


def _repeat(small: DataFrame, hot: DataFrame, key: list[str], salts: int) -> DataFrame:
    buckets = F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return (small.join(F.broadcast(hot), key, "left")
            .withColumn(_SALT, F.explode(buckets)).drop(_HOT))


def skew_safe_join(small: DataFrame, large: DataFrame, key: list[str], salts: int = SALTS,
                   hot_fraction: float = HOT_FRACTION, hot: DataFrame | None = None) -> DataFrame:
    """Inner equi-join of ``small`` and ``large`` on ``key`` with hot keys split over ``salts`` tasks."""
    hot = hot if hot is not None else hot_keys(large, key, hot_fraction)
    joined = _repeat(small, hot, key, salts).join(_spread(large, hot, key, salts), key + [_SALT])
    return joined.drop(_SALT)
