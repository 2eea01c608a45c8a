"""Exact top-k inner-product search over a pivot-distance index.

Vectors get one more component that brings them all to the same length; then the
largest inner product belongs to the nearest vector, and distances obey the
triangle inequality. Each vector is keyed by its nearest pivot and its distance
from it; distances are cut into annuli. A query first searches the annuli nearest
to it until they hold k vectors, which gives a score to beat. By the triangle
inequality an annulus bounds the score of all its vectors, so only annuli that can
still hold a better one are searched after that. The answer is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.llm.stored import stored
from pagestream.sources.files import table_path

#: Pivots are a sample of this many vectors; every vector is indexed.
PIVOTS, RINGS = 16, 4
#: The most vectors, and the most queries, that meet in one task's group.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 4_096
FOUND = "query_id long, vec_id long, score long"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class PivotIndex:
    """Pivots, the common length of all vectors, and the bounds and size of each annulus."""

    def __init__(self, pivots: np.ndarray, longest: int) -> None:
        self.pivots, self.longest = pivots.astype(float), float(longest)
        self.extra = np.sqrt(np.maximum(self.longest - (self.pivots ** 2).sum(1), 0))
        self.annuli = np.zeros((0, 5))

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """From each vector to each pivot, in the space with one more component (0 for queries)."""
        v = vectors.astype(float)
        square = (v ** 2).sum(1)
        inner = v @ self.pivots.T
        if queries:
            square = square + self.longest
        else:
            inner += np.sqrt(np.maximum(self.longest - square, 0))[:, None] * self.extra
            square = np.full(len(v), 2 * self.longest)
        return np.sqrt(np.maximum(square[:, None] - 2 * inner, 0))

    def best_scores(self, vectors: np.ndarray) -> np.ndarray:
        """For each query and annulus, a score that no vector in it can exceed."""
        pivot, low, high = self.annuli[:, 0].astype(int), self.annuli[:, 2], self.annuli[:, 3]
        far = self.distances(vectors, True)[:, pivot]
        gap = np.maximum(np.maximum(far - high, low - far), 0)
        bound = ((vectors.astype(float) ** 2).sum(1)[:, None] + self.longest - gap ** 2) / 2
        return bound + 1 + 1e-9 * self.longest


def _keyed(index: PivotIndex):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = index.distances(matrix(batch.column("v"), index.pivots.shape[1]), False)
            near = far.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(far)), near])], ["vec_id", "v", "pivot", "far"])
    return key


def _visits(index: PivotIndex, k: int, first: bool):
    """The annuli each query searches: at first the nearest that hold more than k vectors, then all others that can beat its score so far."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = index.annuli[:, 4]
        for batch in batches:
            bound = index.best_scores(matrix(batch.column("v"), index.pivots.shape[1]))
            order = np.argsort(-bound, axis=1, kind="stable")
            before = np.cumsum(count[order], axis=1) - count[order]
            opening = np.zeros(bound.shape, bool)
            np.put_along_axis(opening, order, before <= k, 1)
            least = batch.column("least").to_numpy(zero_copy_only=False)
            chosen = opening if first else ~opening & (bound >= least[:, None])
            query, annulus = np.nonzero(chosen)
            rows = pa.array(query)
            yield pa.RecordBatch.from_arrays([pa.array(annulus.astype(np.int32)), *(batch.column(c).take(rows) for c in ("query_id", "v", "least"))], ["annulus", "query_id", "v", "least"])
    return visit


def _searcher(width: int, exact_floats: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        kind = float if exact_floats else np.int64
        ids = vectors["vec_id"].to_numpy()
        table = matrix(vectors["v"].combine_chunks(), width).astype(kind).T if len(ids) else np.zeros((width, 0), kind)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, len(queries) if len(ids) else 0, 256):
            part = queries.slice(at, 256).combine_chunks()
            names, least = part["query_id"].to_numpy(), part["least"].to_numpy()
            scores = matrix(part["v"].combine_chunks(), width).astype(kind) @ table
            good = (scores >= least[:, None]) & (ids != names[:, None])
            for q in np.flatnonzero(good.any(1)).tolist():
                mine = np.flatnonzero(good[q])
                if len(mine) > k:
                    mine = mine[np.argsort(-scores[q, mine], kind="stable")[:k]]
                out.append((np.full(len(mine), names[q]), ids[mine], scores[q, mine].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query with all other rows.

    ``vectors`` has vec_id (distinct) and v (array<long>). Ties go to the smaller
    vec_id; with fewer than k other rows, all are returned. Null vectors take no
    part, and a shorter vector counts as filled up with zeros. No rows, or no
    queries, give no result.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where("vec_id is not null and v is not null").select("vec_id", "v"), "vectors")
    length = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest, width, n_queries = rows.agg(F.max(length), F.max(F.size("v")), F.count_if(is_query)).first()
    if not n_queries or not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    index = PivotIndex(matrix(pa.array([r.v for r in sample], pa.list_(pa.int64())), width), longest)

    keyed = stored(rows.mapInArrow(_keyed(index), "vec_id long, v array<long>, pivot int, far double"), "keyed")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("far", [i / RINGS for i in range(1, RINGS)]).alias("cuts"))
    keyed = keyed.join(F.broadcast(cuts), "pivot").withColumn("ring", F.size(F.filter("cuts", lambda c: c < F.col("far")))).drop("cuts")
    sizes = keyed.groupBy("pivot", "ring").agg(F.min("far"), F.max("far"), F.count("*")).orderBy("pivot", "ring").collect()
    index.annuli = np.array([tuple(r) for r in sizes], float)
    parts = [-(-int(r[4]) // BLOCK_VECTORS) for r in sizes]
    known = spark.createDataFrame([(r[0], r[1], i, parts[i]) for i, r in enumerate(sizes)], "pivot int, ring int, annulus int, parts int")
    query_parts = -(-n_queries // BLOCK_QUERIES)
    blocks = (keyed.join(F.broadcast(known), ["pivot", "ring"])
              .select("annulus", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("group"), "vec_id", "v"))
    search = _searcher(width, longest < 1 << 52, k)

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        visits = queries.mapInArrow(_visits(index, k, first), "annulus int, query_id long, v array<long>, least long")
        visits = visits.join(F.broadcast(known.select("annulus", "parts")), "annulus").select(
            "annulus", F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"), F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int").alias("group"), "query_id", "v", "least")
        keys = ["annulus", "part", "group"]
        return blocks.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(search, FOUND)

    lowest = -(1 << 63)
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "v")
    opening = stored(_ranked(searched(queries.withColumn("least", F.lit(lowest)), True), k), "opening")
    beaten = opening.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    rest = queries.join(beaten, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(lowest)))
    return _ranked(opening.select("query_id", "vec_id", "score").union(searched(rest, False)), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows most like every twentieth embedding, by inner product of components in steps of 1/64."""
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_products(rows.where(usable).select("vec_id", steps.alias("v")), F.col("vec_id") % 20 == 0, 20)
