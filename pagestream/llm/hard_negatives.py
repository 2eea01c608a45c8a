"""Hard-negative mining by a branch-and-bound scan over vertically stored vectors.

Blocks of vectors are held one dimension after the other. For each anchor a block's
dimensions are read from the one where the anchor is largest in magnitude to the
smallest. What the dimensions still unread can add to a score lies between bounds made
of each dimension's least and greatest value; candidates whose bounds rule them out
leave the candidate bitmap, so later dimensions are read for few vectors. A first scan
finds each anchor's positives. A second one finds, for the window of scores that each
positive allows, the highest-scoring vectors of other labels. Both are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestream.llm.pivot_search import matrix
from pagestream.llm.stored import stored

POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most so many percent of the positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: The most vectors, and the most anchors, that meet in one task's group.
BLOCK_VECTORS, BLOCK_ANCHORS = 8_192, 8_192
#: Dimensions read between two prunings.
STEP = 8
STEPS_PER_UNIT = 256
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class VerticalBlock:
    """Vectors by dimension, with the least and greatest value of each."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.sort_by("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        table = matrix(rows["v"].combine_chunks(), width)
        largest = max(abs(int(table.min(initial=0))), abs(int(table.max(initial=0))))
        # Sums stay exact in any case: as floats below 2**53, beyond 2**63 as Python integers.
        self.kind = np.float64 if width * largest ** 2 < 1 << 53 else np.int64 if width * largest ** 2 < 1 << 62 else object
        self.dimensions = np.ascontiguousarray(table.T).astype(self.kind)
        self.least, self.greatest = self.dimensions.min(1), self.dimensions.max(1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates that ``needed`` keeps, given the least and greatest score each can reach."""
        anchor = anchor.astype(self.kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        rest = [np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(0), ends.max(0))]
        bitmap = candidates.copy()
        places = np.flatnonzero(bitmap)
        scores = np.zeros(len(places), self.kind)
        for at in range(0, len(order), STEP):
            if not len(places):
                break
            read = order[at:at + STEP]
            scores = scores + anchor[read] @ self.dimensions[np.ix_(read, places)]
            done = min(at + STEP, len(order))
            stay = needed(scores + rest[0][done], scores + rest[1][done])
            bitmap[places[~stay]] = False
            places, scores = places[stay], scores[stay]
        return places, scores


def among_highest(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can still be one of the ``k`` highest scores, ties included."""
    def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.sort(low)[-k] if len(low) > k else np.ones(len(low), bool)
    return needed


def in_windows(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can still be one of the ``k`` highest scores within any of the windows, ties included."""
    def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in windows:
            inside = np.sort(low[(low >= least) & (high <= most)])
            stay |= (low <= most) & (high >= (inside[-k] if len(inside) >= k else least))
        return stay
    return needed


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores' places, ties to the earlier one; places ascend with vec_id."""
    return np.argsort(-scores, kind="stable")[:k]


FOUND = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def _table(found: list[tuple[int, ...]], width: int) -> pa.Table:
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(FOUND, zip(*found) if found else [[]] * width)})


def _positive_finder(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(vectors) and len(anchors):
            block = VerticalBlock(vectors, width)
            for anchor, label, v in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(), matrix(anchors["anchor"].combine_chunks(), width)):
                places, scores = block.scan(v, (block.labels == label) & (block.ids != anchor), among_highest(k))
                found += [(anchor, int(block.ids[places[i]]), int(scores[i])) for i in _best(places, scores, k)]
        return _table(found, 3)
    return find


def score_window(positive: int, low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> tuple[int, int]:
    """The least and greatest whole score between both percentages of a positive's score; empty below zero."""
    return -(-low_percent * positive // 100), high_percent * positive // 100


def _negative_finder(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, ...]] = []
        if len(vectors) and len(anchors):
            block = VerticalBlock(vectors, width)
            for anchor, label, positives, v in zip(anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(), anchors["positives"].to_pylist(), matrix(anchors["anchor"].combine_chunks(), width)):
                windows = [score_window(p["positive_score"]) for p in positives]
                places, scores = block.scan(v, block.labels != label, in_windows(windows, k))
                for p, (least, most) in zip(positives, windows):
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    for i in inside[_best(places[inside], scores[inside], k)]:
                        found.append((anchor, p["positive_id"], p["positive_score"], int(block.ids[places[i]]), int(scores[i])))
        return _table(found, 5)
    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and positive, the best-scoring vectors of other labels within the positive's window of scores.

    ``vectors`` has vec_id (distinct), label (long) and v (array<long>); a score is an
    inner product with the anchor, and ties go to the smaller vec_id. An anchor's
    positives are its highest-scoring other rows of the same label. Rows with a null
    take no part, and a shorter vector counts as filled up with zeros. Anchors without
    positives or negatives, no anchors and no rows give no rows; other columns are ignored.
    """
    rows = stored(vectors.where("vec_id is not null and label is not null and v is not null").select("vec_id", F.col("label").cast("long"), "v"), "labelled-vectors")
    n, width, n_anchors = rows.agg(F.count("*"), F.max(F.size("v")), F.count_if(is_anchor)).first()
    if not n_anchors or not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    parts, groups = -(-n // BLOCK_VECTORS), -(-n_anchors // BLOCK_ANCHORS)
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    blocks = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), numbers(groups).alias("group"), "vec_id", "label", "v")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("v").alias("anchor"))

    def scanned(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], width: int) -> DataFrame:
        dealt = anchors.select(numbers(parts).alias("part"), F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"), *anchors.columns)
        return blocks.groupBy("part", "group").cogroup(dealt.groupBy("part", "group")).applyInArrow(find, ", ".join(f"{name} long" for name in FOUND[:width]))

    near = scanned(anchors, _positive_finder(width, positives), 3)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    far = scanned(anchors.join(near, "anchor_id"), _negative_finder(width, negatives), 5)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with components in steps of 1/256.

    ``embeddings`` has vec_id, label and embedding; vectors with null or non-finite
    components take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    return mine_hard_negatives(embeddings.where(usable).select("vec_id", "label", steps.alias("v")), F.col("vec_id") % 50 == 0)
