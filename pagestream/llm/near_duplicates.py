"""Near-duplicate documents by one-permutation MinHash, verified on full shingle sets.

Every document's distinct five-word shingles are hashed once. The hash range is
cut into bins, the least hash of each bin is one row of the signature, and an
empty bin borrows from a non-empty one picked by a fixed random sequence (optimal
densification). Bands of four rows make the buckets. Equal sets are first folded
into one representative; within a bucket, members are compared with a few of them only,
which joins large groups by few pairs, then all that are still in different groups with
each other. Large buckets take the last step as tiles of sets, without a row for each
pair. Every link is checked on the complete sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm import bytescan
from pagestream.llm.components import all_apart, crowded, grouped_in_buckets, similar_sets
from pagestream.llm.stored import keep_rows_of, stored
from pagestream.sources.files import table_path

SHINGLE_WORDS = 5
#: Sets are linked when 100 * |intersection| >= SIMILARITY * |union|.
SIMILARITY = 75
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Larger unresolved buckets are compared in tiles of so many sets, so many shingles at once.
SMALL_BUCKET, TILE, STRIPE = 64, 512, 4_096
#: Shingles that two sets may seem to lack in common because shortened hashes coincide.
SLACK = 3
SEPARATORS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
VALUES = bytescan.byte_values(SEPARATORS, 3)
#: For each attempt and bin, the bin that an empty one tries to borrow from.
BORROW = np.random.default_rng(4).integers(0, BINS, (4096, BINS))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle make one, none give an empty set."""
    for row, end, data, offsets in bytescan.text_slices(column):
        words, owner, _, _ = bytescan.words(data, offsets, VALUES)
        hashes, at = bytescan.windows(words, owner, SHINGLE_WORDS)
        bounds = np.searchsorted(owner[at], np.arange(end - row + 1))
        first = np.searchsorted(owner, np.arange(end - row + 1))
        for k in range(end - row):
            short = first[k + 1] - first[k]
            if 0 < short < SHINGLE_WORDS:
                yield bytescan.windows(words[first[k]:first[k + 1]], owner[first[k]:first[k + 1]], int(short))[0]
            else:
                yield np.unique(hashes[bounds[k]:bounds[k + 1]])


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket key for each band of the densified one-permutation signature of a non-empty sorted set, and a byte of each band's first row."""
    width = np.uint64((1 << 64) // BINS)
    first = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) * width)
    least = shingles[np.minimum(first, len(shingles) - 1)]
    full = (first < len(shingles)) & (least // width == np.arange(BINS, dtype=np.uint64))
    signature, empty = least.copy(), np.flatnonzero(~full)
    for pick in BORROW:
        if not len(empty):
            break
        signature[empty] = least[pick[empty]]
        empty = empty[~full[pick[empty]]]
    rows = signature.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = bytescan.mixed(keys * np.uint64(bytescan.BASE) + rows[:, k])
    return keys, rows[:, 0].astype(np.uint8)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands, sketches = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            keys, sketch = band_keys(found) if len(found) else (None, None)
            bands.append(keys.view(np.int64) if len(found) else None)
            sketches.append(sketch.view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def shared_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """The number of common items of every set on the left with every set on the right."""
    sides = []
    columns = np.intersect1d(left.flatten(), right.flatten())
    for sets in (left, right):
        items = sets.flatten().to_numpy()
        at = np.minimum(np.searchsorted(columns, items), max(len(columns) - 1, 0))
        row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        known = np.flatnonzero(columns[at] == items) if len(columns) else at[:0]
        known = known[np.argsort(at[known], kind="stable")]
        sides.append((row[known], at[known]))
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(columns), STRIPE):  # bounds memory whatever the number of items
        stripes = []
        for sets, (row, at) in zip((left, right), sides):
            first, last = np.searchsorted(at, (start, start + STRIPE))
            stripe = np.zeros((len(sets), min(STRIPE, len(columns) - start)), np.float32)
            stripe[row[first:last], at[first:last] - start] = 1
            stripes.append(stripe)
        counts += stripes[0] @ stripes[1].T
    return counts


def _tile_links(percent: int):
    def links(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(left) and len(right):
            sizes = [t["items"].combine_chunks().value_lengths().to_numpy() for t in (left, right)]
            # Items are shortened hashes, of which a few can coincide; links are checked on the full sets afterwards.
            shared = shared_counts(left["items"].combine_chunks(), right["items"].combine_chunks()) + SLACK
            components = [t["component"].to_numpy() for t in (left, right)]
            close = ((100 + percent) * shared >= percent * (sizes[0][:, None] + sizes[1])) & (components[0][:, None] != components[1])
            at_a, at_b = np.nonzero(close)
            a, b = left["id"].to_numpy()[at_a], right["id"].to_numpy()[at_b]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return links


def _still_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) among the members of unresolved buckets that are in different components.

    Small buckets give their pairs as rows. Large ones are cut into tiles; each task
    compares the sets of two tiles and returns close pairs only.
    """
    pairs = all_apart(members.where(F.col("n") <= SMALL_BUCKET), percent)
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    large = members.where(F.col("n") > SMALL_BUCKET).select("bucket", "id", "component", tiles.alias("tiles"), F.pmod(F.xxhash64("id"), tiles).cast("int").alias("tile"))
    short = sets.select(F.col("doc_id").alias("id"), F.transform("shingles", lambda h: F.shiftright(h, 32).cast("int")).alias("items"))
    large = large.join(short, "id")
    first = large.select("bucket", F.col("tile").alias("row"), F.explode(F.expr("sequence(tile, tiles - 1)")).alias("column"), "id", "component", "items")
    second = large.select("bucket", F.explode(F.expr("sequence(0, tile)")).alias("row"), F.col("tile").alias("column"), "id", "component", "items").toDF(*first.columns)
    keys = ["bucket", "row", "column"]
    return pairs.union(first.groupBy(*keys).cogroup(second.groupBy(*keys)).applyInArrow(_tile_links(percent), "a long, b long")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest doc_id that links of similarity 0.75 or more
    reach, the document itself included. Null, empty and wordless texts have no
    shingles and stay alone. doc_id must be distinct; other columns are ignored.
    """
    signed = stored(documents.select("doc_id", "text").mapInArrow(_signatures, "doc_id long, n_shingles long, content binary, bands array<long>, sketch array<long>"), "signatures")
    same = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    folded = stored(signed.drop("bands", "sketch").join(same, "content", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "folded")
    members = signed.join(folded.where("doc_id = first_id and n_shingles > 0").select("doc_id"), "doc_id").select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    members = stored(crowded(members), "buckets")
    sets = stored(keep_rows_of(documents.select("doc_id", "text"), stored(members.select(F.col("id").alias("doc_id")).distinct(), "candidates"), "doc_id")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingles")

    sizes = [F.col("n_shingles").alias(bound) for bound in ("fewest", "most")]
    groups = grouped_in_buckets(members, signed.select(F.col("doc_id").alias("id"), "sketch", *sizes), lambda pairs: similar_sets(pairs, sets, SIMILARITY), SIMILARITY,
                                lambda members, percent: _still_apart(members, sets, percent))
    if groups is None:
        return folded.select("doc_id", "n_shingles", F.col("first_id").alias("component_id"))
    return folded.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns.

    Documents without an id are not compared and all stay.
    """
    named = documents.where("doc_id is not null")
    kept = stored(near_duplicate_groups(named).where("doc_id = component_id").select("doc_id"), "kept")
    return keep_rows_of(named, kept, "doc_id").select(documents.columns).union(documents.where("doc_id is null"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, its group, and whether it is the one that stays."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents"))).withColumn("kept", F.expr("doc_id = component_id"))
