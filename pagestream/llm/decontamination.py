"""Benchmark decontamination: a broadcast hash set of benchmark n-grams against every training window.

Benchmark items become windows of ten consecutive normalised words (a shorter
item is one window). Each training window is looked up in the set by one 64-bit
hash and verified by a second, independent one, so a chance match is out of reach
for any corpus. The set is broadcast in blocks of at most ``BLOCK_WINDOWS``
windows; a benchmark that needs more blocks takes one scan for each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm import bytescan
from pagestream.llm.stored import stored
from pagestream.sources.files import table_path

WINDOW = 10
BLOCK_WINDOWS = 2_000_000
#: Everything in ASCII but digits and letters separates words; characters beyond ASCII belong to them.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FINDING, CHECKING = bytescan.byte_values(SEPARATORS, 1), bytescan.byte_values(SEPARATORS, 2)
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("item_id")
        for row, end, data, offsets in bytescan.text_slices(batch.column("text")):
            found, owner, _, _ = bytescan.words(data, offsets, FINDING)
            check = bytescan.words(data, offsets, CHECKING)[0]
            count = np.bincount(owner, minlength=end - row)
            for size in np.unique(np.minimum(count[count > 0], WINDOW)):
                h, at = bytescan.windows(found, owner, int(size))
                c, _ = bytescan.windows(check, owner, int(size))
                mine = np.minimum(count[owner[at]], WINDOW) == size
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[at][mine] + row)), pa.array(np.full(mine.sum(), size, np.int32)), pa.array(h[mine].view(np.int64)), pa.array(c[mine].view(np.int64))],
                    ["item_id", "size", "found", "check"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row for each distinct window of an item: item_id, its number of words, and both hashes."""
    return benchmark.select("item_id", "text").where("item_id is not null").mapInArrow(_item_windows, "item_id long, size int, found long, check long").distinct()


class WindowSet:
    """Windows sorted by hash, with the items that each belongs to."""

    def __init__(self, rows: list) -> None:
        table = np.array([(r.size, r.found, r.check, r.item_id) for r in rows], np.int64).reshape(-1, 4)
        self.by_size = {}
        for size in np.unique(table[:, 0]):
            part = table[table[:, 0] == size]
            part = part[np.lexsort((part[:, 3], part[:, 2], part[:, 1]))]
            keys, first = np.unique(part[:, 1:3], axis=0, return_index=True)
            self.by_size[int(size)] = (np.ascontiguousarray(keys[:, 0]), keys[:, 1], first, np.append(first[1:], len(part)), part[:, 3])

    def search(self, size: int, found: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given windows are in the set, and where."""
        keys, checks, *_ = self.by_size[size]
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == found)
        hit = hit[checks[at[hit]] == check[hit]]
        return hit, at[hit]


def _scanner(held):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WindowSet = held.value
        for batch in batches:
            ids = batch.column("doc_id")
            for row, end, data, offsets in bytescan.text_slices(batch.column("text")):
                found, owner, starts, ends = bytescan.words(data, offsets, FINDING)
                check = bytescan.words(data, offsets, CHECKING)[0] if len(found) else found
                edge, pairs = np.zeros(len(found) + 1, np.int64), []
                for size, (_, _, first, last, items) in known.by_size.items():
                    h, at = bytescan.windows(found, owner, size)
                    c, _ = bytescan.windows(check, owner, size)
                    hit, where = known.search(size, h.view(np.int64), c.view(np.int64))
                    edge += np.bincount(at[hit], minlength=len(edge)) - np.bincount(at[hit] + size, minlength=len(edge))
                    seen = np.unique(np.stack([owner[at[hit]], where], 1), axis=0) if len(hit) else np.zeros((0, 2), np.int64)
                    pairs += [(doc, item) for doc, w in seen.tolist() for item in items[first[w]:last[w]].tolist()]
                covered = np.cumsum(edge[:-1]) > 0
                items_of: list[set[int]] = [set() for _ in range(end - row)]
                for doc, item in pairs:
                    items_of[doc].add(item)
                spans: list[list[dict]] = [[] for _ in range(end - row)]
                index = np.arange(len(found)) - np.searchsorted(owner, np.arange(end - row))[owner] if len(found) else starts
                turn = np.flatnonzero(covered & np.append(True, ~covered[:-1] | (owner[1:] != owner[:-1]))) if len(found) else starts
                stop = np.flatnonzero(covered & np.append(~covered[1:] | (owner[1:] != owner[:-1]), True)) if len(found) else starts
                for a, b in zip(turn.tolist(), stop.tolist()):
                    spans[owner[a]].append({"start": int(index[a]), "end": int(index[b]) + 1})
                columns = [ids.slice(row, end - row), pa.array(np.bincount(owner, minlength=end - row).astype(np.int64)), pa.array(spans, _HITS), pa.array([sorted(x) for x in items_of], pa.list_(pa.int64()))]
                names = ["doc_id", "n_words", "hits", "items"]
                yield pa.RecordBatch.from_arrays(columns, names)
    return scan


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the word ranges in ``hits``."""
    for batch in batches:
        ids, hits = batch.column("doc_id"), batch.column("hits").to_pylist()
        for row, end, data, offsets in bytescan.text_slices(batch.column("text")):
            _, owner, starts, ends = bytescan.words(data, offsets, FINDING)
            first, clean = np.searchsorted(owner, np.arange(end - row)), []
            for k in range(end - row):
                parts, begin = [], offsets[k]
                for hit in hits[row + k]:
                    parts.append(data[begin:starts[first[k] + hit["start"]]].tobytes())
                    begin = ends[first[k] + hit["end"] - 1]
                clean.append(b"".join([*parts, data[begin:offsets[k + 1]].tobytes()]).decode())
            yield pa.RecordBatch.from_arrays([ids.slice(row, end - row), pa.array(clean, pa.string())], ["id", "clean"])


RESULT = "doc_id long, n_words long, hits array<struct<start:long,end:long>>, items array<long>"


def _held(windows: DataFrame, blocks: int, block: int):
    rows = windows.where(F.pmod(F.xxhash64("found"), F.lit(blocks)) == block).collect()
    return windows.sparkSession.sparkContext.broadcast(WindowSet(rows))


def _block_hits(texts: DataFrame, windows: DataFrame, blocks: int, block: int) -> DataFrame:
    """The stored hits of one block, whose windows are released before the next block is collected."""
    held = _held(windows, blocks, block)
    hits = stored(texts.mapInArrow(_scanner(held), RESULT), "block-hits")
    held.destroy()
    return hits


def find_contamination(documents: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``doc_id, n_words, hits, items`` for every document.

    ``hits`` are the word ranges covered by benchmark windows (end exclusive, in
    order, apart from each other), ``items`` the sorted ids of the items they come
    from. A null or wordless text has no words and no hits; an empty benchmark, or
    items without words or id, hit nothing. Documents must have distinct doc_ids
    when the benchmark takes several blocks. Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    blocks = -(-windows.count() // block_windows) or 1
    texts = documents.select("doc_id", "text")
    if blocks == 1:
        return texts.mapInArrow(_scanner(_held(windows, 1, 0)), RESULT)
    scans = [_block_hits(texts, windows, blocks, k) for k in range(blocks)]
    every = scans[0]
    for more in scans[1:]:
        every = every.union(more)
    return every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        merged(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def merged(ranges: Column) -> Column:
    """Sorted ranges with those that overlap or touch joined into one."""
    last = lambda done: F.element_at(done, -1)
    grown = lambda done, r: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done).start.alias("start"), F.greatest(last(done).end, r.end).alias("end"))))
    return F.aggregate(ranges, F.slice(ranges, 1, 1), lambda done, r: F.when(r.start <= last(done).end, grown(done, r)).otherwise(F.concat(done, F.array(r))))


def remove_contamination(documents: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``; all columns stay.

    A document that was nothing but benchmark text (no word is left) goes. All
    others stay, untouched where they hold no passage. The hits of all blocks are
    found on the unchanged text and cut at once. Texts are told apart by a hash of
    their own, so documents without an id are cleaned too.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_contamination(texts, benchmark, block_windows).where("size(hits) > 0").select("doc_id", "hits")
    found = stored(found.dropDuplicates(["doc_id"]), "contaminated")
    hit = stored(texts.join(found, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_cut, "id long, clean string"), "cleaned")
    # Named anew for each call, so no column of the documents can have these names.
    key, clean = f"id_{uuid.uuid4().hex}", f"clean_{uuid.uuid4().hex}"
    joined = documents.join(hit.toDF(key, clean), F.xxhash64("text") == F.col(key), "left")
    worded = F.col(clean).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    return joined.where(F.col(key).isNull() | worded).withColumn("text", F.coalesce(clean, "text")).select(documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the items they come from."""
    found = find_contamination(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
