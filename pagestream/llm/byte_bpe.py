"""Byte-level BPE over whole texts: long texts are pre-tokenised in overlapping chunks, in parallel.

A long text is cut into chunks that overlap. Each chunk is split by the tokenizer's
pattern from its own start; within the overlap two neighbours soon agree on a
boundary, and from there on they agree for good. The texts between such boundaries
are whole pre-tokens, so encoding them one by one gives what encoding the full text
would. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.sources.files import table_path

RANKS = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 2_048
#: Boundaries this near to a cut may owe their place to it (a contraction can be cut in two).
MARGIN = 4
IDS = "doc_id long, n_tokens long, ids binary"


def rank_file(folder: str | None = None, name: str = RANKS) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(4)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id; ids without a token have none."""
    known = encoding(path)._mergeable_ranks
    table = [b""] * (max(known.values()) + 1)
    for token, rank in known.items():
        table[rank] = token
    return table


def encoder(path: str, keys: list[str]) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(path).encode_ordinary
        for batch in batches:
            ids = [array("I", tokens(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                [*keys, "n_tokens", "ids"])
    return encode


def boundaries(text: str, start: int, final: bool) -> list[int]:
    """Where pre-tokens of a chunk begin, as places in the whole text, without those the cut may have moved."""
    last = len(text) if final else len(text) - MARGIN
    return [start + m.start() for m in regex.finditer(PATTERN, text) if m.start() <= last]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads, tails = [], []
        for text, start, final in zip(batch.column("text").to_pylist(), batch.column("start").to_pylist(), batch.column("final").to_pylist()):
            found = boundaries(text, start, final)
            heads.append([b for b in found if b < start + OVERLAP])
            tails.append([b for b in found if b >= start + len(text) - OVERLAP])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in ("doc_id", "start", "text")), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
            ["doc_id", "start", "text", "head", "tail"])


def pieces_of_long_texts(documents: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, start, text``: the texts cut at boundaries on which neighbouring chunks agree.

    Where two chunks share no boundary (a single pre-token longer than the
    overlap), they stay together in one piece.
    """
    size = F.length("text")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(size - OVERLAP - 1, F.lit(0)), F.lit(chunk)))
    chunks = documents.select("doc_id", "text", size.alias("size"), starts.alias("start")).select(
        "doc_id", F.col("start").cast("long"), F.expr(f"substring(text, start + 1, {chunk + OVERLAP})").alias("text"), F.expr(f"start + {chunk + OVERLAP} >= size").alias("final"))
    edges = chunks.repartition("doc_id", "start").mapInArrow(_edges, "doc_id long, start long, text string, head array<long>, tail array<long>")
    by_document = Window.partitionBy("doc_id").orderBy("start")
    joined = edges.withColumn("cut", F.when(F.col("start") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(by_document)))))
    joined = joined.withColumn("piece", F.count("cut").over(by_document)).withColumn("next", F.lead("start").over(by_document))
    whole = joined.groupBy("doc_id", "piece").agg(
        F.min("cut").alias("cut"), F.min("start").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", F.expr("if(next is null, text, left(text, cast(next - start as int)))").alias("part"), F.col("text").alias("full")))), lambda c: c.part), "").alias("body"),
        F.max_by("text", "start").alias("last_text"), F.max("start").alias("last_start"), F.max("next").alias("after"))
    whole = whole.withColumn("stop", F.lead("cut").over(Window.partitionBy("doc_id").orderBy("piece")))
    full = F.expr("if(stop is null, body, concat(body, substring(last_text, cast(after - last_start as int) + 1)))")
    return whole.withColumn("full", full).select("doc_id", F.col("cut").cast("long").alias("start"), F.expr(
        "substring(full, cast(cut - start as int) + 1, if(stop is null, length(full), cast(stop - cut as int)))").alias("text"))


def encode(documents: DataFrame, ranks: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ids are little-endian unsigned 32-bit integers, end to end.

    Null and empty texts have no tokens. Strings that look like special tokens are
    ordinary text. Long documents need distinct doc_ids; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk + OVERLAP, F.lit(False))
    short = texts.where(~long).mapInArrow(encoder(ranks, ["doc_id"]), IDS)
    parts = pieces_of_long_texts(texts.where(long), chunk).repartition("doc_id", "start").mapInArrow(encoder(ranks, ["doc_id", "start"]), f"start long, {IDS}".replace("start long, doc_id long", "doc_id long, start long"))
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("start", "ids"))), F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p.ids))
    return short.union(parts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), joined.alias("ids")))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, n_tokens, ids) with the bytes that the ids stand for as ``decoded``."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_bytes(ranks).__getitem__
        for batch in batches:
            texts = [b"".join(map(of, array("I", ids.as_py()))) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(joined, f"{IDS}, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes they decode to."""
    path = rank_file()
    decoded = decode(encode(spark.read.parquet(table_path(folder, "documents")), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
