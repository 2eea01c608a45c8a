"""Aligning the tokens of two tokenizers over the same bytes.

For every batch of documents both encodings become tables of tokens with their place
in the bytes. An as-of join, keyed by document, finds for the start of each token the
other side's token that covers it; done in both directions this gives every pair of
tokens that overlap. Pairs that also end together are links, and cut both encodings
into groups that stand for the same bytes. How often ids are linked over the whole
corpus is counted in Spark and led back to the documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagestream.llm.byte_bpe import PATTERN
from pagestream.llm.stored import stored
from pagestream.llm.trie_bpe import UNSETTLED, Vocabulary, model_file
from pagestream.operators.joins import HOT_FRACTION, skew_safe_join
from pagestream.sources.files import table_path

PIECES = "piece_bpe_32k.model"
#: Characters aligned at once; a longer text is aligned alone.
SLICE = 500_000
#: Linked id pairs are broadcast up to this many, about 100 bytes each.
BROADCAST_PAIRS = 2_000_000
LINKS = "array<struct<a:int,b:int,n:int>>"
ALIGNED = f"doc_id long, n_a long, n_b long, n_overlaps long, groups string, links {LINKS}"


class Aligner:
    """Both tokenizers, with the bytes and the decimal text of each id."""

    def __init__(self, bytes_model: str, pieces_model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        self.first = Tokenizer.from_file(bytes_model)
        self.first.encode_special_tokens = True
        vocabulary = Vocabulary(bytes_model)
        # The same merges in a faster library; it agrees wherever both split a text into the same words.
        self.fast = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=vocabulary.id_of, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_model)
        names = map(self.second.id_to_piece, range(self.second.vocab_size()))
        self.bytes = (vocabulary.token_bytes,
                      [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.sizes = tuple(np.array([len(b) for b in side]) for side in self.bytes)
        # What each id looks like in the text of groups, once for each separator that can follow.
        self.shown = [f"{i}{after}" for side, afters in zip(self.bytes, (",|", ",;")) for i in range(len(side)) for after in afters]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none where either side's bytes are not a space and the text."""
        out, nothing = [], np.zeros(0, np.int64)
        for text, pieces in zip(texts, self.second.encode(texts, num_threads=1)):
            spaced = " " + text
            if text and b"".join(map(self.bytes[1].__getitem__, pieces)) == spaced.encode():
                # Byte-level tokens always give back the text.
                first = self.first.encode(spaced, add_special_tokens=False).ids if UNSETTLED.search(text) else self.fast.encode_to_numpy(spaced, disallowed_special=())
                out.append((np.asarray(first, np.int64), np.array(pieces, np.int64)))
            else:
                out.append((nothing, nothing))
        return out


@lru_cache(2)
def aligner(bytes_model: str, pieces_model: str) -> Aligner:
    return Aligner(bytes_model, pieces_model)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of all token pairs of one document that share a byte.

    Both tables have ``row`` (the document), ``start`` and ``token``, in order of start.
    """
    covering = pd.merge_asof(a, b, on="start", by="row", suffixes=("_a", "_b"))
    covered = pd.merge_asof(b, a, on="start", by="row", suffixes=("_b", "_a"))
    # Tokens that start together were found in both directions.
    again = np.isin(covered["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
    return tuple(np.concatenate([covering[c].to_numpy(), covered[c].to_numpy()[~again]]) for c in ("token_a", "token_b"))


def align(tools: Aligner, texts: list[str]) -> list[pa.Array]:
    """Columns n_a, n_b, n_overlaps, groups and links for the given texts."""
    n, encoded = len(texts), tools.encode(texts)
    sides, counts = [], []
    for side in (0, 1):
        ids = np.concatenate([pair[side] for pair in encoded])
        counts.append(np.array([len(pair[side]) for pair in encoded]))
        ends = np.cumsum(tools.sizes[side][ids])  # the texts lie end to end, so starts ascend over all of them
        sides.append((ids, ends, pd.DataFrame({"row": np.repeat(np.arange(n), counts[side]), "start": ends - tools.sizes[side][ids], "token": np.arange(len(ids))})))
    (a, a_ends, a_tokens), (b, b_ends, b_tokens) = sides
    at_a, at_b = overlaps(a_tokens, b_tokens)
    row = a_tokens["row"].to_numpy()
    n_overlaps = np.bincount(row[at_a], minlength=n)
    together = a_ends[at_a] == b_ends[at_b]
    link_a, link_b = np.sort(at_a[together]), np.sort(at_b[together])

    last_a, last_b = np.isin(np.arange(len(a)), link_a), np.isin(np.arange(len(b)), link_b)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    shown = np.zeros(len(a) + len(b), np.int64)
    shown[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last_a
    shown[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(tools.bytes[0]) + b) + last_b
    text = list(map(tools.shown.__getitem__, shown.tolist()))
    bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
    groups = ["".join(text[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

    width = len(tools.bytes[1])
    pairs, times = np.unique((row[link_a] * len(tools.bytes[0]) + a[link_a]) * width + b[link_b], return_counts=True)
    owner = pairs // width // len(tools.bytes[0])
    linked = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // width % len(tools.bytes[0]), pairs % width, times)], ["a", "b", "n"])
    links = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), linked)
    return [*(pa.array(c.astype(np.int64)) for c in (*counts, n_overlaps)), pa.array(groups, pa.string()), links]


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield start, k
            start, size = k, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def align_tokens(documents: DataFrame, bytes_model: str, pieces_model: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each document.

    ``n_a, n_b``: tokens of each; ``n_overlaps``: pairs that share a byte; ``groups``:
    the ids between common ends, as ``a1,a2|b1;a3|b2,b3``; ``links``: distinct id pairs
    that end together, and how often. Texts that are null, empty or changed by a
    tokenizer have no tokens, zeros, an empty string and no links. Other columns are
    ignored, and repeated rows are aligned one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(bytes_model, pieces_model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in _slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), *align(tools, texts[start:end])], ["doc_id", "n_a", "n_b", "n_overlaps", "groups", "links"])
    return documents.select("doc_id", "text").mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, total, best`` for each linked id pair: its links over all documents, and whether no other pair of b has more."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    pairs = stored(pairs, "linked-ids")
    most = pairs.groupBy("b").agg(F.max("total").alias("most"))
    return stored(pairs.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best")), "rated-ids")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``doc_id, n_links, n_best, count_sum`` for each document that has links.

    ``n_best`` are links to an id's most frequent partner, ties included; ``count_sum``
    adds up how often each link's ids are linked over all documents. doc_id must be
    distinct. The counts are broadcast only when there are few distinct pairs (counted
    first); more take a shuffled join that spreads very frequent pairs.
    """
    rated = link_counts(aligned)
    n_pairs, total = rated.agg(F.count("*"), F.sum("total")).first()
    links = aligned.select("doc_id", F.inline("links"))
    if n_pairs <= BROADCAST_PAIRS:
        joined = links.join(F.broadcast(rated), ["a", "b"])
    else:
        hot = rated.where(F.col("total") >= total * HOT_FRACTION).select("a", "b", F.lit(True).alias("_hot"))
        joined = skew_safe_join(rated, links, ["a", "b"], hot=hot)
    return joined.groupBy("doc_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how the tokens of both tokenizers match, and how usual its matches are in the corpus."""
    aligned = align_tokens(spark.read.parquet(table_path(folder, "documents")), model_file(), model_file(name=PIECES))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.regexp_count("groups", F.lit("\\|"))).cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "n_overlaps", "links"), "aligned")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("links").join(rate_links(aligned), "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", zero("n_links"), zero("n_best"), zero("count_sum"), "groups_sha256", "n_overlaps")
