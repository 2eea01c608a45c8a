"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch says what the token count of some documents is now, or that they are gone.
The ledger looks up what it held for them, and books the difference: minus the old
count under its old source and language, plus the new one. Each batch adds a few
rows of sums, so totals are one small aggregation and no document is counted again.
A batch counts once: its first complete write is the one that readers see. The counts
of single documents are folded into a current state now and then, so a batch reads that
state where its documents are, and not all batches before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestream.llm import byte_bpe
from pagestream.plans.merged import PARTITION_COLUMN, MergedTable
from pagestream.plans.store import BUCKETS, bucket_of
from pagestream.session import list_names, new_run_dir, path_exists, read_text_file, write_text_file
from pagestream.sources.files import table_path

KEYS = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, tokenizer string, source string, lang string, n_tokens long, batch long"
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
#: Batches after which the counts of single documents are folded into the current state.
FOLD_EVERY = 16


def _latest(entries: DataFrame) -> DataFrame:
    """The last entry of each document and tokenizer."""
    last = F.max(F.struct("batch", "source", "lang", "n_tokens")).alias("last")
    return entries.groupBy("doc_id", "tokenizer").agg(last).select("doc_id", "tokenizer", "last.source", "last.lang", "last.n_tokens", "last.batch")


class TokenLedger:
    """A folder of batches: the count of every changed document, and signed sums."""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = FOLD_EVERY, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.fold_every = spark, root.rstrip("/"), fold_every
        self.entries = MergedTable(spark, f"{self.root}/entries", T.StructType.fromDDL(ENTRIES), bucket_of(F.col("doc_id"), buckets), _latest, ["doc_id"])

    def batches(self) -> dict[int, str]:
        """The folder of each complete batch."""
        names = list_names(self.spark, f"{self.root}/commits")
        return {int(n): read_text_file(self.spark, f"{self.root}/commits/{n}") for n in names if n.isdigit()}

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Book a batch (doc_id, tokenizer, source, lang, n_tokens); False if it was booked before.

        A null n_tokens deletes the document's count. Of several rows for one
        document and tokenizer, the one with the largest count holds. Batches are
        numbered in order, and one writer commits them one after another.
        """
        if path_exists(self.spark, f"{self.root}/commits/{batch}"):
            return False
        known = ["doc_id", "tokenizer"]
        state = F.struct("n_tokens", "source", "lang")
        changed = changes.groupBy(*known).agg(F.max(state).alias("new")).select(*known, "new.*", F.lit(batch).cast("long").alias("batch"))
        self.entries.add(changed, "batch", batch)
        # Read back: after a crash, the entries of the first attempt are the ones that hold.
        new = self.entries.batch("batch", batch).select(*known, state.alias("new"))
        touched = [r[0] for r in new.select(self.entries.partition).distinct().collect()]
        before = self.entries.rows_where(F.col(PARTITION_COLUMN).isin(touched) & (F.col("batch") < batch)).join(new.select(*known), known, "left_semi")
        both = new.join(before.select(*known, state.alias("old")), known, "left")
        signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s"))))
        booked = both.select("tokenizer", signed.alias("c")).where("c.s.n_tokens is not null").select("c.s.source", "c.s.lang", "tokenizer", "c.sign", (F.col("c.sign") * F.col("c.s.n_tokens")).alias("n"))
        folder = f"{batch}-{uuid.uuid4().hex[:8]}"
        booked.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum("n").alias("tokens")).write.parquet(f"{self.root}/sums/{folder}")
        write_text_file(self.spark, f"{self.root}/commits/{batch}", folder)
        if len(self.entries.pending()) >= self.fold_every:
            self.entries.compact()
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all batches; groups without documents are left out."""
        paths = [f"{self.root}/sums/{folder}" for folder in self.batches().values()]
        sums = self.spark.read.schema(SUMS).parquet(*paths) if paths else self.spark.createDataFrame([], SUMS)
        return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def count_tokens(documents: DataFrame, ranks: str) -> DataFrame:
    """The changes that book every document with its number of tokens; the rank file's name is the version.

    Documents without an id can't be revised later, so they are left out.
    """
    counted = byte_bpe.encode(documents, ranks).select(F.col("doc_id").alias("_id"), "n_tokens")
    return documents.select("doc_id", "source", "lang").join(counted, F.col("doc_id") == F.col("_id")).select(
        "doc_id", F.lit(ranks.rsplit("/", 1)[-1]).alias("tokenizer"), "source", "lang", "n_tokens")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents but those labelled low quality.

    Books a quick estimate from the texts' lengths first, revises it by the true
    counts, and then deletes the documents of low quality.
    """
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "lang", "text")
    ranks = byte_bpe.rank_file()
    ledger = TokenLedger(spark, new_run_dir(spark, "token-ledger"))
    version = F.lit(ranks.rsplit("/", 1)[-1]).alias("tokenizer")
    estimate = F.coalesce(F.length("text") / 4, F.lit(0)).cast("long").alias("n_tokens")
    ledger.commit(1, documents.select("doc_id", version, "source", "lang", estimate))
    ledger.commit(2, count_tokens(documents, ranks))
    poor = spark.read.parquet(table_path(folder, "labels")).where("quality = 0").select("doc_id")
    gone = F.lit(None).cast("long").alias("n_tokens")
    ledger.commit(3, documents.join(poor, "doc_id", "left_semi").select("doc_id", version, "source", "lang", gone))
    return ledger.totals()
