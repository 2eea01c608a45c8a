"""Pages whose titles differ only in case, accents, underscores or white space."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKS, _SPACE = regex.compile(r"\p{Mn}+"), regex.compile(r"[_\p{White_Space}]+")


def title_key(title: str) -> str:
    """The title without what readers take for the same: decomposed, without marks, case-folded, with single spaces."""
    if not title.isascii():
        title = _MARKS.sub("", unicodedata.normalize("NFD", title))
    return _SPACE.sub(" ", title.casefold()).strip(" ")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array([title_key(t) for t in batch.column("page_title").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "title_key"])


def duplicate_candidates(pages: DataFrame) -> DataFrame:
    """Every page whose title matches that of an older page (a smaller page_id) of its domain.

    ``pages`` has domain, page_id (long) and page_title, one row per page and no nulls.
    Spark has no canonical decomposition or full case folding, so keys are made in
    Arrow batches. Groups are reduced to their oldest page before they meet the other
    pages, so a title used very often is never gathered in one task.
    """
    keyed = pages.select("domain", "page_id", "page_title").mapInArrow(_with_keys, "domain string, page_id long, page_title string, title_key string")
    oldest = keyed.groupBy("domain", "title_key").agg(F.min(F.struct("page_id", "page_title")).alias("original"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(oldest, ["domain", "title_key"]).where("page_id <> original.page_id").select(
        "domain", "page_id", "page_title", F.col("original.page_id").alias("original_page_id"), F.col("original.page_title").alias("original_title"))
