"""The language of web pages, by Bayesian fusion of what the text, the mark-up and the address say.

The text gives a likelihood for each language, from byte trigrams learnt on labelled
documents. How far a declared language can be trusted is measured over all pages.
The prior comes from the page's host, smoothed towards its domain, then its address
suffix, then all pages; a page never counts in its own prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.llm.bytescan import text_slices
from pagestream.llm.stored import stored
from pagestream.sources.files import table_path

#: The most labelled documents of each language that training reads.
TRAINING_DOCUMENTS = 300
TRIGRAMS = 1 << 16
#: A text weighs as much as this many independent trigrams at most, as neighbours depend on each other.
TEXT_WEIGHT = 40
#: Pages that a smoother level counts for in a finer one's prior, and that doubt counts for in a declaration.
SMOOTHING = 5.0
#: Elements whose content readers don't see or that repeats on every page of a site, and how each ends.
UNREAD = re.compile(r"<(script|style|nav|footer|head|noscript)\b", re.I)
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "footer", "head", "noscript")} | {"comment": re.compile("-->"), "tag": re.compile(">")}
ROOT = re.compile(r"<html\b[^>]*", re.I)
DECLARED = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z]{2,3})", re.I)
#: The language of every page where there is nothing to learn languages from.
UNDETERMINED = "und"


def trigrams(data: np.ndarray) -> np.ndarray:
    """A number for each three neighbouring bytes."""
    d = data.astype(np.uint32)
    return ((d[:-2] * 0x9E3779B1 + d[1:-1] * 0x85EBCA6B + d[2:] * 0xC2B2AE35) >> np.uint32(16)).astype(np.int64)


class LanguageModel:
    """Log likelihood of each trigram in each language."""

    def __init__(self, rows: list[tuple[str, str]]) -> None:
        self.languages = sorted({lang for lang, _ in rows})
        counts = np.full((TRIGRAMS, len(self.languages)), 0.05)
        for lang, text in rows:
            counts[:, self.languages.index(lang)] += np.bincount(trigrams(np.frombuffer(f" {text.lower()} ".encode(), np.uint8)), minlength=TRIGRAMS)
        self.table = np.log(counts / counts.sum(0))

    def support(self, texts: list[str]) -> np.ndarray:
        """Log likelihood of each text in each language, up to a constant."""
        out = np.zeros((len(texts), len(self.languages)))
        for row, _, data, offsets in text_slices(pa.array([f" {t.lower()} " for t in texts], pa.large_string())):
            found = self.table[trigrams(data)]
            for k in range(len(offsets) - 1):
                part = found[offsets[k]:max(offsets[k + 1] - 2, offsets[k])]
                if len(part) > 1:
                    out[row + k] = part.mean(0) * min(len(part), TEXT_WEIGHT)
        return out


def fit_languages(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model learnt from at most ``limit`` documents of each language, picked by a hash of their ids.

    Without a document that has both text and language, the model knows only ``und``
    (undetermined), which every page then gets.
    """
    known = documents.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= limit).select("doc_id")
    rows = known.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", "text").collect()
    return LanguageModel([tuple(r) for r in rows] or [(UNDETERMINED, "")])


def visible_text(html: str) -> str:
    """What a reader sees: without comments, scripts, styles, menus, footers and tags.

    One pass forward: once an ending is not found, it is never looked for again, so
    pages full of unclosed mark-up take linear time. A mark that never ends is text.
    """
    parts, begin, missing = [], 0, set()
    at = html.find("<")
    while at >= 0 and "tag" not in missing:
        element = UNREAD.match(html, at)
        kinds = ["comment"] if html.startswith("<!--", at) else [element[1].lower()] if element else []
        for kind in [*kinds, "tag"]:
            end = None if kind in missing else ENDS[kind].search(html, at + 4 if kind == "comment" else at + 1)
            if end:
                parts.append(html[begin:at])
                begin = end.end()
                break
            missing.add(kind)
        at = html.find("<", max(begin, at + 1))
    return " ".join(" ".join([*parts, html[begin:]]).split())


def declared_language(html: str) -> str:
    """The language that the page's root element names, or nothing."""
    return next((m[1].lower() for root in ROOT.finditer(html) if (m := DECLARED.search(root[0]))), "")


def host_parts(url: str) -> tuple[str, str, str]:
    """Host, domain (its last two names) and suffix of an address; all empty for none."""
    try:
        host = (urlsplit(url).hostname or "").rstrip(".")
    except ValueError:
        host = ""
    names = host.split(".")
    return host, ".".join(names[-2:]), names[-1]


def _reader(held):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = held.value
        for batch in batches:
            pages = [h or "" for h in batch.column("html").to_pylist()]
            support = model.support([visible_text(p) for p in pages])
            declared = [declared_language(p) for p in pages]
            hosts = [host_parts(u or "") for u in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array([h[k] for h in hosts], pa.string()) for k in range(3)), pa.array(declared, pa.string()), pa.array(list(support), pa.list_(pa.float64()))],
                ["page_id", "host", "domain", "suffix", "declared", "support"])
    return read


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """``page_id, host, declared, lang, confidence`` for every page.

    A page without text is judged by its mark-up and address, one without those by
    what is left; with nothing to go by, it gets the commonest language. Ties go to
    the first language by name. Repeated rows count as pages of their own.
    """
    held = pages.sparkSession.sparkContext.broadcast(model)
    n = range(len(model.languages))
    read = pages.select("page_id", "url", "html").mapInArrow(_reader(held), "page_id long, host string, domain string, suffix string, declared string, support array<double>")
    highest = F.array_max("support")
    odds = [F.exp(F.col("support")[k] - highest) for k in n]
    total: Column = sum(odds[1:], odds[0])
    seen = stored(read.select("*", *[(odds[k] / total).alias(f"p{k}") for k in n]), "page-evidence")

    def sums(keys: list[str], name: str) -> DataFrame:
        return seen.groupBy(*keys).agg(*[F.sum(f"p{k}").alias(f"{name}{k}") for k in n])

    everywhere = sums([], "all").first()
    count = sum(x or 0 for x in everywhere) or 1.0
    share = [((everywhere[k] or 0) + 1 / len(n)) / (count + 1) for k in n]
    hosts = sums(["host", "domain", "suffix"], "host").join(sums(["domain", "suffix"], "domain"), ["domain", "suffix"]).join(sums(["suffix"], "suffix"), "suffix")
    joined = seen.join(hosts.drop("domain", "suffix"), "host").join(sums(["declared"], "declared"), "declared")

    def prior(k: int) -> Column:
        """The share of language k on the host, each level filled up by the next; the page itself is taken out."""
        value: Column = F.lit(share[k])
        for level in ("suffix", "domain", "host"):
            others = [F.greatest(F.col(f"{level}{j}") - F.col(f"p{j}"), F.lit(0.0)) for j in n]
            value = (others[k] + SMOOTHING * value) / (sum(others[1:], others[0]) + SMOOTHING)
        return value

    def declaration(k: int) -> Column:
        """How much likelier the declared language is on pages of language k than on any page."""
        others = [F.greatest(F.col(f"declared{j}") - F.col(f"p{j}"), F.lit(0.0)) for j in n]
        often = sum(others[1:], others[0]) / count
        return F.when(F.col("declared") == "", 1.0).otherwise((others[k] + SMOOTHING * often) / (share[k] * count + SMOOTHING) / F.greatest(often, F.lit(1e-9)) + 1e-6)

    scored = joined.select("page_id", "host", "declared", F.array(*[F.col("support")[k] + F.log(prior(k)) + F.log(declaration(k)) for k in n]).alias("score"))
    best = F.array_max("score")
    names = F.array(*[F.lit(x) for x in model.languages])
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda t, x: t + F.exp(x - best))
    return scored.select("page_id", "host", "declared", F.element_at(names, F.array_position("score", best).cast("int")).alias("lang"), sure.alias("confidence"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, and how sure it is."""
    model = fit_languages(spark.read.parquet(table_path(folder, "documents")))
    return identify_languages(spark.read.parquet(table_path(folder, "pages")), model)
