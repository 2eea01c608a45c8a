"""What stands out against the days before: busy or silent domains, and words in new titles."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestream.operators import tables

#: Hours that a domain's usual activity is taken from.
BASE_HOURS = 168
#: Days that a word's usual use is taken from.
BASE_DAYS = 7
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def activity_deviation(events: DataFrame) -> DataFrame:
    """Pages per hour and domain against the domain's previous 168 hours, silent ones included.

    ``deviation`` is in standard deviations of those hours, null where they were all
    alike; ``silent_hours`` counts the hours without pages just before. The window runs
    over hourly counts, so even the busiest domain has one small row per hour.
    """
    hourly = tables.domain_stats(events).groupBy(F.date_trunc("hour", "created_at").alias("hour"), "domain").agg(F.count("*").alias("created_pages"))
    counted = hourly.withColumn("at", F.floor(F.unix_seconds("hour") / 3600)).withColumn("n", F.col("created_pages").cast("decimal(18,0)"))
    domain = Window.partitionBy("domain").orderBy("at")
    base = domain.rangeBetween(-BASE_HOURS, -1)
    total = F.coalesce(F.sum("n").over(base), F.lit(0)).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(base), F.lit(0)).cast("decimal(34,0)")
    rated = counted.select("hour", "domain", "created_pages", "n", total.alias("total"), squares.alias("squares"), (F.col("at") - F.lag("at").over(domain) - 1).alias("silent_hours"))
    # Whole numbers up to the root, so equal hours have a spread of exactly 0.
    spread = F.sqrt((BASE_HOURS * F.col("squares") - F.col("total") * F.col("total")).cast("double"))
    return rated.select("hour", "domain", "created_pages", (F.col("total").cast("double") / BASE_HOURS).alias("usual_pages"),
                        F.when(spread > 0, (BASE_HOURS * F.col("n") - F.col("total")).cast("double") / spread).alias("deviation"), "silent_hours")


def title_words(title: str) -> list[str]:
    """The distinct words of a title, without regard to case and Unicode form."""
    return sorted(set(_WORD.findall(unicodedata.normalize("NFC", unicodedata.normalize("NFD", title).casefold()))))


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([title_words(t) for t in batch.column("page_title").to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("day"), batch.column("domain"), batch.column("page_id"), words], ["day", "domain", "page_id", "words"])


def trending_words(events: DataFrame, k: int = 20) -> DataFrame:
    """Each day's ``k`` words whose pages rose most above their daily mean of the week before.

    ``rise`` is seven times the day's pages less those of the seven days before. Spark
    lacks canonical decomposition and full case folding, so titles are split in Arrow
    batches. Words are counted before they are compared, and each task keeps its best
    ``k`` of a day before the ranking, so common words and busy days don't pile up.
    """
    titles = events.select(F.to_date("created_at").alias("day"), "domain", "page_id", "page_title").distinct()
    words = titles.mapInArrow(_with_words, "day date, domain string, page_id int, words array<string>")
    pages = words.select("day", "domain", "page_id", F.explode("words").alias("word")).distinct().groupBy("day", "word").agg(F.count("*").alias("pages"))
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    risen = pages.withColumn("pages_before", F.coalesce(F.sum("pages").over(week), F.lit(0))).withColumn("rise", BASE_DAYS * F.col("pages") - F.col("pages_before"))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "word")
    return risen.where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("day", "rank", "word", "pages", "pages_before", "rise")
