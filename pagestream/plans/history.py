"""The report documents of every refresh, as each refresh saw the data.

Rows have two times: when the page was created, and when the event arrived. A refresh
at a whole hour H reports on pages created in the six hours up to H - 1h, and sees
only events that arrived before H. All refreshes are computed in one job: rows are
first reduced to counts per hour of creation and arrival, and only these small counts
are repeated for the six refreshes that report an hour. Events themselves are read
again just for the users who made a refresh's top list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.functions.columns import hour_label
from pagestream.operators import tables
from pagestream.operators.reports import REPORT_HOURS, REPORT_LAG_HOURS, TOP_USERS_DEFAULT, refreshes_of
from pagestream.plans.hourly import arrival_hour, first_arrivals
from pagestream.plans.merged import MergedTable
from pagestream.schemas import REFRESH_DOC
from pagestream.session import shared_dir


def _seen(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` (with ``hour`` and ``arrived``) once for each refresh that reports their hour and had them by then."""
    return rows.select(refreshes_of(F.col("hour")).alias("refresh_at"), "arrived", *columns).where("arrived < refresh_at").drop("arrived")


def _window_labels(refresh: Column) -> list[Column]:
    back = lambda hours: hour_label(refresh - F.make_interval(hours=F.lit(hours)))
    return [back(REPORT_HOURS + REPORT_LAG_HOURS).alias("time_start"), back(REPORT_LAG_HOURS).alias("time_end")]


def _statistics(pages: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("domain", F.col(pages).alias("pages")))).alias("statistics")


def _top_users(events: DataFrame, k: int) -> DataFrame:
    """``refresh_at, users``: each refresh's most productive users in order, with names and titles as it saw them."""
    hour = F.date_trunc("hour", "created_at").alias("hour")
    # The same key can arrive again with another title or name; a refresh takes the greatest that it sees.
    variants = events.groupBy(*tables.PAGES_BY_DATE_KEY, "page_title", "user_text").agg(F.min("arrived").alias("arrived"))
    keys = events.groupBy(*tables.PAGES_BY_DATE_KEY).agg(F.min("arrived").alias("arrived"))
    counts = keys.groupBy("user_id", hour, "arrived").agg(F.count("*").alias("n"))
    totals = _seen(counts, "user_id", "n").groupBy("refresh_at", "user_id").agg(F.sum("n").alias("total_pages"))
    order = Window.partitionBy("refresh_at").orderBy(F.desc("total_pages"), "user_id")
    winners = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    rows = _seen(variants.withColumn("hour", hour), "user_id", "created_at", "page_id", "page_title", "user_text").join(winners, ["refresh_at", "user_id"])
    rows = rows.groupBy("refresh_at", "rank", "total_pages", *tables.PAGES_BY_DATE_KEY).agg(F.max(F.struct("page_title", "user_text")).alias("last"))
    pages = F.sort_array(F.collect_list(F.struct("created_at", "page_id", "last")))
    users = rows.groupBy("refresh_at", "rank", "user_id", "total_pages").agg(pages.alias("pages"))
    entry = F.struct("rank", "user_id", F.col("pages")[0]["last"]["user_text"].alias("user_name"), F.col("pages.last.page_title").alias("page_titles"), "total_pages")
    plain = F.transform(F.sort_array(F.collect_list(entry)), lambda u: F.struct(*[u[c].alias(c) for c in ("user_id", "user_name", "page_titles", "total_pages")]))
    return users.groupBy("refresh_at").agg(plain.alias("users"))


def refresh_documents(events: DataFrame, k: int = TOP_USERS_DEFAULT) -> DataFrame:
    """Every document that hourly refreshes store, from clean events with their ``arrival``.

    ``report`` is 'domain_stats' (a document per hour with pages), 'bot_stats' or
    'top_users' (one for each refresh). A refresh that sees no page in its window
    stores nothing. Events without a readable arrival are seen by every refresh.
    """
    shared_dir(events.sparkSession)
    events = events.withColumn("arrived", arrival_hour(F.col("arrival"))).drop("arrival")
    keys = first_arrivals(events).withColumn("hour", F.date_trunc("hour", "created_at"))
    cells = keys.groupBy("hour", "domain", "user_is_bot", "arrived").agg(F.count("*").alias("n"))
    seen = _seen(cells, "hour", "domain", "user_is_bot", "n")
    seen = seen.groupBy("refresh_at", "hour", "domain").agg(F.sum("n").alias("pages"), F.sum(F.when(F.col("user_is_bot"), F.col("n"))).alias("bots")).checkpoint()
    no_users, no_statistics = (F.lit(None).cast(REFRESH_DOC[c].dataType).alias(c) for c in ("users", "statistics"))

    hours = seen.groupBy("refresh_at", "hour").agg(_statistics("pages"))
    hourly = hours.select("refresh_at", F.lit("domain_stats").alias("report"), hour_label("hour").alias("time_start"),
                          hour_label(F.col("hour") + F.make_interval(hours=F.lit(1))).alias("time_end"), "statistics", no_users)
    by_bots = seen.groupBy("refresh_at", "domain").agg(F.sum("bots").alias("bots"))
    # Refreshes without bot pages keep a document; collect_list skips the null entries.
    bot_entry = F.when(F.col("bots").isNotNull(), F.struct("domain", F.col("bots").alias("pages")))
    bots = by_bots.groupBy("refresh_at").agg(F.sort_array(F.collect_list(bot_entry)).alias("statistics")).select(
        "refresh_at", F.lit("bot_stats").alias("report"), *_window_labels(F.col("refresh_at")), "statistics", no_users)
    top = _top_users(events, k).select("refresh_at", F.lit("top_users").alias("report"), *_window_labels(F.col("refresh_at")), no_statistics, "users")
    return hourly.union(bots).union(top)


class RefreshHistory:
    """Stored documents, partitioned by the hour of their refresh."""

    def __init__(self, spark: SparkSession, root: str):
        self.documents = MergedTable(spark, root, REFRESH_DOC, F.date_format("refresh_at", "yyyy-MM-dd'T'HH"), lambda rows: rows, ["report", "time_start"])

    def store(self, documents: DataFrame) -> None:
        """Keep the documents of one or more refreshes; a refresh stored before loses its former documents, others keep theirs."""
        self.documents.replace_partitions(documents)

    def read(self) -> DataFrame:
        return self.documents.read()
