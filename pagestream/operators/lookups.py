"""Ad-hoc lookups against the keyed tables, one at a time or a whole request log at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.functions.columns import as_int32, iso_instant, parse_utc
from pagestream.operators.joins import skew_safe_join
from pagestream.operators.ranges import users_in_ranges
from pagestream.operators.reports import in_range
from pagestream.session import shared_dir


def all_domains(domain_pages: DataFrame) -> DataFrame:
    """Every domain that has ever had a page created."""
    return domain_pages.select("domain").distinct()


def pages_of_user(user_pages: DataFrame, user_id: int) -> DataFrame:
    """A user's pages with their latest titles, by ascending page id."""
    return (user_pages.where(F.col("user_id") == F.lit(user_id))
            .select("page_id", "page_title").orderBy("page_id"))


def page_lookup(pages_by_id: DataFrame, page_id: int) -> DataFrame:
    """At most one row for a page id: the one on the smallest domain."""
    return (pages_by_id.where(F.col("page_id") == F.lit(page_id))
            .select("page_id", "page_title", "domain").orderBy("domain").limit(1))


def domain_page_count(domain_pages: DataFrame, domain: str) -> DataFrame:
    """Exactly one row: distinct pages ever created on ``domain``, zero when unknown.

    A global aggregate always yields one row, where ``groupBy`` would yield none.
    """
    hits = domain_pages.where(F.col("domain") == F.lit(domain))
    return hits.agg(F.count(F.lit(1)).alias("number_of_pages")).select(
        F.lit(domain).alias("domain"), "number_of_pages")


def domain_page_list(pages_by_id: DataFrame, domain: str) -> DataFrame:
    """The pages ever created on ``domain`` with their latest titles, by ascending page id."""
    return (pages_by_id.where(F.col("domain") == F.lit(domain))
            .select("page_id", "page_title").orderBy("page_id"))


def domain_page_count_all(domain_pages: DataFrame) -> DataFrame:
    """Distinct pages of every domain at once."""
    return domain_pages.groupBy("domain").agg(F.count(F.lit(1)).alias("number_of_pages"))


def checked_range(start: str | _dt.datetime, end: str | _dt.datetime) -> tuple[_dt.datetime, _dt.datetime]:
    """Caller bounds as UTC whole seconds; a reversed range is an error."""
    lo, hi = parse_utc(start), parse_utc(end)
    if lo > hi:
        raise ValueError(f"reversed time range: {start} > {end}")
    return lo, hi


def time_range_filter(events: DataFrame, start: str | _dt.datetime, end: str | _dt.datetime,
                      inclusive_end: bool = False) -> DataFrame:
    """Events with start <= created_at < end (<= end when ``inclusive_end``)."""
    lo, hi = checked_range(start, end)
    return events.where(in_range(F.col("created_at"), lo, hi, inclusive_end))


def _users_summary(rows: DataFrame, *group: str) -> DataFrame:
    return rows.groupBy(*group, "user_id").agg(
        F.min_by("user_text", F.struct("created_at", "page_id")).alias("user_name"),
        F.count(F.lit(1)).alias("number_of_pages"))


def pages_by_users_in_range(pages_by_date: DataFrame, start: str | _dt.datetime, end: str | _dt.datetime,
                            inclusive_end: bool = False) -> DataFrame:
    """Pages per user in a range, named by the user's first row in it."""
    return _users_summary(time_range_filter(pages_by_date, start, end, inclusive_end))


# ---------------------------------------------------------------------------
# A whole request log in one job
# ---------------------------------------------------------------------------

def requests_for(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(F.col("endpoint") == F.lit(endpoint))


def lookup_user_pages(requests: DataFrame, user_pages: DataFrame) -> DataFrame:
    """Every 'pages of a user' request joined with that user's pages.

    An id beyond 32 bits cannot match and is dropped before the join. A user
    owning a large share of all pages (a busy bot) is split over several join
    tasks instead of landing in one.
    """
    reqs = (requests_for(requests, "user_pages")
            .select("req_id", as_int32("user_id").alias("user_id")).where(F.col("user_id").isNotNull()))
    pages = user_pages.select("user_id", "page_id", "page_title")
    return skew_safe_join(reqs, pages, ["user_id"]).select("req_id", "page_id", "page_title")


def first_domain_per_page(pages_by_id: DataFrame) -> DataFrame:
    """For each page id, the row of its smallest domain."""
    best = F.min(F.struct("domain", "page_title")).alias("_b")
    return pages_by_id.groupBy("page_id").agg(best).select(
        "page_id", F.col("_b.page_title").alias("page_title"), F.col("_b.domain").alias("domain"))


def lookup_page_info(requests: DataFrame, pages_by_id: DataFrame) -> DataFrame:
    """Every page lookup answered: title and smallest domain, or no row when unknown."""
    reqs = (requests_for(requests, "page_info")
            .select("req_id", as_int32("page_id").alias("page_id")).where(F.col("page_id").isNotNull()))
    return reqs.join(first_domain_per_page(pages_by_id), "page_id").select(
        "req_id", "page_id", "page_title", "domain")


def lookup_domain_total(requests: DataFrame, domain_pages: DataFrame) -> DataFrame:
    """Every domain page-count request answered, zero for a domain never seen."""
    reqs = requests_for(requests, "domain_total").where(F.col("domain").isNotNull()).select("req_id", "domain")
    totals = domain_page_count_all(domain_pages)
    return reqs.join(totals, "domain", "left").select(
        "req_id", "domain", F.coalesce("number_of_pages", F.lit(0)).cast("long").alias("number_of_pages"))


def range_requests(requests: DataFrame) -> DataFrame:
    """'Pages per user in a range' requests with parsed bounds and a reject reason.

    Bounds are ISO-8601 (offset converted to UTC, fraction cut, none = UTC).
    reason is 'missing_bound', 'unreadable_bound' or 'reversed_range', or null
    for a valid request.
    """
    reqs = requests_for(requests, "users_in_range").select(
        "req_id", "from_dt", "to_dt",
        iso_instant("from_dt").alias("lo"), iso_instant("to_dt").alias("hi"))
    reason = (F.when(F.col("from_dt").isNull() | F.col("to_dt").isNull(), F.lit("missing_bound"))
              .when(F.col("lo").isNull() | F.col("hi").isNull(), F.lit("unreadable_bound"))
              .when(F.col("lo") > F.col("hi"), F.lit("reversed_range")))
    return reqs.withColumn("reason", reason)


def lookup_users_in_range(ranges: DataFrame, pages_by_date: DataFrame) -> DataFrame:
    """Answer all valid range requests: pages per user in each range, named by the user's first row in it.

    The rows are written once to the shared checkpoint folder. The answers can be
    far more than the rows and the requests, and are never shuffled.
    """
    shared_dir(pages_by_date.sparkSession)
    rows = pages_by_date.select("user_id", "created_at", "page_id", "user_text").checkpoint()
    return users_in_ranges(ranges.where(F.col("reason").isNull()), rows)
