"""Time-windowed reports: pages per hour and domain, bot pages, most productive users.

A report refreshed at ``as_of`` covers ``[H - 7h, H - 1h)`` where H is
``as_of`` floored to the hour: the current hour and the last complete one are
left out, so every hour is reported only once it has had time to fill.

Window bounds are computed once on the driver and enter the plan as literals,
so the range test is pushed into scans and partition filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestream.functions.columns import hour_label, parse_utc, ts_literal

REPORT_HOURS = 6
REPORT_LAG_HOURS = 1
TOP_USERS_DEFAULT = 20


def floor_hour(value: _dt.datetime) -> _dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def report_window(as_of: str | _dt.datetime, hours: int = REPORT_HOURS,
                  lag_hours: int = REPORT_LAG_HOURS) -> tuple[_dt.datetime, _dt.datetime]:
    """``[H - lag_hours - hours, H - lag_hours)`` with H = ``as_of`` floored to the hour (UTC)."""
    h = floor_hour(parse_utc(as_of))
    hi = h - _dt.timedelta(hours=lag_hours)
    lo = hi - _dt.timedelta(hours=hours)
    return lo, hi


def in_range(ts: Column, lo: _dt.datetime, hi: _dt.datetime, inclusive_end: bool = False) -> Column:
    upper = ts <= ts_literal(hi) if inclusive_end else ts < ts_literal(hi)
    return (ts >= ts_literal(lo)) & upper


def window_rows(table: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Rows of a table with ``created_at`` inside the report window of ``as_of``."""
    lo, hi = report_window(as_of)
    return table.where(in_range(F.col("created_at"), lo, hi))


def _hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def _labels(hour: Column) -> list[Column]:
    return [hour_label(hour).alias("time_start"),
            hour_label(hour + F.expr("INTERVAL 1 HOUR")).alias("time_end")]


def hourly_domain_stats(domain_stats: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Pages per (hour, domain) in the window; hours without pages are omitted."""
    counts = (window_rows(domain_stats, as_of)
              .groupBy(_hour(F.col("created_at")).alias("hour"), "domain")
              .agg(F.count(F.lit(1)).alias("created_pages")))
    return labelled_counts(counts)


def domain_totals_by_first_hour(domain_stats: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Each domain's window total, filed under the hour of its earliest window row."""
    totals = (window_rows(domain_stats, as_of).groupBy("domain")
              .agg(F.min("created_at").alias("first_at"), F.count(F.lit(1)).alias("created_pages")))
    return totals.select(*_labels(_hour(F.col("first_at"))), "domain", "created_pages")


def bot_pages_by_domain(domain_stats: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Bot-created pages per domain over the window; domains without any are omitted."""
    return (window_rows(domain_stats, as_of).where(F.col("user_is_bot"))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("created_by_bots")))


def _first_name() -> Column:
    return F.min_by("user_text", F.struct("created_at", "page_id")).alias("user_name")


def _ordered_titles() -> Column:
    ordered = F.sort_array(F.collect_list(F.struct("created_at", "page_id", "page_title")))
    return F.transform(ordered, lambda e: e["page_title"]).alias("page_titles")


def user_activity(pages_by_date: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Per user in the window: first name, all titles in (created_at, page_id) order, count."""
    return (window_rows(pages_by_date, as_of).groupBy("user_id")
            .agg(_first_name(), _ordered_titles(), F.count(F.lit(1)).alias("total_pages")))


def rank_users(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` users with most pages, ties by smaller user_id, with rank 1..k.

    A global ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a
    merge of at most k rows per task; the rank is numbered over those k rows.
    """
    top = counts.orderBy(F.desc("total_pages"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("total_pages"), F.asc("user_id"))
    return top.withColumn("rank", F.row_number().over(order))


def top_users(pages_by_date: DataFrame, as_of: str | _dt.datetime, k: int = TOP_USERS_DEFAULT) -> DataFrame:
    """The k most productive users of the window, with their names and ordered titles.

    Users are ranked on counts alone; titles are gathered afterwards for the
    k winners only, through a broadcast of at most k ids, so no title list
    is built for users who do not make the cut.
    """
    rows = window_rows(pages_by_date, as_of)
    counts = rows.groupBy("user_id").agg(_first_name(), F.count(F.lit(1)).alias("total_pages"))
    winners = rank_users(counts, k)
    titles = (rows.join(F.broadcast(winners.select("user_id")), "user_id", "left_semi")
              .groupBy("user_id").agg(_ordered_titles()))
    return (winners.join(titles, "user_id")
            .select(F.col("rank").cast("int").alias("rank"), "user_id", "user_name", "page_titles", "total_pages"))


# ---------------------------------------------------------------------------
# Result documents
# ---------------------------------------------------------------------------

def domain_list_doc(domain_pages: DataFrame) -> DataFrame:
    """Exactly one row: every distinct domain, ascending; an empty array when none."""
    domains = domain_pages.select("domain").distinct()
    return domains.agg(F.sort_array(F.collect_list("domain")).alias("domains"))


def hourly_domain_stats_doc(domain_stats: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """One document per hour with pages: (domain, created_pages) entries ordered by domain."""
    return hour_documents(hourly_domain_stats(domain_stats, as_of))


def hour_documents(stats: DataFrame) -> DataFrame:
    """Counts per hour and domain, nested into one document per hour."""
    return (stats.groupBy("time_start", "time_end")
            .agg(F.sort_array(F.collect_list(F.struct("domain", "created_pages"))).alias("statistics")))


def labelled_counts(counts: DataFrame) -> DataFrame:
    """Counts per ``hour`` (a timestamp) and domain with the labels of reports."""
    return counts.select(*_labels(F.col("hour")), "domain", "created_pages")


def _window_labels(as_of: str | _dt.datetime) -> list[Column]:
    lo, hi = report_window(as_of)
    return [hour_label(ts_literal(lo)).alias("time_start"), hour_label(ts_literal(hi)).alias("time_end")]


def bot_stats_doc(domain_stats: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Exactly one row: window bounds and bot pages per domain ordered by domain."""
    stats = bot_pages_by_domain(domain_stats, as_of)
    doc = stats.agg(F.sort_array(F.collect_list(F.struct("domain", "created_by_bots"))).alias("statistics"))
    return doc.select(*_window_labels(as_of), "statistics")


def top_users_doc(pages_by_date: DataFrame, as_of: str | _dt.datetime, k: int = TOP_USERS_DEFAULT) -> DataFrame:
    """Exactly one row: window bounds and the top users in rank order."""
    ranked = top_users(pages_by_date, as_of, k)
    entry = F.struct("rank", "user_id", "user_name", "page_titles", "total_pages")
    users = F.transform(F.sort_array(F.collect_list(entry)),
                        lambda u: F.struct(u["user_id"].alias("user_id"), u["user_name"].alias("user_name"),
                                           u["page_titles"].alias("page_titles"),
                                           u["total_pages"].alias("total_pages")))
    return ranked.agg(users.alias("users")).select(*_window_labels(as_of), "users")


# ---------------------------------------------------------------------------
# Every hourly refresh at once
# ---------------------------------------------------------------------------

def refreshes_of(hour: Column, hours: int = REPORT_HOURS, lag_hours: int = REPORT_LAG_HOURS) -> Column:
    """The refresh hours whose window covers ``hour``: hour + lag + 1 ... hour + lag + hours."""
    offsets = F.sequence(F.lit(lag_hours + 1), F.lit(lag_hours + hours))
    return F.explode(F.transform(offsets, lambda n: hour + F.make_interval(hours=n)))


def rolling_domain_stats(domain_stats: DataFrame) -> DataFrame:
    """The hourly report of every refresh over the whole span, in one job.

    Rows are counted once per (hour, domain) and the small count table is then
    fanned out to the six refreshes that report each hour.
    """
    hourly = (domain_stats.groupBy(_hour(F.col("created_at")).alias("hour"), "domain")
              .agg(F.count(F.lit(1)).alias("created_pages")))
    return rolling_domain_counts(hourly)


def rolling_domain_counts(hourly: DataFrame) -> DataFrame:
    """Counts per hour and domain (hour, domain, created_pages), once for each refresh that reports the hour."""
    return hourly.select(refreshes_of(F.col("hour")).alias("refresh_at"), *_labels(F.col("hour")),
                         "domain", "created_pages")


def rolling_bot_stats(domain_stats: DataFrame) -> DataFrame:
    """The bot report of every refresh over the whole span, in one job."""
    hourly = (domain_stats.where(F.col("user_is_bot"))
              .groupBy(_hour(F.col("created_at")).alias("hour"), "domain")
              .agg(F.count(F.lit(1)).alias("n")))
    return rolling_bot_counts(hourly)


def rolling_bot_counts(hourly: DataFrame) -> DataFrame:
    """Bot pages per hour and domain (hour, domain, n), added up for each refresh that reports them."""
    fanned = hourly.select(refreshes_of(F.col("hour")).alias("refresh_at"), "domain", "n")
    return fanned.groupBy("refresh_at", "domain").agg(F.sum("n").alias("created_by_bots"))


def rolling_top_users(pages_by_date: DataFrame, k: int = TOP_USERS_DEFAULT) -> DataFrame:
    """The top-k users of every refresh over the whole span, in one job.

    Per (user, hour) a count and the earliest (created_at, page_id, name) are
    kept; these are fanned out to six refreshes, summed per (refresh, user) and
    ranked per refresh. The rank filter plans as a per-task group limit before
    the shuffle.
    """
    per_hour = (pages_by_date.groupBy("user_id", _hour(F.col("created_at")).alias("hour"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(F.struct("created_at", "page_id", "user_text")).alias("first")))
    fanned = per_hour.select(refreshes_of(F.col("hour")).alias("refresh_at"), "user_id", "n", "first")
    per_refresh = (fanned.groupBy("refresh_at", "user_id")
                   .agg(F.sum("n").alias("total_pages"), F.min("first").alias("first")))
    order = Window.partitionBy("refresh_at").orderBy(F.desc("total_pages"), F.asc("user_id"))
    ranked = per_refresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("refresh_at", F.col("rank").cast("int").alias("rank"), "user_id",
                         F.col("first.user_text").alias("user_name"), "total_pages")
