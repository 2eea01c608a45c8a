"""Whole-history analytics over clean page events and the keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestream.operators import tables


def user_name_history(events: DataFrame) -> DataFrame:
    """Users seen under two or more names, names in order of first use (ties by name)."""
    firsts = events.groupBy("user_id", "user_text").agg(F.min("created_at").alias("first_at"))
    names = firsts.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("first_at", "user_text"))).alias("_n"),
        F.count(F.lit(1)).alias("name_count"))
    return (names.where(F.col("name_count") >= 2)
            .select("user_id", F.transform("_n", lambda e: e["user_text"]).alias("names"), "name_count"))


def page_id_domain_collisions(domain_pages: DataFrame) -> DataFrame:
    """Page ids used on two or more domains, with those domains in code-point order."""
    grouped = domain_pages.groupBy("page_id").agg(
        F.sort_array(F.collect_list("domain")).alias("domains"), F.count(F.lit(1)).alias("domain_count"))
    return grouped.where(F.col("domain_count") >= 2)


def user_page_counts(user_pages: DataFrame) -> DataFrame:
    """Entries per user in the user pages table: distinct page ids on any domain."""
    return user_pages.groupBy("user_id").agg(F.count(F.lit(1)).alias("pages"))


def daily_domain_activity(domain_stats: DataFrame) -> DataFrame:
    """Pages and bot pages per UTC day and domain."""
    return domain_stats.groupBy(F.to_date("created_at").alias("day"), "domain").agg(
        F.count(F.lit(1)).alias("created_pages"), F.count_if(F.col("user_is_bot")).alias("created_by_bots"))


def bot_share_by_domain(domain_stats: DataFrame) -> DataFrame:
    """Each domain's pages, bot pages and bot share over all time."""
    counts = domain_stats.groupBy("domain").agg(
        F.count(F.lit(1)).alias("created_pages"), F.count_if(F.col("user_is_bot")).alias("created_by_bots"))
    return counts.withColumn("bot_share", F.col("created_by_bots") / F.col("created_pages"))


def hourly_bot_stats_all(domain_stats: DataFrame) -> DataFrame:
    """Bot pages per (hour, domain) over the whole history."""
    return (domain_stats.where(F.col("user_is_bot"))
            .groupBy(F.date_trunc("hour", "created_at").alias("hour"), "domain")
            .agg(F.count(F.lit(1)).alias("created_by_bots")))


def top_users_per_domain(events: DataFrame, k: int = 5) -> DataFrame:
    """The k users with most distinct pages on every domain, ties by smaller user id.

    The rank filter plans as a per-task group limit ahead of the shuffle, so a
    big domain sends at most k candidates per task to its ranking task.
    """
    pages = events.select("domain", "user_id", "page_id").distinct().groupBy("domain", "user_id").agg(
        F.count(F.lit(1)).alias("pages"))
    order = Window.partitionBy("domain").orderBy(F.desc("pages"), F.asc("user_id"))
    return (pages.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("domain", F.col("rank").cast("int").alias("rank"), "user_id", "pages"))


def user_first_last_seen(pages_by_date: DataFrame) -> DataFrame:
    """First and last creation time, page total, first and latest name of every user."""
    at = F.struct("created_at", "page_id")
    return pages_by_date.groupBy("user_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("pages"),
        F.min_by("user_text", at).alias("first_name"), F.max_by("user_text", at).alias("last_name"))


def new_users_by_day(events: DataFrame) -> DataFrame:
    """Users counted by the UTC day of their first page, and how many of them are bots.

    A user's first event is the least (created_at, page_id); on a tie a bot
    flag of true wins.
    """
    first = events.groupBy("user_id").agg(
        F.min(F.struct("created_at", "page_id", (~F.col("user_is_bot")).alias("human"))).alias("f"))
    return first.groupBy(F.to_date("f.created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users"), F.count_if(~F.col("f.human")).alias("new_bots"))


def page_title_changes(events: DataFrame) -> DataFrame:
    """Pages with two or more distinct titles: titles in order of first use, and the latest title."""
    per_title = events.groupBy("page_id", "domain", "page_title").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    pages = per_title.groupBy("page_id", "domain").agg(
        F.sort_array(F.collect_list(F.struct("first_at", "page_title"))).alias("_t"),
        F.max(F.struct("last_at", "page_title")).alias("_latest"),
        F.count(F.lit(1)).alias("_n"))
    return pages.where(F.col("_n") >= 2).select(
        "page_id", "domain", F.transform("_t", lambda e: e["page_title"]).alias("titles"),
        F.col("_latest.page_title").alias("latest_title"))


def new_user_retention(events: DataFrame) -> DataFrame:
    """How many of each day's new users create pages again so many days later.

    Each user's active days are gathered once as a small set, which gives both the
    first day and all later ones without joining events to themselves.
    """
    days = events.select("user_id", F.to_date("created_at").alias("day")).distinct()
    users = days.groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days"))
    active = (users.select("first_day", F.explode("days").alias("day"))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count(F.lit(1)).alias("active_users")))
    cohort = Window.partitionBy("first_day")  # one row per later day
    return active.select("first_day", "days_since", F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(cohort).alias("new_users"), "active_users")


def user_pages_by_domain(events: DataFrame) -> DataFrame:
    """Every user's pages per domain with their latest titles; equal page ids of different domains stay apart."""
    latest = tables.latest_by_key(events, ["user_id", "domain", "page_id"], ["created_at", "page_title"])
    return latest.select("user_id", "domain", "page_id", "page_title")
