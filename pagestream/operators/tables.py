"""The five keyed tables and the last-write-wins rule behind them.

Each table is a projection of the clean page events with one row per key.
When several events share a key, the one with the greatest ordering tuple
wins, so the result never depends on arrival order, batching or replays.

All of them are single ``groupBy`` aggregations: Spark combines map-side
before the shuffle, so a hot user or domain is reduced inside each task and
only one partial row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns and winner order of every keyed table.
DOMAIN_PAGES_KEY = ["domain", "page_id"]
USER_PAGES_KEY = ["user_id", "page_id"]
PAGES_BY_ID_KEY = ["page_id", "domain"]
PAGES_BY_DATE_KEY = ["user_id", "created_at", "page_id"]
DOMAIN_STATS_KEY = ["domain", "created_at", "user_is_bot", "page_id"]

TABLE_KEYS = {
    "domain_pages": DOMAIN_PAGES_KEY,
    "user_pages": USER_PAGES_KEY,
    "pages_by_id": PAGES_BY_ID_KEY,
    "pages_by_date": PAGES_BY_DATE_KEY,
    "domain_stats": DOMAIN_STATS_KEY,
}
TABLE_NAMES = list(TABLE_KEYS)


def latest_by_key(df: DataFrame, key: list[str], order: list[str], values: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, then ``values``.

    ``max(struct(...))`` compares field by field, so ties on ``order`` are
    broken by the value columns in the order given. The aggregate is partial
    per task, which keeps hot keys cheap.
    """
    values = values or []
    fields = [c for c in order + values if c not in key]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def domain_pages(events: DataFrame) -> DataFrame:
    """One row per distinct (domain, page_id)."""
    return events.select(*DOMAIN_PAGES_KEY).distinct()


def user_pages(events: DataFrame, version: bool = True) -> DataFrame:
    """One row per (user_id, page_id); title of the greatest (created_at, page_title).

    The domain is not part of the key, so a user's equal page ids on two
    domains merge. ``created_at`` is kept as the version of the row.
    """
    out = latest_by_key(events, USER_PAGES_KEY, ["created_at", "page_title"])
    cols = ["user_id", "page_id", "page_title"] + (["created_at"] if version else [])
    return out.select(*cols)


def pages_by_id(events: DataFrame, version: bool = True) -> DataFrame:
    """One row per (page_id, domain); title of the greatest (created_at, page_title)."""
    out = latest_by_key(events, PAGES_BY_ID_KEY, ["created_at", "page_title"])
    cols = ["page_id", "domain", "page_title"] + (["created_at"] if version else [])
    return out.select(*cols)


def pages_by_date(events: DataFrame) -> DataFrame:
    """One row per (user_id, created_at, page_id); greatest (page_title, user_text) wins."""
    return latest_by_key(events, PAGES_BY_DATE_KEY, ["page_title", "user_text"]).select(
        "user_id", "created_at", "page_id", "page_title", "user_text")


def domain_stats(events: DataFrame) -> DataFrame:
    """One row per distinct (domain, created_at, user_is_bot, page_id)."""
    return events.select(*DOMAIN_STATS_KEY).distinct()


TABLE_BUILDERS = {
    "domain_pages": domain_pages,
    "user_pages": user_pages,
    "pages_by_id": pages_by_id,
    "pages_by_date": pages_by_date,
    "domain_stats": domain_stats,
}


def latest_event_per_user(events: DataFrame) -> DataFrame:
    """The latest clean event of every user.

    Greatest created_at wins; ties go to the greatest page_id, then domain,
    page_title, request_id, user_text, and a bot flag of true before false.
    """
    order = ["created_at", "page_id", "domain", "page_title", "request_id", "user_text", "user_is_bot"]
    out = latest_by_key(events, ["user_id"], order)
    return out.select("domain", "request_id", "user_id", "user_text", "user_is_bot",
                      "created_at", "page_title", "page_id")
