"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``page_creates``, ``feed_messages``, ``page_store`` and
``lookup_requests`` as Parquet. Every job reads what it needs with a declared
schema, builds its answer from the operators, and returns a lazy DataFrame.
Jobs that store tables write them under a fresh folder of the session's
shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.functions.columns import dt_text_prefilter, iso_instant, parse_utc
from pagestream.operators import analytics, answers, approx, audit, classifier, duplicates, lookups, parse, profile, reports, tables, trends
from pagestream.plans import history, hourly, ingest, refresh
from pagestream.plans.erasure import ErasableStore
from pagestream.plans.hourly import HourlyCounts
from pagestream.plans.store import KeyedTableStore, scan_domain_stats
from pagestream.schemas import ARCHIVED_EVENT, FEED_MESSAGE
from pagestream.session import new_run_dir, shared_dir, use_utc
from pagestream.sources import replay
from pagestream.sources.files import read_archive, read_feed_messages, table_path
from pagestream.streaming import aggregates, ingest as stream_ingest

DEFAULT_AS_OF = "2026-03-09T12:30:00Z"
DEFAULT_FROM = "2026-03-09T05:00:00Z"
DEFAULT_TO = "2026-03-09T11:00:00Z"
DEFAULT_DOMAIN = "data.wikifolio.example"
DEFAULT_USER = 1001
DEFAULT_PAGE = 230001
DEFAULT_SCAN_FROM = "2026-03-05T00:00:00Z"
DEFAULT_SCAN_TO = "2026-03-06T00:00:00Z"


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def archive(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(base, "page_creates"))


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Clean page events from the archive at ``base``."""
    return parse.archive_clean_events(archive(spark, base))


def clean_events_between(spark: SparkSession, base: str, start, end, inclusive_end: bool = False) -> DataFrame:
    """Clean events with start <= created_at < end (<= end when ``inclusive_end``).

    A conservative range test on the raw ``dt`` text is pushed into the
    Parquet scan, so row groups whose event times lie far outside the range
    are skipped before any row is parsed; the exact test on created_at follows.
    """
    lo, hi = lookups.checked_range(start, end)
    raw = archive(spark, base).where(dt_text_prefilter("dt", lo, hi))
    return lookups.time_range_filter(parse.archive_clean_events(raw), lo, hi, inclusive_end)


def window_events(spark: SparkSession, base: str, as_of: str, materialize: bool = False) -> DataFrame:
    """Clean events inside the report window of ``as_of``, read with the range pushed into the scan.

    With ``materialize`` the window's events are written once to the shared
    checkpoint folder, for jobs that read them in several branches (Spark does
    not share a scan between differently pruned branches).
    """
    lo, hi = reports.report_window(as_of)
    events = clean_events_between(spark, base, lo, hi)
    if materialize:
        shared_dir(spark)
        events = events.checkpoint(eager=True)
    return events


def clean_events_with_arrival(spark: SparkSession, base: str, distinct_rows: bool = False,
                              whole_seconds: bool = True) -> DataFrame:
    """Clean events plus ``arrival`` (meta.dt as ISO-8601, null when unreadable)."""
    raw = archive(spark, base)
    if distinct_rows:
        raw = raw.distinct()
    arrival = iso_instant("meta.dt", whole_seconds=whole_seconds).alias("arrival")
    return parse.archive_clean_events(raw, keep=[arrival])


def messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_feed_messages(spark, table_path(base, "feed_messages"))


def lookup_log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(base, "lookup_requests"))


# ---------------------------------------------------------------------------
# Feed lines
# ---------------------------------------------------------------------------

def feed_line_scan(spark: SparkSession, base: str, cap: int = 0) -> DataFrame:
    """Decoded feed lines in production order; with ``cap`` > 0 only the first ``cap`` lines."""
    lines = parse.decode_lines(parse.distinct_messages(messages(spark, base)),
                               keep=["partition", "offset", "timestamp"])
    ordered = lines.orderBy("timestamp", "partition", "offset")
    return ordered.limit(cap) if cap > 0 else ordered


def message_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    msgs = parse.distinct_messages(messages(spark, base))
    line = parse.utf8_text("value")
    encoded = F.encode(line, "UTF-8")
    return msgs.select("partition", "offset", line.alias("line"), encoded.alias("encoded"),
                       (encoded == F.col("value")).alias("same_bytes"))


def sse_data_lines(spark: SparkSession, base: str) -> DataFrame:
    lines = parse.decode_lines(parse.distinct_messages(messages(spark, base)), keep=["partition", "offset"])
    return parse.data_payloads(lines).select("partition", "offset", "payload")


def _parsed_feed(spark: SparkSession, base: str) -> DataFrame:
    lines = parse.decode_lines(messages(spark, base), keep=["topic", "partition", "offset"])
    parsed = parse.parse_payloads(parse.data_payloads(lines).drop("line"))
    return parsed.dropDuplicates(parse.MESSAGE_ID).drop("topic")


def parse_event_json(spark: SparkSession, base: str) -> DataFrame:
    return _parsed_feed(spark, base)


def flatten_events(spark: SparkSession, base: str) -> DataFrame:
    return parse.flatten_payloads(_parsed_feed(spark, base))


def feed_clean_events(spark: SparkSession, base: str) -> DataFrame:
    return parse.feed_clean_events(messages(spark, base))


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    lines = parse.decode_lines(parse.distinct_messages(messages(spark, base)),
                               keep=["topic", "partition", "offset", "timestamp"])
    return parse.quarantine_lines(lines)


def parse_reject_profile(spark: SparkSession, base: str) -> DataFrame:
    return audit.parse_reject_profile(quarantine(spark, base))


def topic_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audit.topic_offset_gaps(messages(spark, base))


# ---------------------------------------------------------------------------
# Archive: cleaning and keyed tables
# ---------------------------------------------------------------------------

def clean_page_events(spark: SparkSession, base: str) -> DataFrame:
    return clean_events(spark, base)


def dropped_event_profile(spark: SparkSession, base: str) -> DataFrame:
    return audit.dropped_event_profile(archive(spark, base))


def _written_table(spark: SparkSession, base: str, name: str, out: str | None) -> DataFrame:
    """Write one keyed table from the archive under ``out`` and read it back."""
    store = KeyedTableStore(spark, out or new_run_dir(spark, name))
    store.build(clean_events(spark, base), names=[name])
    return store.read(name)


def table_domain_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pages per domain."""
    return _written_table(spark, base, "domain_pages", out)


def table_user_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pages per user with their latest titles; the stored table also keeps their version."""
    return _written_table(spark, base, "user_pages", out).drop("created_at")


def table_pages_by_id(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pages by id and domain with their latest titles; the stored table also keeps their version."""
    return _written_table(spark, base, "pages_by_id", out).drop("created_at")


def table_pages_by_date(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each user's page creations over time, stored by event date."""
    return _written_table(spark, base, "pages_by_date", out)


def table_domain_stats(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The creation log of all domains, stored by event date."""
    return _written_table(spark, base, "domain_stats", out)


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    return tables.latest_event_per_user(clean_events(spark, base))


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------

def all_domains(spark: SparkSession, base: str) -> DataFrame:
    return lookups.all_domains(tables.domain_pages(clean_events(spark, base)))


def _events_where(spark: SparkSession, base: str, field: str, value: int | str) -> DataFrame:
    """Clean events with one value in a payload field, tested in the scan of the archive."""
    return parse.archive_clean_events(archive(spark, base).where(F.col(field) == F.lit(value)))


def pages_of_user(spark: SparkSession, base: str, user_id: int = DEFAULT_USER) -> DataFrame:
    return lookups.pages_of_user(tables.user_pages(_events_where(spark, base, "performer.user_id", user_id)), user_id)


def page_lookup(spark: SparkSession, base: str, page_id: int = DEFAULT_PAGE) -> DataFrame:
    return lookups.page_lookup(tables.pages_by_id(_events_where(spark, base, "page_id", page_id)), page_id)


def domain_page_count(spark: SparkSession, base: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    return lookups.domain_page_count(tables.domain_pages(_events_where(spark, base, "meta.domain", domain)), domain)


def domain_page_count_all(spark: SparkSession, base: str) -> DataFrame:
    return lookups.domain_page_count_all(tables.domain_pages(clean_events(spark, base)))


def pages_by_users_in_range(spark: SparkSession, base: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO,
                            inclusive_end: bool = False) -> DataFrame:
    events = clean_events_between(spark, base, start, end, inclusive_end)
    return lookups.pages_by_users_in_range(tables.pages_by_date(events), start, end, inclusive_end)


def time_range_filter(spark: SparkSession, base: str, start: str = DEFAULT_FROM,
                      end: str = DEFAULT_TO) -> DataFrame:
    return clean_events_between(spark, base, start, end)


def lookup_batch_user_pages(spark: SparkSession, base: str) -> DataFrame:
    return lookups.lookup_user_pages(lookup_log(spark, base), tables.user_pages(clean_events(spark, base)))


def lookup_batch_page_info(spark: SparkSession, base: str) -> DataFrame:
    return lookups.lookup_page_info(lookup_log(spark, base), tables.pages_by_id(clean_events(spark, base)))


def lookup_batch_domain_total(spark: SparkSession, base: str) -> DataFrame:
    return lookups.lookup_domain_total(lookup_log(spark, base), tables.domain_pages(clean_events(spark, base)))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _domain_stats(spark: SparkSession, base: str) -> DataFrame:
    return tables.domain_stats(clean_events(spark, base))


def _pages_by_date(spark: SparkSession, base: str) -> DataFrame:
    return tables.pages_by_date(clean_events(spark, base))


def _window_domain_stats(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """The creation log restricted to the window; its key holds created_at, so filtering first is exact."""
    return tables.domain_stats(window_events(spark, base, as_of))


def _window_pages_by_date(spark: SparkSession, base: str, as_of: str, materialize: bool = False) -> DataFrame:
    return tables.pages_by_date(window_events(spark, base, as_of, materialize))


def report_window_filter(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.window_rows(_window_domain_stats(spark, base, as_of), as_of)


def hourly_domain_stats(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.hourly_domain_stats(_window_domain_stats(spark, base, as_of), as_of)


def domain_totals_by_first_hour(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.domain_totals_by_first_hour(_window_domain_stats(spark, base, as_of), as_of)


def bot_pages_by_domain(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.bot_pages_by_domain(_window_domain_stats(spark, base, as_of), as_of)


def user_activity(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.user_activity(_window_pages_by_date(spark, base, as_of), as_of)


def top_users(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return reports.top_users(_window_pages_by_date(spark, base, as_of, materialize=True), as_of, k)


def domain_list_doc(spark: SparkSession, base: str) -> DataFrame:
    return reports.domain_list_doc(tables.domain_pages(clean_events(spark, base)))


def hourly_domain_stats_doc(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.hourly_domain_stats_doc(_window_domain_stats(spark, base, as_of), as_of)


def bot_stats_doc(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.bot_stats_doc(_window_domain_stats(spark, base, as_of), as_of)


def top_users_doc(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_users_doc(_window_pages_by_date(spark, base, as_of, materialize=True), as_of)


def rolling_domain_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.rolling_domain_stats(_domain_stats(spark, base))


def rolling_bot_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.rolling_bot_stats(_domain_stats(spark, base))


def rolling_top_users(spark: SparkSession, base: str) -> DataFrame:
    return reports.rolling_top_users(_pages_by_date(spark, base))


# ---------------------------------------------------------------------------
# Whole-history analytics
# ---------------------------------------------------------------------------

def user_name_history(spark: SparkSession, base: str) -> DataFrame:
    return analytics.user_name_history(clean_events(spark, base))


def page_id_domain_collisions(spark: SparkSession, base: str) -> DataFrame:
    return analytics.page_id_domain_collisions(tables.domain_pages(clean_events(spark, base)))


def user_page_counts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.user_page_counts(tables.user_pages(clean_events(spark, base)))


def daily_domain_activity(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_domain_activity(_domain_stats(spark, base))


def bot_share_by_domain(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bot_share_by_domain(_domain_stats(spark, base))


def hourly_bot_stats_all(spark: SparkSession, base: str) -> DataFrame:
    return analytics.hourly_bot_stats_all(_domain_stats(spark, base))


def top_users_per_domain(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_users_per_domain(clean_events(spark, base))


def user_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    return analytics.user_first_last_seen(_pages_by_date(spark, base))


def new_users_by_day(spark: SparkSession, base: str) -> DataFrame:
    return analytics.new_users_by_day(clean_events(spark, base))


def page_title_changes(spark: SparkSession, base: str) -> DataFrame:
    return analytics.page_title_changes(clean_events(spark, base))


def request_replay_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.request_replay_audit(archive(spark, base))


def arrival_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return audit.arrival_lag_by_hour(clean_events_with_arrival(spark, base))


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.late_event_audit(clean_events_with_arrival(spark, base, distinct_rows=True))


# ---------------------------------------------------------------------------
# Approximate answers
# ---------------------------------------------------------------------------

def approx_distinct_users_by_domain_hour(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_users_by_domain_hour(clean_events(spark, base))


def approx_distinct_pages_by_domain(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_pages_by_domain(clean_events(spark, base))


def approx_arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_arrival_lag_quantiles(clean_events_with_arrival(spark, base, whole_seconds=False))


def approx_top_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_users(_pages_by_date(spark, base))


def sampled_event_audit(spark: SparkSession, base: str) -> DataFrame:
    return approx.sampled_event_audit(clean_events(spark, base))


def bot_account_classifier(spark: SparkSession, base: str) -> DataFrame:
    events = parse.archive_clean_events(archive(spark, base),
                                        keep=[F.col("performer.user_edit_count").alias("edit_count")])
    return classifier.score_users(classifier.user_features(events))



# ---------------------------------------------------------------------------
# Jobs that store tables
# ---------------------------------------------------------------------------

def feed_ingest_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest the captured feed into ``out``: clean events plus the five keyed tables.

    Running it again on the same input and folder changes no table.
    """
    out = out or new_run_dir(spark, "feed-ingest")
    return ingest.ingest_messages(spark, messages(spark, base), out)


def parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected event lines with reasons, written next to the clean events."""
    out = new_run_dir(spark, "feed-quarantine")
    ingest.ingest_messages(spark, messages(spark, base), out)
    return ingest.quarantine_messages(spark, messages(spark, base), out).select(
        "topic", "partition", "offset", "reason", "line")


def keyed_table_rebuild(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "rebuild")
    return ingest.rebuild_tables(spark, clean_events(spark, base), root).row_counts()


def micro_batch_merge_sequence(spark: SparkSession, base: str, batches: int = 24) -> DataFrame:
    root = new_run_dir(spark, "merge-sequence")
    return ingest.merge_in_sequence(spark, archive(spark, base), batches, root).row_counts()


def append_then_compact(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "append-compact")
    return ingest.append_then_compact(spark, archive(spark, base), root)


def page_store_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge archived events into the page store under ``out``, which starts from the given one."""
    use_utc(spark)
    stored = spark.read.parquet(table_path(base, "page_store"))
    return ingest.merge_page_store(spark, out or new_run_dir(spark, "page-store"), stored, clean_events(spark, base))


def domain_page_list(spark: SparkSession, base: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """The pages of one domain with their latest titles, by page id."""
    return lookups.domain_page_list(tables.pages_by_id(_events_where(spark, base, "meta.domain", domain)), domain)


def keyed_table_scan(spark: SparkSession, base: str, domain: str = DEFAULT_DOMAIN,
                     start: str = DEFAULT_SCAN_FROM, end: str = DEFAULT_SCAN_TO) -> DataFrame:
    """Store the creation log partitioned by date, then scan one domain and range from it."""
    store = KeyedTableStore(spark, new_run_dir(spark, "scan") + "/tables")
    store.build(clean_events(spark, base), names=["domain_stats"])
    return scan_domain_stats(store, domain, parse_utc(start), parse_utc(end))


def lookup_batch_users_in_range(spark: SparkSession, base: str) -> DataFrame:
    """Answer every range request; malformed ones are written aside with their reason."""
    out = new_run_dir(spark, "range-lookups")
    ranges = lookups.range_requests(lookup_log(spark, base))
    ranges.where(F.col("reason").isNotNull()).select("req_id", "from_dt", "to_dt", "reason").write.mode(
        "overwrite").parquet(f"{out}/rejected")
    return lookups.lookup_users_in_range(ranges, _pages_by_date(spark, base))


def report_refresh(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    snapshots = refresh.SnapshotStore(spark, new_run_dir(spark, "reports"))
    events = window_events(spark, base, as_of, materialize=True)
    return refresh.refresh_reports(snapshots, tables.domain_stats(events), tables.pages_by_date(events), as_of)


def report_snapshot_roundtrip(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    snapshots = refresh.SnapshotStore(spark, new_run_dir(spark, "snapshot"))
    empty = snapshots.read("domain_stats")
    if not empty.isEmpty():
        raise AssertionError("a snapshot never written must read as empty")
    snapshots.replace("domain_stats", reports.hourly_domain_stats_doc(_window_domain_stats(spark, base, as_of), as_of))
    return snapshots.read("domain_stats")


def clean_event_publish(spark: SparkSession, base: str, bootstrap_servers: str | None = None,
                        topic: str = "page-events") -> DataFrame:
    """Publish clean events as JSON messages through a checkpointed stream.

    With ``bootstrap_servers`` the messages go to the topic; without a broker
    they go to a Parquet folder of the same (key, value) layout, read back.
    """
    out = new_run_dir(spark, "publish")
    files = replay.stage_in_row_order(archive(spark, base), STREAM_SEGMENTS, f"{out}/source")
    stream = replay.file_stream(spark, f"{out}/source", ARCHIVED_EVENT, files)
    msgs = parse.event_messages(parse.archive_clean_events(stream))
    if bootstrap_servers:
        query = replay.topic_writer(msgs, bootstrap_servers, topic, f"{out}/checkpoint").trigger(
            availableNow=True).start()
        query.awaitTermination()
        return msgs.limit(0)
    query = (msgs.writeStream.format("parquet").option("path", f"{out}/topic")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/topic")


# ---------------------------------------------------------------------------
# Streaming jobs, driven by replaying the captured tables
# ---------------------------------------------------------------------------

STREAM_SEGMENTS = 6


def _feed_stream(spark: SparkSession, base: str, out: str):
    """The captured feed laid out as a topic in offset order, read as a stream; repeats of a message share a batch."""
    files = replay.stage_segments(messages(spark, base), ["partition", "offset"], STREAM_SEGMENTS, f"{out}/source")
    return lambda: replay.file_stream(spark, f"{out}/source", FEED_MESSAGE, files)


def _archive_stream(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Clean events of the archive replayed as a stream in arrival order, with ``arrival``."""
    arrival = iso_instant("meta.dt", whole_seconds=False)
    files = replay.stage_in_order(archive(spark, base), F.unix_micros(arrival), STREAM_SEGMENTS, f"{out}/source")
    stream = replay.file_stream(spark, f"{out}/source", ARCHIVED_EVENT, files)
    return parse.archive_clean_events(stream, keep=[arrival.alias("arrival")])


def feed_ingest_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the captured feed into clean events per batch and the five keyed tables under ``out/sink``."""
    out = out or new_run_dir(spark, "ingest-stream")
    source = _feed_stream(spark, base, out)
    job = stream_ingest.FeedIngest(spark, f"{out}/sink", f"{out}/checkpoint", compact_every=3)
    job.start(source()).awaitTermination()
    return job.events().drop("batch_id")


def stream_clean_event_archive(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "event-archive")
    source = _feed_stream(spark, base, out)
    job = stream_ingest.FeedIngest(spark, f"{out}/sink", f"{out}/checkpoint", tables=False)
    job.start(source()).awaitTermination()
    return stream_ingest.events_union(job.events())


def stream_parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "quarantine-stream")
    source = _feed_stream(spark, base, out)
    job = stream_ingest.FeedIngest(spark, f"{out}/sink", f"{out}/checkpoint", tables=False, quarantine=True)
    job.start(source()).awaitTermination()
    return job.quarantined().select("topic", "partition", "offset", "reason", "line")


def stream_restart_resume(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The ingest stream stopped half-way and restarted from its checkpoint until drained."""
    out = out or new_run_dir(spark, "restart")
    source = _feed_stream(spark, base, out)
    job = stream_ingest.FeedIngest(spark, f"{out}/sink", f"{out}/checkpoint", compact_every=3)
    stream_ingest.run_with_stop(job, source)
    return job.events().drop("batch_id")


def stream_hourly_domain_stats(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "hourly-stream")
    query, sink = aggregates.RunningCounts(spark, out).hourly(_archive_stream(spark, base, out))
    query.awaitTermination()
    return sink.read()


def stream_bot_pages_by_domain(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "bot-stream")
    query, sink = aggregates.RunningCounts(spark, out).bots(_archive_stream(spark, base, out).drop("arrival"))
    query.awaitTermination()
    return sink.read()


def stream_user_page_counts(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "user-stream")
    events = _archive_stream(spark, base, out).drop("arrival")
    queries, (totals, names) = aggregates.RunningCounts(spark, out).users(events)
    for q in queries:
        q.awaitTermination()
    return aggregates.user_counts_result(totals, names)


def stream_replay_late(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "replay-late")
    query, store = aggregates.replay_into_domain_stats(spark, _archive_stream(spark, base, out).drop("arrival"), out)
    query.awaitTermination()
    return store.read("domain_stats")


def backfill_with_live_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the archive and the live feed into the same five keyed tables; returns the pages by id."""
    out = out or new_run_dir(spark, "backfill")
    source = _feed_stream(spark, base, f"{out}/feed")
    files = replay.stage_in_row_order(archive(spark, base), STREAM_SEGMENTS, f"{out}/archive/source")
    archived = parse.archive_clean_events(replay.file_stream(spark, f"{out}/archive/source", ARCHIVED_EVENT, files))
    live = stream_ingest.FeedIngest(spark, f"{out}/sink", f"{out}/feed/checkpoint")
    queries = [live.start(source()), stream_ingest.backfill(live.store, archived, f"{out}/archive/checkpoint")]
    for query in queries:
        query.awaitTermination()
    live.store.compact_all()
    return live.store.read("pages_by_id")


# ---------------------------------------------------------------------------
# Reports as they were seen
# ---------------------------------------------------------------------------

def _hourly_counts(spark: SparkSession, base: str, out: str) -> HourlyCounts:
    """The archive streamed into stored hourly counts."""
    counts = HourlyCounts(spark, f"{out}/hourly")
    aggregates.keep_hourly_counts(counts, _archive_stream(spark, base, out), f"{out}/checkpoint").awaitTermination()
    return counts


def hourly_domain_stats_stream_refresh(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The hourly report snapshot, refreshed from streamed counts with what had arrived by then."""
    out = new_run_dir(spark, "stream-refresh")
    counts, snapshots = _hourly_counts(spark, base, out), refresh.SnapshotStore(spark, f"{out}/snapshots")
    refresh.refresh_from_counts(snapshots, counts, as_of)
    return snapshots.read("domain_stats")


def hourly_stats_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Each change of an hourly domain count, by the hour in which the pages arrived."""
    return hourly.revisions(_hourly_counts(spark, base, new_run_dir(spark, "revisions")).cells())


def report_snapshot_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The report documents of every hourly refresh, stored by refresh hour under ``out``."""
    kept = history.RefreshHistory(spark, out or new_run_dir(spark, "refresh-history"))
    kept.store(history.refresh_documents(clean_events_with_arrival(spark, base, whole_seconds=False)))
    return kept.read()


# ---------------------------------------------------------------------------
# Answers from stored tables, duplicates and retention
# ---------------------------------------------------------------------------

def lookup_log_replay(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Status and result size of every logged request, answered from the stored keyed tables."""
    names = ["user_pages", "pages_by_id", "domain_pages", "pages_by_date"]
    store = KeyedTableStore(spark, out or new_run_dir(spark, "log-replay"))
    store.build(clean_events(spark, base), names)
    return answers.answer_requests(lookup_log(spark, base), {name: store.read(name) for name in names})


def duplicate_page_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Pages that look like an older page of their domain, over the page store and the archive."""
    use_utc(spark)
    pages = ingest.upsert_page_store(spark.read.parquet(table_path(base, "page_store")), clean_events(spark, base))
    return duplicates.duplicate_candidates(pages)


def new_user_retention(spark: SparkSession, base: str) -> DataFrame:
    return analytics.new_user_retention(clean_events(spark, base))


def user_pages_by_domain(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    """Pages per user and domain with their latest titles, of one user or of all."""
    events = clean_events(spark, base) if user_id is None else _events_where(spark, base, "performer.user_id", user_id)
    return analytics.user_pages_by_domain(events)


def user_erasure(spark: SparkSession, base: str, users: tuple[int, ...] = (DEFAULT_USER,), out: str | None = None) -> DataFrame:
    """Store the archive's clean events and keyed tables, erase users from them, and tell what changed per table."""
    store = ErasableStore(spark, out or new_run_dir(spark, "erasure"))
    store.merge(clean_events(spark, base), "archive", 0)
    return store.erase(spark.createDataFrame([(user,) for user in users], "user_id long"))


def domain_activity_deviation(spark: SparkSession, base: str) -> DataFrame:
    return trends.activity_deviation(clean_events(spark, base))


def trending_title_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return trends.trending_words(clean_events(spark, base), k)


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.payload_fields(messages(spark, base))
