"""Every job with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from pagestream import jobs, jobs_sql
from tests.compare import duck, rows_of, sql_rows

CASES = [
    (jobs.domain_activity_deviation, jobs_sql.DOMAIN_ACTIVITY_DEVIATION_SQL),
    (jobs.user_erasure, jobs_sql.USER_ERASURE_SQL),
    (jobs.clean_page_events, jobs_sql.CLEAN_PAGE_EVENTS_SQL),
    (jobs.table_domain_pages, jobs_sql.TABLE_DOMAIN_PAGES_SQL),
    (jobs.table_user_pages, jobs_sql.TABLE_USER_PAGES_SQL),
    (jobs.table_pages_by_id, jobs_sql.TABLE_PAGES_BY_ID_SQL),
    (jobs.table_pages_by_date, jobs_sql.TABLE_PAGES_BY_DATE_SQL),
    (jobs.table_domain_stats, jobs_sql.TABLE_DOMAIN_STATS_SQL),
    (jobs.latest_by_key, jobs_sql.LATEST_EVENT_PER_USER_SQL),
    (jobs.all_domains, jobs_sql.ALL_DOMAINS_SQL),
    (jobs.pages_of_user, jobs_sql.PAGES_OF_USER_SQL),
    (jobs.page_lookup, jobs_sql.PAGE_LOOKUP_SQL),
    (jobs.domain_page_count, jobs_sql.DOMAIN_PAGE_COUNT_SQL),
    (jobs.domain_page_count_all, jobs_sql.DOMAIN_PAGE_COUNT_ALL_SQL),
    (jobs.pages_by_users_in_range, jobs_sql.PAGES_BY_USERS_IN_RANGE_SQL),
    (jobs.time_range_filter, jobs_sql.TIME_RANGE_FILTER_SQL),
    (jobs.lookup_batch_user_pages, jobs_sql.LOOKUP_USER_PAGES_SQL),
    (jobs.lookup_batch_page_info, jobs_sql.LOOKUP_PAGE_INFO_SQL),
    (jobs.lookup_batch_domain_total, jobs_sql.LOOKUP_DOMAIN_TOTAL_SQL),
    (jobs.report_window_filter, jobs_sql.REPORT_WINDOW_FILTER_SQL),
    (jobs.hourly_domain_stats, jobs_sql.HOURLY_DOMAIN_STATS_SQL),
    (jobs.domain_totals_by_first_hour, jobs_sql.DOMAIN_TOTALS_BY_FIRST_HOUR_SQL),
    (jobs.bot_pages_by_domain, jobs_sql.BOT_PAGES_BY_DOMAIN_SQL),
    (jobs.user_activity, jobs_sql.USER_ACTIVITY_SQL),
    (jobs.top_users, jobs_sql.TOP_USERS_SQL),
    (jobs.domain_list_doc, jobs_sql.DOMAIN_LIST_DOC_SQL),
    (jobs.hourly_domain_stats_doc, jobs_sql.HOURLY_DOMAIN_STATS_DOC_SQL),
    (jobs.bot_stats_doc, jobs_sql.BOT_STATS_DOC_SQL),
    (jobs.top_users_doc, jobs_sql.TOP_USERS_DOC_SQL),
    (jobs.rolling_domain_stats, jobs_sql.ROLLING_DOMAIN_STATS_SQL),
    (jobs.rolling_bot_stats, jobs_sql.ROLLING_BOT_STATS_SQL),
    (jobs.rolling_top_users, jobs_sql.ROLLING_TOP_USERS_SQL),
    (jobs.user_name_history, jobs_sql.USER_NAME_HISTORY_SQL),
    (jobs.page_id_domain_collisions, jobs_sql.PAGE_ID_DOMAIN_COLLISIONS_SQL),
    (jobs.user_page_counts, jobs_sql.USER_PAGE_COUNTS_SQL),
    (jobs.daily_domain_activity, jobs_sql.DAILY_DOMAIN_ACTIVITY_SQL),
    (jobs.bot_share_by_domain, jobs_sql.BOT_SHARE_BY_DOMAIN_SQL),
    (jobs.hourly_bot_stats_all, jobs_sql.HOURLY_BOT_STATS_ALL_SQL),
    (jobs.top_users_per_domain, jobs_sql.TOP_USERS_PER_DOMAIN_SQL),
    (jobs.user_first_last_seen, jobs_sql.USER_FIRST_LAST_SEEN_SQL),
    (jobs.new_users_by_day, jobs_sql.NEW_USERS_BY_DAY_SQL),
    (jobs.page_title_changes, jobs_sql.PAGE_TITLE_CHANGES_SQL),
    (jobs.request_replay_audit, jobs_sql.REQUEST_REPLAY_AUDIT_SQL),
    (jobs.arrival_lag_by_hour, jobs_sql.ARRIVAL_LAG_BY_HOUR_SQL),
    (jobs.late_event_audit, jobs_sql.LATE_EVENT_AUDIT_SQL),
    (jobs.dropped_event_profile, jobs_sql.DROPPED_EVENT_PROFILE_SQL),
    (jobs.topic_offset_gaps, jobs_sql.TOPIC_OFFSET_GAPS_SQL),
    (jobs.lookup_batch_users_in_range, jobs_sql.LOOKUP_USERS_IN_RANGE_SQL),
    (jobs.keyed_table_scan, jobs_sql.KEYED_TABLE_SCAN_SQL),
    (jobs.page_store_upsert, jobs_sql.PAGE_STORE_UPSERT_SQL),
    (jobs.append_then_compact, jobs_sql.APPEND_THEN_COMPACT_SQL),
    (jobs.keyed_table_rebuild, jobs_sql.KEYED_TABLE_SIZES_SQL),
    (jobs.report_refresh, jobs_sql.REPORT_REFRESH_SQL),
    (jobs.report_snapshot_roundtrip, jobs_sql.HOURLY_DOMAIN_STATS_DOC_SQL),
    (jobs.stream_replay_late, jobs_sql.TABLE_DOMAIN_STATS_SQL),
    (jobs.stream_bot_pages_by_domain, jobs_sql.STREAM_BOT_PAGES_BY_DOMAIN_SQL),
    (jobs.stream_user_page_counts, jobs_sql.STREAM_USER_PAGE_COUNTS_SQL),
    (jobs.domain_page_list, jobs_sql.DOMAIN_PAGE_LIST_SQL),
    (jobs.new_user_retention, jobs_sql.NEW_USER_RETENTION_SQL),
    (jobs.user_pages_by_domain, jobs_sql.USER_PAGES_BY_DOMAIN_SQL),
    (jobs.hourly_stats_revisions, jobs_sql.HOURLY_STATS_REVISIONS_SQL),
    (jobs.hourly_domain_stats_stream_refresh, jobs_sql.HOURLY_DOMAIN_STATS_REFRESH_SQL),
    (jobs.report_snapshot_history, jobs_sql.REPORT_SNAPSHOT_HISTORY_SQL),
    (jobs.lookup_log_replay, jobs_sql.LOOKUP_LOG_REPLAY_SQL),
]

# Slow (24 sequential merges of five tables); run on one folder only.
SLOW_CASES = [
    (jobs.micro_batch_merge_sequence, jobs_sql.KEYED_TABLE_SIZES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    got = rows_of(job(spark, base).collect())
    want = sql_rows(duck(base), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
def test_slow_job_matches_sql(spark, data_root, job, sql):
    base = f"{data_root}/odd"
    assert rows_of(job(spark, base).collect()) == sql_rows(duck(base), sql)
