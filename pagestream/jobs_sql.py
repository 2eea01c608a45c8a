"""Reference SQL (DuckDB) stating what each job in ``jobs`` returns at its default parameters.

Tests run these over the same Parquet tables, registered as views under their
names, and compare the rows with the Spark jobs. They are a second, plain
statement of the rules, not the way the jobs are run.
"""

from __future__ import annotations

# Clean page events of the archive: eight fields present, ids within 32 bits,
# dt an ISO-8601 time (no zone means UTC) cut to the second.
_CLEAN = r"""
WITH src AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN date_trunc('second', timezone('UTC', try_cast(
              CASE WHEN regexp_matches(dt, '(Z|[+-]\d{2}:\d{2})$') THEN dt ELSE dt || 'Z' END AS TIMESTAMPTZ)))
    END AS ts,
    CASE WHEN regexp_full_match(meta.dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(
              CASE WHEN regexp_matches(meta.dt, '(Z|[+-]\d{2}:\d{2})$') THEN meta.dt ELSE meta.dt || 'Z' END
              AS TIMESTAMPTZ))
    END AS arrival_exact
  FROM page_creates),
clean_rows AS (
  SELECT * FROM src
  WHERE meta.domain IS NOT NULL AND meta.request_id IS NOT NULL AND performer.user_id IS NOT NULL
    AND performer.user_text IS NOT NULL AND performer.user_is_bot IS NOT NULL AND dt IS NOT NULL
    AND page_id IS NOT NULL AND page_title IS NOT NULL
    AND performer.user_id BETWEEN -2147483648 AND 2147483647
    AND page_id BETWEEN -2147483648 AND 2147483647
    AND ts IS NOT NULL),
clean AS (
  SELECT meta.domain AS domain, meta.request_id AS request_id, CAST(performer.user_id AS INT) AS user_id,
         performer.user_text AS user_text, performer.user_is_bot AS user_is_bot, ts AS created_at,
         page_title, CAST(page_id AS INT) AS page_id,
         date_trunc('second', arrival_exact) AS arrival, arrival_exact
  FROM clean_rows),
domain_pages AS (SELECT DISTINCT domain, page_id FROM clean),
user_pages AS (SELECT user_id, page_id, page_title, created_at FROM clean QUALIFY row_number() OVER
  (PARTITION BY user_id, page_id ORDER BY created_at DESC, page_title DESC) = 1),
pages_by_id AS (SELECT page_id, domain, page_title, created_at FROM clean QUALIFY row_number() OVER
  (PARTITION BY page_id, domain ORDER BY created_at DESC, page_title DESC) = 1),
pages_by_date AS (SELECT user_id, created_at, page_id, page_title, user_text FROM clean QUALIFY row_number() OVER
  (PARTITION BY user_id, created_at, page_id ORDER BY page_title DESC, user_text DESC) = 1),
domain_stats AS (SELECT DISTINCT domain, created_at, user_is_bot, page_id FROM clean),
w_ds AS (SELECT * FROM domain_stats
  WHERE created_at >= TIMESTAMP '2026-03-09 05:00:00' AND created_at < TIMESTAMP '2026-03-09 11:00:00'),
w_pbd AS (SELECT * FROM pages_by_date
  WHERE created_at >= TIMESTAMP '2026-03-09 05:00:00' AND created_at < TIMESTAMP '2026-03-09 11:00:00')
"""

_EVENT_COLUMNS = "domain, request_id, user_id, user_text, user_is_bot, created_at, page_title, page_id"

CLEAN_PAGE_EVENTS_SQL = _CLEAN + f"SELECT {_EVENT_COLUMNS} FROM clean"
TABLE_DOMAIN_PAGES_SQL = _CLEAN + "SELECT domain, page_id FROM domain_pages"
TABLE_USER_PAGES_SQL = _CLEAN + "SELECT user_id, page_id, page_title FROM user_pages"
TABLE_PAGES_BY_ID_SQL = _CLEAN + "SELECT page_id, domain, page_title FROM pages_by_id"
TABLE_PAGES_BY_DATE_SQL = _CLEAN + "SELECT user_id, created_at, page_id, page_title, user_text FROM pages_by_date"
TABLE_DOMAIN_STATS_SQL = _CLEAN + "SELECT domain, created_at, user_is_bot, page_id FROM domain_stats"
LATEST_EVENT_PER_USER_SQL = _CLEAN + f"""
SELECT {_EVENT_COLUMNS} FROM clean QUALIFY row_number() OVER (PARTITION BY user_id
  ORDER BY created_at DESC, page_id DESC, domain DESC, page_title DESC, request_id DESC, user_text DESC,
           user_is_bot DESC) = 1"""
ALL_DOMAINS_SQL = _CLEAN + "SELECT DISTINCT domain FROM domain_pages"
PAGES_OF_USER_SQL = _CLEAN + "SELECT page_id, page_title FROM user_pages WHERE user_id = 1001 ORDER BY page_id"
PAGE_LOOKUP_SQL = _CLEAN + """
SELECT page_id, page_title, domain FROM pages_by_id WHERE page_id = 230001 ORDER BY domain LIMIT 1"""
DOMAIN_PAGE_COUNT_SQL = _CLEAN + """
SELECT 'data.wikifolio.example' AS domain, count(*) AS number_of_pages
FROM domain_pages WHERE domain = 'data.wikifolio.example'"""
DOMAIN_PAGE_COUNT_ALL_SQL = _CLEAN + "SELECT domain, count(*) AS number_of_pages FROM domain_pages GROUP BY domain"
PAGES_BY_USERS_IN_RANGE_SQL = _CLEAN + """
SELECT user_id, first(user_text ORDER BY created_at, page_id) AS user_name, count(*) AS number_of_pages
FROM w_pbd GROUP BY user_id"""
TIME_RANGE_FILTER_SQL = _CLEAN + f"""
SELECT {_EVENT_COLUMNS} FROM clean
WHERE created_at >= TIMESTAMP '2026-03-09 05:00:00' AND created_at < TIMESTAMP '2026-03-09 11:00:00'"""
LOOKUP_USER_PAGES_SQL = _CLEAN + """
SELECT r.req_id, u.page_id, u.page_title FROM lookup_requests r JOIN user_pages u
  ON r.user_id = u.user_id WHERE r.endpoint = 'user_pages'"""
LOOKUP_PAGE_INFO_SQL = _CLEAN + """
, first_domain AS (SELECT page_id, page_title, domain FROM pages_by_id
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY domain) = 1)
SELECT r.req_id, f.page_id, f.page_title, f.domain FROM lookup_requests r JOIN first_domain f
  ON r.page_id = f.page_id WHERE r.endpoint = 'page_info'"""
LOOKUP_DOMAIN_TOTAL_SQL = _CLEAN + """
, totals AS (SELECT domain, count(*) AS n FROM domain_pages GROUP BY domain)
SELECT r.req_id, r.domain, coalesce(t.n, 0) AS number_of_pages FROM lookup_requests r
  LEFT JOIN totals t ON r.domain = t.domain WHERE r.endpoint = 'domain_total' AND r.domain IS NOT NULL"""
LOOKUP_USERS_IN_RANGE_SQL = _CLEAN + r"""
, reqs AS (
  SELECT req_id,
    CASE WHEN regexp_full_match(from_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN date_trunc('second', timezone('UTC', try_cast(CASE WHEN regexp_matches(from_dt, '(Z|[+-]\d{2}:\d{2})$')
              THEN from_dt ELSE from_dt || 'Z' END AS TIMESTAMPTZ))) END AS lo,
    CASE WHEN regexp_full_match(to_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN date_trunc('second', timezone('UTC', try_cast(CASE WHEN regexp_matches(to_dt, '(Z|[+-]\d{2}:\d{2})$')
              THEN to_dt ELSE to_dt || 'Z' END AS TIMESTAMPTZ))) END AS hi
  FROM lookup_requests WHERE endpoint = 'users_in_range')
SELECT r.req_id, p.user_id, first(p.user_text ORDER BY p.created_at, p.page_id) AS user_name,
       count(*) AS number_of_pages
FROM reqs r JOIN pages_by_date p ON p.created_at >= r.lo AND p.created_at < r.hi
WHERE r.lo IS NOT NULL AND r.hi IS NOT NULL AND r.lo <= r.hi
GROUP BY r.req_id, p.user_id"""
REPORT_WINDOW_FILTER_SQL = _CLEAN + "SELECT domain, created_at, user_is_bot, page_id FROM w_ds"
HOURLY_DOMAIN_STATS_SQL = _CLEAN + """
SELECT strftime(date_trunc('hour', created_at), '%Y-%m-%dT%H:00') AS time_start,
       strftime(date_trunc('hour', created_at) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       domain, count(*) AS created_pages FROM w_ds GROUP BY 1, 2, 3"""
DOMAIN_TOTALS_BY_FIRST_HOUR_SQL = _CLEAN + """
SELECT strftime(date_trunc('hour', min(created_at)), '%Y-%m-%dT%H:00') AS time_start,
       strftime(date_trunc('hour', min(created_at)) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       domain, count(*) AS created_pages FROM w_ds GROUP BY domain"""
BOT_PAGES_BY_DOMAIN_SQL = _CLEAN + """
SELECT domain, count(*) AS created_by_bots FROM w_ds WHERE user_is_bot GROUP BY domain"""
USER_ACTIVITY_SQL = _CLEAN + """
SELECT user_id, first(user_text ORDER BY created_at, page_id) AS user_name,
       list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS total_pages
FROM w_pbd GROUP BY user_id"""
_RANKED_USERS = """
, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_pages DESC, user_id) AS INT) AS rank, *
  FROM (SELECT user_id, first(user_text ORDER BY created_at, page_id) AS user_name,
               list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS total_pages
        FROM w_pbd GROUP BY user_id)
  QUALIFY rank <= 20)
"""
TOP_USERS_SQL = _CLEAN + _RANKED_USERS + "SELECT rank, user_id, user_name, page_titles, total_pages FROM ranked"
DOMAIN_LIST_DOC_SQL = _CLEAN + """
SELECT coalesce(list(domain ORDER BY domain), []) AS domains FROM (SELECT DISTINCT domain FROM domain_pages)"""
HOURLY_DOMAIN_STATS_DOC_SQL = _CLEAN + """
, h AS (SELECT strftime(date_trunc('hour', created_at), '%Y-%m-%dT%H:00') AS time_start,
       strftime(date_trunc('hour', created_at) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       domain, count(*) AS created_pages FROM w_ds GROUP BY 1, 2, 3)
SELECT time_start, time_end,
       list({'domain': domain, 'created_pages': created_pages} ORDER BY domain) AS statistics
FROM h GROUP BY time_start, time_end"""
BOT_STATS_DOC_SQL = _CLEAN + """
, b AS (SELECT domain, count(*) AS created_by_bots FROM w_ds WHERE user_is_bot GROUP BY domain)
SELECT '2026-03-09T05:00' AS time_start, '2026-03-09T11:00' AS time_end,
       coalesce(list({'domain': domain, 'created_by_bots': created_by_bots} ORDER BY domain), []) AS statistics
FROM b"""
TOP_USERS_DOC_SQL = _CLEAN + _RANKED_USERS + """
SELECT '2026-03-09T05:00' AS time_start, '2026-03-09T11:00' AS time_end,
       coalesce(list({'user_id': user_id, 'user_name': user_name, 'page_titles': page_titles,
                      'total_pages': total_pages} ORDER BY rank), []) AS users
FROM ranked"""
_REFRESHES = """
, fanned AS (SELECT *, date_trunc('hour', created_at) AS hour,
                    date_trunc('hour', created_at) + to_hours(n) AS refresh_at
             FROM {table}, (SELECT unnest(generate_series(2, 7)) AS n))
"""
ROLLING_DOMAIN_STATS_SQL = _CLEAN + _REFRESHES.format(table="domain_stats") + """
SELECT refresh_at, strftime(hour, '%Y-%m-%dT%H:00') AS time_start,
       strftime(hour + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end, domain, count(*) AS created_pages
FROM fanned GROUP BY ALL"""
ROLLING_BOT_STATS_SQL = _CLEAN + _REFRESHES.format(table="domain_stats") + """
SELECT refresh_at, domain, count(*) AS created_by_bots FROM fanned WHERE user_is_bot GROUP BY ALL"""
ROLLING_TOP_USERS_SQL = _CLEAN + _REFRESHES.format(table="pages_by_date") + """
SELECT refresh_at, CAST(row_number() OVER (PARTITION BY refresh_at ORDER BY total_pages DESC, user_id) AS INT)
         AS rank, user_id, user_name, total_pages
FROM (SELECT refresh_at, user_id, first(user_text ORDER BY created_at, page_id) AS user_name,
             count(*) AS total_pages FROM fanned GROUP BY refresh_at, user_id)
QUALIFY rank <= 20"""
USER_NAME_HISTORY_SQL = _CLEAN + """
SELECT user_id, list(user_text ORDER BY first_at, user_text) AS names, count(*) AS name_count
FROM (SELECT user_id, user_text, min(created_at) AS first_at FROM clean GROUP BY ALL)
GROUP BY user_id HAVING count(*) >= 2"""
PAGE_ID_DOMAIN_COLLISIONS_SQL = _CLEAN + """
SELECT page_id, list(domain ORDER BY domain) AS domains, count(*) AS domain_count
FROM domain_pages GROUP BY page_id HAVING count(*) >= 2"""
USER_PAGE_COUNTS_SQL = _CLEAN + "SELECT user_id, count(DISTINCT page_id) AS pages FROM clean GROUP BY user_id"
DAILY_DOMAIN_ACTIVITY_SQL = _CLEAN + """
SELECT CAST(created_at AS DATE) AS day, domain, count(*) AS created_pages,
       count(*) FILTER (WHERE user_is_bot) AS created_by_bots FROM domain_stats GROUP BY ALL"""
BOT_SHARE_BY_DOMAIN_SQL = _CLEAN + """
SELECT domain, count(*) AS created_pages, count(*) FILTER (WHERE user_is_bot) AS created_by_bots,
       (count(*) FILTER (WHERE user_is_bot)) / count(*) AS bot_share FROM domain_stats GROUP BY domain"""
HOURLY_BOT_STATS_ALL_SQL = _CLEAN + """
SELECT date_trunc('hour', created_at) AS hour, domain, count(*) AS created_by_bots
FROM domain_stats WHERE user_is_bot GROUP BY ALL"""
TOP_USERS_PER_DOMAIN_SQL = _CLEAN + """
SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY pages DESC, user_id) AS INT) AS rank,
       user_id, pages
FROM (SELECT domain, user_id, count(DISTINCT page_id) AS pages FROM clean GROUP BY ALL)
QUALIFY rank <= 5"""
USER_FIRST_LAST_SEEN_SQL = _CLEAN + """
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS pages,
       first(user_text ORDER BY created_at, page_id) AS first_name,
       first(user_text ORDER BY created_at DESC, page_id DESC) AS last_name
FROM pages_by_date GROUP BY user_id"""
NEW_USERS_BY_DAY_SQL = _CLEAN + """
SELECT day, count(*) AS new_users, count(*) FILTER (WHERE is_bot) AS new_bots
FROM (SELECT user_id, CAST(min(created_at) AS DATE) AS day,
             first(user_is_bot ORDER BY created_at, page_id, user_is_bot DESC) AS is_bot
      FROM clean GROUP BY user_id)
GROUP BY day"""
PAGE_TITLE_CHANGES_SQL = _CLEAN + """
SELECT page_id, domain, list(page_title ORDER BY first_at, page_title) AS titles,
       first(page_title ORDER BY last_at DESC, page_title DESC) AS latest_title
FROM (SELECT page_id, domain, page_title, min(created_at) AS first_at, max(created_at) AS last_at
      FROM clean GROUP BY ALL)
GROUP BY page_id, domain HAVING count(*) >= 2"""
REQUEST_REPLAY_AUDIT_SQL = """
SELECT request_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants
FROM (SELECT meta.request_id AS request_id, count(*) AS n FROM page_creates
      WHERE meta.request_id IS NOT NULL
      GROUP BY meta, wiki, performer, dt, page_id, page_title, page_namespace, rev_id, comment)
GROUP BY request_id HAVING sum(n) >= 2"""
ARRIVAL_LAG_BY_HOUR_SQL = _CLEAN + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS events,
       count(*) FILTER (WHERE epoch(arrival) - epoch(created_at) > 3600) AS late_events,
       CAST(max(epoch(arrival) - epoch(created_at)) AS BIGINT) AS max_lag_seconds
FROM clean GROUP BY 1"""
LATE_EVENT_AUDIT_SQL = _CLEAN.replace("FROM page_creates)", "FROM (SELECT DISTINCT * FROM page_creates))") + """
SELECT domain, count(*) AS events,
  count(*) FILTER (WHERE arrival >= date_trunc('hour', created_at) + INTERVAL 2 HOUR
                     AND arrival < date_trunc('hour', created_at) + INTERVAL 7 HOUR) AS partial,
  count(*) FILTER (WHERE arrival >= date_trunc('hour', created_at) + INTERVAL 7 HOUR) AS missed
FROM clean WHERE arrival IS NOT NULL GROUP BY domain"""
_STATUS = r"""
WITH s AS (
  SELECT meta.domain AS domain,
    CASE WHEN meta.domain IS NULL OR meta.request_id IS NULL OR performer.user_id IS NULL
              OR performer.user_text IS NULL OR performer.user_is_bot IS NULL OR dt IS NULL
              OR page_id IS NULL OR page_title IS NULL THEN 'missing'
         WHEN performer.user_id NOT BETWEEN -2147483648 AND 2147483647
              OR page_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_id'
         WHEN NOT regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              OR try_cast(CASE WHEN regexp_matches(dt, '(Z|[+-]\d{2}:\d{2})$') THEN dt ELSE dt || 'Z' END
                          AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
         ELSE 'kept' END AS status
  FROM page_creates)
"""
DROPPED_EVENT_PROFILE_SQL = _STATUS + """
SELECT domain, count(*) AS rows, count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE status = 'missing') AS missing, count(*) FILTER (WHERE status = 'bad_id') AS bad_id,
       count(*) FILTER (WHERE status = 'bad_time') AS bad_time
FROM s GROUP BY domain"""
TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_first, "offset" - 1 AS gap_last, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages))
WHERE "offset" - prev > 1"""
KEYED_TABLE_SCAN_SQL = _CLEAN + """
SELECT domain, created_at, user_is_bot, page_id FROM domain_stats
WHERE domain = 'data.wikifolio.example'
  AND created_at >= TIMESTAMP '2026-03-05 00:00:00' AND created_at < TIMESTAMP '2026-03-06 00:00:00'"""
PAGE_STORE_UPSERT_SQL = _CLEAN + """
SELECT page_id, domain, page_title, created_at FROM (
  SELECT page_id, domain, page_title, timezone('UTC', created_at) AS created_at FROM page_store
  UNION ALL SELECT CAST(page_id AS BIGINT), domain, page_title, created_at FROM clean)
QUALIFY row_number() OVER (PARTITION BY page_id, domain ORDER BY created_at DESC, page_title DESC) = 1"""
APPEND_THEN_COMPACT_SQL = _CLEAN + "SELECT page_id, domain, page_title, created_at FROM pages_by_id"
_TABLE_SIZES = """
SELECT 'domain_pages' AS table_name, count(*) AS row_count FROM domain_pages
UNION ALL SELECT 'user_pages', count(*) FROM user_pages
UNION ALL SELECT 'pages_by_id', count(*) FROM pages_by_id
UNION ALL SELECT 'pages_by_date', count(*) FROM pages_by_date
UNION ALL SELECT 'domain_stats', count(*) FROM domain_stats"""
KEYED_TABLE_SIZES_SQL = _CLEAN + _TABLE_SIZES
REPORT_REFRESH_SQL = _CLEAN + _RANKED_USERS + """
SELECT 'domain_stats' AS report, strftime(date_trunc('hour', created_at), '%Y-%m-%dT%H:00') AS time_start,
       strftime(date_trunc('hour', created_at) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       count(DISTINCT domain) AS items
FROM w_ds GROUP BY 2, 3
UNION ALL
SELECT 'bot_stats', '2026-03-09T05:00', '2026-03-09T11:00', count(DISTINCT domain) FROM w_ds WHERE user_is_bot
UNION ALL
SELECT 'top_users', '2026-03-09T05:00', '2026-03-09T11:00', count(*) FROM ranked"""
STREAM_BOT_PAGES_BY_DOMAIN_SQL = _CLEAN + """
SELECT domain, count(*) AS created_by_bots FROM domain_stats WHERE user_is_bot GROUP BY domain"""
STREAM_USER_PAGE_COUNTS_SQL = _CLEAN + """
SELECT user_id, count(*) AS pages,
       (SELECT first(c.user_text ORDER BY c.created_at DESC, c.page_id DESC, c.user_text DESC)
        FROM clean c WHERE c.user_id = p.user_id) AS last_name
FROM pages_by_date p GROUP BY user_id"""
DOMAIN_PAGE_LIST_SQL = _CLEAN + """
SELECT page_id, page_title FROM pages_by_id WHERE domain = 'data.wikifolio.example' ORDER BY page_id"""
NEW_USER_RETENTION_SQL = _CLEAN + """
, days AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM clean),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY 1),
sizes AS (SELECT first_day, count(*) AS new_users FROM firsts GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INT) AS days_since, new_users, count(*) AS active_users
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY ALL"""
USER_PAGES_BY_DOMAIN_SQL = _CLEAN + """
SELECT user_id, domain, page_id, page_title FROM clean QUALIFY row_number() OVER
  (PARTITION BY user_id, domain, page_id ORDER BY created_at DESC, page_title DESC) = 1"""
_ARRIVED_KEYS = """
, arrived_keys AS (
  SELECT domain, created_at, user_is_bot, page_id, date_trunc('hour', created_at) AS time_start,
         CASE WHEN bool_or(arrival_exact IS NULL) THEN NULL ELSE min(arrival_exact) END AS first_arrival
  FROM clean GROUP BY ALL)
"""
HOURLY_STATS_REVISIONS_SQL = _CLEAN + _ARRIVED_KEYS + """
, cells AS (SELECT date_trunc('hour', first_arrival) AS arrived_hour, time_start, domain, count(*) AS added_pages,
                   count(*) FILTER (WHERE user_is_bot) AS bots FROM arrived_keys GROUP BY ALL)
SELECT arrived_hour, time_start, domain, added_pages,
       CAST(sum(added_pages) OVER so_far AS BIGINT) AS created_pages, CAST(sum(bots) OVER so_far AS BIGINT) AS created_by_bots
FROM cells WINDOW so_far AS (PARTITION BY time_start, domain ORDER BY arrived_hour NULLS FIRST ROWS UNBOUNDED PRECEDING)"""
HOURLY_DOMAIN_STATS_REFRESH_SQL = _CLEAN + _ARRIVED_KEYS + """
, h AS (SELECT time_start, domain, count(*) AS created_pages FROM arrived_keys
        WHERE time_start >= TIMESTAMP '2026-03-09 05:00:00' AND time_start < TIMESTAMP '2026-03-09 11:00:00'
          AND (first_arrival IS NULL OR first_arrival < TIMESTAMP '2026-03-09 12:00:00') GROUP BY ALL)
SELECT strftime(time_start, '%Y-%m-%dT%H:00') AS time_start, strftime(time_start + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       list({'domain': domain, 'created_pages': created_pages} ORDER BY domain) AS statistics
FROM h GROUP BY h.time_start"""
# Every refresh recounts the rows it sees; the last part nests them.
REPORT_SNAPSHOT_HISTORY_SQL = _CLEAN + """
, seen AS (SELECT date_trunc('hour', created_at) + to_hours(n) AS refresh_at, date_trunc('hour', created_at) AS hour, clean.*
           FROM clean, (SELECT unnest(generate_series(2, 7)) AS n)
           WHERE arrival_exact IS NULL OR arrival_exact < date_trunc('hour', created_at) + to_hours(n)),
seen_stats AS (SELECT DISTINCT refresh_at, hour, domain, created_at, user_is_bot, page_id FROM seen),
hourly AS (SELECT refresh_at, hour, domain, count(*) AS pages FROM seen_stats GROUP BY ALL),
bots AS (SELECT refresh_at, domain, count(*) AS pages FROM seen_stats WHERE user_is_bot GROUP BY ALL),
seen_pages AS (SELECT refresh_at, user_id, created_at, page_id, page_title, user_text FROM seen QUALIFY row_number() OVER
  (PARTITION BY refresh_at, user_id, created_at, page_id ORDER BY page_title DESC, user_text DESC) = 1),
ranked AS (SELECT refresh_at, user_id, first(user_text ORDER BY created_at, page_id) AS user_name,
                  list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS total_pages
           FROM seen_pages GROUP BY refresh_at, user_id
           QUALIFY row_number() OVER (PARTITION BY refresh_at ORDER BY count(*) DESC, user_id) <= 20),
refreshes AS (SELECT DISTINCT refresh_at, strftime(refresh_at - INTERVAL 7 HOUR, '%Y-%m-%dT%H:00') AS time_start,
                     strftime(refresh_at - INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end FROM seen)
SELECT refresh_at, 'domain_stats' AS report, strftime(hour, '%Y-%m-%dT%H:00') AS time_start,
       strftime(hour + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00') AS time_end,
       list({'domain': domain, 'pages': pages} ORDER BY domain) AS statistics, NULL AS users
FROM hourly GROUP BY refresh_at, hour
UNION ALL
SELECT refresh_at, 'bot_stats', time_start, time_end,
       coalesce(list({'domain': domain, 'pages': pages} ORDER BY domain) FILTER (WHERE domain IS NOT NULL), []), NULL
FROM refreshes LEFT JOIN bots USING (refresh_at) GROUP BY ALL
UNION ALL
SELECT refresh_at, 'top_users', time_start, time_end, NULL,
       list({'user_id': user_id, 'user_name': user_name, 'page_titles': page_titles, 'total_pages': total_pages}
            ORDER BY total_pages DESC, user_id)
FROM refreshes JOIN ranked USING (refresh_at) GROUP BY ALL"""
LOOKUP_LOG_REPLAY_SQL = _CLEAN + r"""
, reqs AS (
  SELECT *, CASE WHEN regexp_full_match(from_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN date_trunc('second', timezone('UTC', try_cast(CASE WHEN regexp_matches(from_dt, '(Z|[+-]\d{2}:\d{2})$')
              THEN from_dt ELSE from_dt || 'Z' END AS TIMESTAMPTZ))) END AS lo,
    CASE WHEN regexp_full_match(to_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN date_trunc('second', timezone('UTC', try_cast(CASE WHEN regexp_matches(to_dt, '(Z|[+-]\d{2}:\d{2})$')
              THEN to_dt ELSE to_dt || 'Z' END AS TIMESTAMPTZ))) END AS hi
  FROM lookup_requests),
counted AS (
  SELECT req_id, count(DISTINCT c.page_id) AS found FROM reqs r JOIN clean c ON r.user_id = c.user_id WHERE endpoint = 'user_pages' GROUP BY 1
  UNION ALL SELECT req_id, 1 FROM reqs WHERE endpoint = 'page_info' AND page_id IN (SELECT page_id FROM clean)
  UNION ALL SELECT req_id, count(DISTINCT c.page_id) FROM reqs r JOIN clean c ON r.domain = c.domain WHERE endpoint = 'domain_total' GROUP BY 1
  UNION ALL SELECT req_id, count(DISTINCT c.user_id) FROM reqs r JOIN clean c ON c.created_at >= lo AND c.created_at < hi
            WHERE endpoint = 'users_in_range' GROUP BY 1),
answered AS (
  SELECT req_id, endpoint, coalesce(found, 0) AS found,
    CASE WHEN endpoint NOT IN ('user_pages', 'page_info', 'domain_total', 'users_in_range') THEN 404
         WHEN endpoint = 'user_pages' AND user_id IS NULL OR endpoint = 'page_info' AND page_id IS NULL
           OR endpoint = 'domain_total' AND domain IS NULL OR endpoint = 'users_in_range' AND (lo IS NULL OR hi IS NULL) THEN 422
         WHEN endpoint = 'users_in_range' AND lo > hi THEN 400
         WHEN coalesce(found, 0) = 0 AND endpoint <> 'domain_total' THEN 404 ELSE 200 END AS status
  FROM reqs LEFT JOIN counted USING (req_id))
SELECT req_id, endpoint, status, CAST(CASE WHEN status = 200 THEN found ELSE 0 END AS BIGINT) AS result_count FROM answered"""
DOMAIN_ACTIVITY_DEVIATION_SQL = _CLEAN + """
, keys AS (SELECT DISTINCT domain, created_at, user_is_bot, page_id FROM clean),
h AS (SELECT date_trunc('hour', created_at) AS hour, domain, count(*) AS n FROM keys GROUP BY ALL),
based AS (SELECT a.hour, a.domain, a.n, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares, max(b.hour) AS base_hour
          FROM h a LEFT JOIN h b ON a.domain = b.domain AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 168 HOUR GROUP BY ALL)
SELECT hour, domain, n AS created_pages, total / 168 AS usual_pages,
       CASE WHEN 168 * squares > total * total THEN (n - total / 168) / sqrt(squares / 168 - (total / 168) ** 2) END AS deviation,
       date_diff('hour', lag(hour) OVER (PARTITION BY domain ORDER BY hour), hour) - 1 AS silent_hours
FROM based"""
#: Row counts of the keyed tables with and without the events of user 1001.
USER_ERASURE_SQL = _CLEAN + """
, by_key AS (
  SELECT 'domain_pages' AS table_name, row(domain, page_id)::VARCHAR AS k, user_id, NULL AS title, created_at FROM clean
  UNION ALL SELECT 'user_pages', row(user_id, page_id)::VARCHAR, user_id, page_title, created_at FROM clean
  UNION ALL SELECT 'pages_by_id', row(page_id, domain)::VARCHAR, user_id, page_title, created_at FROM clean
  UNION ALL SELECT 'domain_stats', row(domain, created_at, user_is_bot, page_id)::VARCHAR, user_id, NULL, created_at FROM clean
  UNION ALL SELECT 'pages_by_date', row(user_id, created_at, page_id)::VARCHAR, user_id, NULL, created_at FROM clean),
resolved AS (
  SELECT table_name, k, count(*) FILTER (user_id <> 1001) AS others, max({'at': created_at, 'title': title}) AS latest,
         max({'at': created_at, 'title': title}) FILTER (user_id <> 1001) AS latest_of_others
  FROM by_key GROUP BY ALL)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (others > 0) AS rows_after,
       count(*) FILTER (others > 0 AND latest.title <> latest_of_others.title) AS titles_changed
FROM resolved GROUP BY ALL"""
