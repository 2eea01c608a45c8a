"""Approximate, sampled, learned and late-tolerant answers, checked against their stated bounds."""

from __future__ import annotations

import math

import pytest

from pagestream import jobs, jobs_sql
from tests.compare import duck

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def _exact(base: str, sql: str) -> dict:
    return {tuple(r[:-1]): r[-1] for r in duck(base).execute(jobs_sql._CLEAN + sql).fetchall()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = _exact(base, "SELECT date_trunc('hour', created_at), domain, count(DISTINCT user_id) FROM clean "
                         "GROUP BY ALL")
    got = {(r.hour, r.domain): r.users_estimate
           for r in jobs.approx_distinct_users_by_domain_hour(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_pages_within_two_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = _exact(base, "SELECT domain, count(DISTINCT page_id) FROM clean GROUP BY ALL")
    got = {(r.domain,): r.pages_estimate for r in jobs.approx_distinct_pages_by_domain(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lags = {}
    sql = jobs_sql._CLEAN + ("SELECT domain, epoch(arrival_exact) - epoch(created_at) FROM clean "
                             "WHERE arrival_exact IS NOT NULL")
    for domain, lag in duck(base).execute(sql).fetchall():
        lags.setdefault(domain, []).append(lag)
    got = {r.domain: r for r in jobs.approx_arrival_lag_quantiles(spark, base).collect()}
    assert set(got) == set(lags)
    for domain, values in lags.items():
        values.sort()
        n = len(values)

        def at(q):
            return values[min(n - 1, max(0, math.ceil(q * n) - 1))]
        for q, v in [(0.5, got[domain].p50), (0.9, got[domain].p90), (0.99, got[domain].p99)]:
            assert at(q - 0.01) - 1e-6 <= v <= at(q + 0.01) + 1e-6


def test_heavy_hitters(spark, data_root):
    base = f"{data_root}/sf0.1"
    counts = {k[0]: v for k, v in _exact(base, "SELECT user_id, count(*) FROM pages_by_date GROUP BY 1").items()}
    total = sum(counts.values())
    got = {r.user_id: r.pages_estimate for r in jobs.approx_top_users(spark, base).collect()}
    assert {u for u, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total for u in got)
    assert all(abs(got[u] - counts[u]) <= 0.02 * counts[u] for u in got)


def test_sampled_volume(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = {k[0]: v for k, v in _exact(base, "SELECT domain, count(*) FROM clean GROUP BY 1").items()}
    rows = jobs.sampled_event_audit(spark, base).collect()
    sampled = sum(r.sampled for r in rows)
    assert abs(sampled - 0.05 * sum(exact.values())) < 5 * math.sqrt(0.05 * sum(exact.values()))
    for r in rows:
        assert r.estimated_events == pytest.approx(r.sampled / 0.05)
        if exact[r.domain] >= 20_000:
            assert abs(r.estimated_events - exact[r.domain]) <= 0.1 * exact[r.domain]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bot_classifier_auc_on_held_out_users(spark, data_root, folder):
    rows = jobs.bot_account_classifier(spark, f"{data_root}/{folder}").collect()
    held = [(r.label, r.bot_score) for r in rows if r.holdout]
    assert all(r.holdout == (r.user_id % 5 == 0) for r in rows)
    assert all(0.0 <= r.bot_score <= 1.0 for r in rows)
    pos = [s for label, s in held if label]
    neg = [s for label, s in held if not label]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_hourly_counts_within_lateness_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cells = {}
    sql = jobs_sql._CLEAN + """
      SELECT date_trunc('hour', created_at) AS h, domain, created_at, user_is_bot, page_id,
             min(arrival_exact) AS first_arrival
      FROM clean GROUP BY ALL"""
    for h, domain, created_at, _, _, first_arrival in duck(base).execute(sql).fetchall():
        upper, lower = cells.get((h, domain), (0, 0))
        on_time = first_arrival is not None and abs((first_arrival - created_at).total_seconds()) <= 3600
        cells[(h, domain)] = (upper + 1, lower + (1 if on_time else 0))
    got = {(r.time_start, r.domain): r.created_pages for r in jobs.stream_hourly_domain_stats(spark, base).collect()}
    for key, n in got.items():
        assert key in cells and n <= cells[key][0]
    for key, (upper, lower) in cells.items():
        if lower > 0:
            assert lower <= got.get(key, 0) <= upper
