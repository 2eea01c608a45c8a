"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import pytest

from pagestream import jobs


def plan_of(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def base(data_root):
    return f"{data_root}/sf0.01"


def test_feed_line_is_parsed_once(spark, base):
    plan = plan_of(jobs.feed_clean_events(spark, base))
    full_parses = plan.count("from_json(StructField(meta,StructType(StructField(domain,StringType")
    assert full_parses == 1


def test_report_window_is_pushed_into_the_scan(spark, base):
    plan = plan_of(jobs.hourly_domain_stats(spark, base))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-03-08), LessThan(dt,2026-03-11)]" in plan
    assert "ReadSchema: struct<meta:struct<domain:string,request_id:string>" in plan


def test_stored_creation_log_is_scanned_by_partition(spark, base):
    plan = plan_of(jobs.keyed_table_scan(spark, base))
    partition_filters = next(line for line in plan.split("\n") if "PartitionFilters" in line)
    assert ">= 2026-03-05)" in partition_filters and "<= 2026-03-05)" in partition_filters
    assert "EqualTo(domain,data.wikifolio.example)" in plan


def test_top_k_is_limited_per_task(spark, base):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_users(spark, base))
    assert "WindowGroupLimit" in plan_of(jobs.top_users_per_domain(spark, base))
    assert "WindowGroupLimit" in plan_of(jobs.rolling_top_users(spark, base))


@pytest.mark.parametrize("job", [
    jobs.clean_page_events, jobs.feed_clean_events, jobs.table_user_pages, jobs.hourly_domain_stats,
    jobs.top_users, jobs.lookup_batch_page_info, jobs.approx_distinct_users_by_domain_hour,
    jobs.parse_reject_profile, jobs.topic_offset_gaps, jobs.rolling_top_users, jobs.page_title_changes,
])
def test_no_python_in_the_plan(spark, base, job):
    plan = plan_of(job(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
