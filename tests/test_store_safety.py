"""The keyed tables keep every row: after empty batches, with several writers, and without marker files of the writer's own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagestream.operators import parse
from pagestream.plans.store import KeyedTableStore
from pagestream.schemas import PAGE_EVENT


def events(spark, *page_ids):
    at = dt.datetime(2026, 3, 5, 12)
    values = {"created_at": at, "user_is_bot": False, "domain": "a.example", "request_id": "r", "user_text": "u", "page_title": "t", "user_id": 7}
    rows = [tuple(values.get(f.name, page) for f in PAGE_EVENT.fields) for page in page_ids]
    return spark.createDataFrame(rows, PAGE_EVENT)


def test_empty_first_batch_and_two_writers(spark, scratch_dir):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store = KeyedTableStore(spark, f"{scratch_dir}/tables")
        for writer, batch, pages in [("a", 0, []), ("a", 1, [1, 2]), ("b", 0, [3]), ("b", 0, [3]), ("b", 1, [4])]:
            store.merge(events(spark, *pages), names=["pages_by_id", "domain_stats"], seq=f"{writer}-{batch}")
        for table in ("pages_by_id", "domain_stats"):
            assert sorted(r.page_id for r in store.read(table).collect()) == [1, 2, 3, 4]
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_text_that_is_not_json_is_quarantined_and_never_ingested(spark):
    # made-up payloads, both broken on purpose
    lines = spark.createDataFrame([("data: {'dt': '2026-03-05T00:00:00Z'}",), ('data: {"page_title": NaN}',)], "line string")
    assert [r.reason for r in parse.quarantine_lines(lines).collect()] == ["json", "json"]
    payloads = lines.select(F.substring("line", 7, 999).alias("payload"))
    assert all(r.dt is None and r.page_title is None for r in parse.parse_payloads(payloads).collect())
