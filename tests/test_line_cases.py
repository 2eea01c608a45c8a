"""Line-level parser cases: which feed lines give events, which fields go null, and why lines are rejected.

Every line here is made up for the test.
"""

from __future__ import annotations

import pytest

from pagestream.operators import parse

GOOD = ('{"meta":{"domain":"en","request_id":"r2"},"performer":{"user_text":"ann","user_is_bot":false,'
        '"user_id":1},"dt":"2024-01-15T05:00:00Z","page_id":11,"page_title":"Start"}')


def _with(**over) -> str:
    base = {"domain": '"en"', "request_id": '"r2"', "user_text": '"ann"', "user_is_bot": "false", "user_id": "1",
            "dt": '"2024-01-15T05:00:00Z"', "page_id": "11", "page_title": '"Start"'}
    base.update(over)
    return ('{"meta":{"domain":%(domain)s,"request_id":%(request_id)s},"performer":{"user_text":%(user_text)s,'
            '"user_is_bot":%(user_is_bot)s,"user_id":%(user_id)s},"dt":%(dt)s,"page_id":%(page_id)s,'
            '"page_title":%(page_title)s}' % base)


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "offset BIGINT, line STRING")


def _events(spark, lines):
    return parse.line_clean_events(_lines(spark, lines)).collect()


def test_only_exact_data_prefix_carries_events(spark):
    lines = ["", ":ok", "event: message", "id: [1]", "data:" + GOOD, "DATA: " + GOOD, "data:  " + GOOD,
             "data: " + GOOD]
    got = _events(spark, lines)
    assert len(got) == 2
    assert all(r.page_title == "Start" and r.user_id == 1 for r in got)


@pytest.mark.parametrize("payload", [GOOD[:40], "[" + GOOD + "]", "null", "", "garbage"])
def test_unreadable_payloads_give_no_event(spark, payload):
    assert _events(spark, ["data: " + payload]) == []


@pytest.mark.parametrize("field,value", [
    ("page_id", '"1"'), ("page_id", "1.0"), ("page_id", "2147483648"), ("user_id", "-2147483649"),
    ("user_is_bot", '"true"'), ("page_title", "true"), ("page_title", '{"a":1}'), ("domain", "[1]"),
    ("dt", '"not-a-date"'), ("dt", '"2026-02-30T10:00:00Z"'), ("dt", '""'), ("request_id", "null"),
])
def test_wrong_types_drop_the_event(spark, field, value):
    assert _events(spark, ["data: " + _with(**{field: value})]) == []


def test_kept_variants(spark):
    lines = [
        "data: " + _with(page_title="123"),
        "data: " + _with(page_title='"true"'),
        "data: " + _with(page_title='"{not json"'),
        "data: " + _with(domain='""'),
        "data: " + GOOD + " trailing text",
        "data: " + GOOD[:-1] + ',"extra":{"x":[1,2]}}',
        "data: " + _with(dt='"2024-01-15T07:00:00.999+02:00"'),
        "data: " + _with(dt='"2024-01-15T05:00:00"'),
    ]
    got = _events(spark, lines)
    assert [r.page_title for r in got[:3]] == ["123", "true", "{not json"]
    assert got[3].domain == ""
    assert len(got) == 8
    assert str(got[6].created_at) == "2024-01-15 05:00:00"
    assert str(got[7].created_at) == "2024-01-15 05:00:00"


def test_case_sensitive_keys(spark):
    assert _events(spark, ["data: " + GOOD.replace('"page_id"', '"Page_id"')]) == []


def test_quarantine_reasons(spark):
    lines = ["DATA: " + GOOD, "data:" + GOOD, "data: [1,2]", "data: {broken", "data: " + _with(page_id='"x"'),
             "data: " + _with(dt='"yesterday"'), "data: " + GOOD, "event: message", ""]
    df = _lines(spark, lines)
    got = {r.offset: r.reason for r in parse.quarantine_lines(df).collect()}
    assert got == {0: "prefix", 1: "prefix", 2: "json", 3: "json", 4: "field", 5: "time"}
