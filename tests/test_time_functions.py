"""Time helpers: ISO-8601 parsing and the conservative text prefilter that is pushed into scans.

The instants and offsets are generated for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagestream.functions.columns import dt_text_prefilter, iso_instant, parse_utc

BASE = dt.datetime(2026, 3, 9, 12, 0, 0)


def _render(utc: dt.datetime, offset_minutes: int, fraction: str) -> str:
    local = utc + dt.timedelta(minutes=offset_minutes)
    sign = "+" if offset_minutes >= 0 else "-"
    hours, minutes = divmod(abs(offset_minutes), 60)
    zone = "Z" if offset_minutes == 0 else f"{sign}{hours:02d}:{minutes:02d}"
    return local.strftime("%Y-%m-%dT%H:%M:%S") + fraction + zone


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seconds=st.lists(st.integers(min_value=-4 * 86400, max_value=4 * 86400), min_size=1, max_size=30),
    offsets=st.lists(st.sampled_from([0, 60, -60, 330, -570, 840, -720, 120, -300]), min_size=1, max_size=30),
    fraction=st.sampled_from(["", ".5", ".123", ".999999"]),
    window=st.tuples(st.integers(min_value=-3 * 86400, max_value=3 * 86400), st.integers(min_value=0, max_value=86400)),
)
def test_prefilter_keeps_every_instant_in_range(spark, seconds, offsets, fraction, window):
    lo = BASE + dt.timedelta(seconds=window[0])
    hi = lo + dt.timedelta(seconds=window[1])
    rows = []
    for i, s in enumerate(seconds):
        utc = BASE + dt.timedelta(seconds=s)
        rows.append((utc, _render(utc, offsets[i % len(offsets)], fraction)))
    df = spark.createDataFrame([(r[1],) for r in rows], "dt STRING")
    parsed = df.select("dt", iso_instant("dt").alias("t"), dt_text_prefilter("dt", lo, hi).alias("keep"))
    for r in parsed.collect():
        assert r.t is not None
        if lo <= r.t < hi:
            assert r.keep, r.dt
    expected = {utc.replace(microsecond=0) for utc, _ in rows}
    assert {r.t for r in parsed.collect()} == expected


def test_iso_instant_rejects_non_times(spark):
    bad = ["", "yesterday", "not-a-date", "2026-02-30T10:00:00Z", "2026-03-10", "2026-03-10 10:00:00",
           "2026-03-10T10:00:00z", "2026-03-10T25:00:00Z"]
    df = spark.createDataFrame([(b,) for b in bad], "dt STRING").select(iso_instant("dt").alias("t"))
    assert all(r.t is None for r in df.collect())


def test_parse_utc_bounds():
    assert parse_utc("2026-03-09T07:00:00.9+02:00") == dt.datetime(2026, 3, 9, 5, 0, 0)
    assert parse_utc("2026-03-09T05:00:00Z") == dt.datetime(2026, 3, 9, 5, 0, 0)
    assert parse_utc("2026-03-09T05:00:00") == dt.datetime(2026, 3, 9, 5, 0, 0)


def test_iso_instant_keeps_fraction_when_asked(spark):
    df = spark.createDataFrame([("2026-03-09T05:00:00.250Z",)], "dt STRING")
    row = df.select(iso_instant("dt", whole_seconds=False).alias("t"), iso_instant("dt").alias("s")).first()
    assert row.t == dt.datetime(2026, 3, 9, 5, 0, 0, 250000) and row.s == dt.datetime(2026, 3, 9, 5, 0, 0)
