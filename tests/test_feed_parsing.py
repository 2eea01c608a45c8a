"""Feed jobs against the plain-Python statement of the feed rules, message by message."""

from __future__ import annotations

import collections

import pytest

from pagestream import jobs
from pagestream.operators import parse, tables
from pagestream.plans.store import KeyedTableStore, project
from tests import feed_reference as ref
from tests.compare import norm

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, ref.messages(base)


def _multiset(rows):
    return collections.Counter(norm(tuple(r)) for r in rows)


def test_sse_data_lines(spark, feed):
    base, msgs = feed
    want = [(m["partition"], m["offset"], ref.line_of(m["value"])[6:]) for m in msgs
            if ref.line_of(m["value"]).startswith("data: ")]
    assert _multiset(jobs.sse_data_lines(spark, base).collect()) == _multiset(want)


def test_message_roundtrip(spark, feed):
    base, msgs = feed
    got = {(r.partition, r.offset): r for r in jobs.message_roundtrip(spark, base).collect()}
    assert len(got) == len(msgs)
    for m in msgs:
        r = got[(m["partition"], m["offset"])]
        assert r.line == ref.line_of(m["value"])
        assert bytes(r.encoded).decode("utf-8") == r.line
        assert r.same_bytes == (bytes(r.encoded) == m["value"])


def test_flatten_events(spark, feed):
    base, msgs = feed
    want = []
    for m in msgs:
        line = ref.line_of(m["value"])
        if line.startswith("data: "):
            f = ref.flat_fields(ref.json_object(line[6:]))
            want.append((m["partition"], m["offset"], *f.values()))
    assert _multiset(jobs.flatten_events(spark, base).collect()) == _multiset(want)


def test_parse_event_json_fields(spark, feed):
    base, msgs = feed
    got = {(r.partition, r.offset): r for r in jobs.parse_event_json(spark, base).collect()}
    for m in msgs:
        line = ref.line_of(m["value"])
        if not line.startswith("data: "):
            continue
        f = ref.flat_fields(ref.json_object(line[6:]))
        r = got[(m["partition"], m["offset"])]
        meta, perf = r.meta, r.performer
        assert (meta.domain if meta else None) == f["domain"]
        assert (meta.request_id if meta else None) == f["request_id"]
        assert (perf.user_id if perf else None) == f["user_id"]
        assert (perf.user_is_bot if perf else None) == f["user_is_bot"]
        assert r.dt == f["created_at"] and r.page_id == f["page_id"] and r.page_title == f["page_title"]


def _clean_rows(msgs):
    out = []
    for m in msgs:
        line = ref.line_of(m["value"])
        if line.startswith("data: "):
            e = ref.clean_event(ref.flat_fields(ref.json_object(line[6:])))
            if e is not None:
                out.append(tuple(e.values()))
    return out


def test_feed_clean_events(spark, feed):
    base, msgs = feed
    assert _multiset(jobs.feed_clean_events(spark, base).collect()) == _multiset(_clean_rows(msgs))


def test_parse_quarantine(spark, feed):
    base, msgs = feed
    want = []
    for m in msgs:
        line = ref.line_of(m["value"])
        reason = ref.reject_reason(line)
        if reason:
            want.append((m["topic"], m["partition"], m["offset"], reason, line))
    got = jobs.parse_quarantine(spark, base).collect()
    assert _multiset(got) == _multiset(want)


def test_parse_reject_profile(spark, feed):
    base, msgs = feed
    counts = collections.Counter()
    for m in msgs:
        reason = ref.reject_reason(ref.line_of(m["value"]))
        if reason:
            ts = m["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            counts[(ts, reason)] += 1
    got = {(norm(r.hour), r.reason): r.lines for r in jobs.parse_reject_profile(spark, base).collect()}
    assert got == dict(counts)


def test_feed_line_scan_cap(spark, feed):
    base, msgs = feed
    order = sorted(msgs, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    capped = jobs.feed_line_scan(spark, base, cap=25).collect()
    assert [(r.partition, r.offset) for r in capped] == [(m["partition"], m["offset"]) for m in order[:25]]
    assert [r.line for r in capped] == [ref.line_of(m["value"]) for m in order[:25]]
    assert jobs.feed_line_scan(spark, base, cap=0).count() == len(msgs)


def test_feed_ingest_batch_is_idempotent_and_complete(spark, feed, scratch_dir):
    base, msgs = feed
    out = f"{scratch_dir}/ingest"
    got = jobs.feed_ingest_batch(spark, base, out).collect()
    assert _multiset(got) == _multiset(_clean_rows(msgs))
    store = KeyedTableStore(spark, f"{out}/tables")
    first = {t: _multiset(store.read(t).collect()) for t in tables.TABLE_NAMES}
    again = jobs.feed_ingest_batch(spark, base, out).collect()
    assert _multiset(again) == _multiset(got)
    assert {t: _multiset(store.read(t).collect()) for t in tables.TABLE_NAMES} == first
    events = parse.feed_clean_events(jobs.messages(spark, base))
    for t in tables.TABLE_NAMES:
        assert first[t] == _multiset(project(t, events).collect())


@pytest.mark.parametrize("job", [jobs.feed_ingest_stream, jobs.stream_restart_resume])
def test_stream_ingest_equals_batch(spark, feed, job, scratch_dir):
    base, msgs = feed
    assert _multiset(job(spark, base, scratch_dir).collect()) == _multiset(_clean_rows(msgs))
    store = KeyedTableStore(spark, f"{scratch_dir}/sink/tables")
    events = parse.feed_clean_events(jobs.messages(spark, base))
    for t in tables.TABLE_NAMES:
        assert _multiset(store.read(t).collect()) == _multiset(project(t, events).collect())


def test_stream_clean_event_archive(spark, feed):
    base, msgs = feed
    rows = jobs.stream_clean_event_archive(spark, base).collect()
    assert _multiset(tuple(r)[:-1] for r in rows) == _multiset(_clean_rows(msgs))
    assert all(r.batch_id is not None for r in rows)


def test_stream_parse_quarantine_equals_batch(spark, feed):
    base, _ = feed
    stream = jobs.stream_parse_quarantine(spark, base).collect()
    batch = jobs.parse_quarantine(spark, base).collect()
    assert _multiset(stream) == _multiset(batch)
    assert len({(r.topic, r.partition, r.offset) for r in stream}) == len(stream)
