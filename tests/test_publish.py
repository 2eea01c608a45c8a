"""Published messages carry every clean event once per archived row, as parseable JSON."""

from __future__ import annotations

import collections
import datetime as dt
import json

from pagestream import jobs
from tests.compare import norm


def test_published_messages_match_clean_events(spark, data_root):
    base = f"{data_root}/odd"
    rows = jobs.clean_event_publish(spark, base).collect()
    assert all(r.key is None for r in rows)
    got = collections.Counter()
    for r in rows:
        doc = json.loads(bytes(r.value).decode("utf-8"))
        assert set(doc) == {"domain", "request_id", "user_id", "user_text", "user_is_bot", "created_at",
                            "page_title", "page_id"}
        assert isinstance(doc["user_id"], int) and isinstance(doc["user_is_bot"], bool)
        created = dt.datetime.strptime(doc["created_at"], "%Y-%m-%dT%H:%M:%SZ")
        got[(doc["domain"], doc["request_id"], doc["user_id"], doc["user_text"], doc["user_is_bot"], created,
             doc["page_title"], doc["page_id"])] += 1
    want = collections.Counter(norm(tuple(r)) for r in jobs.clean_page_events(spark, base).collect())
    assert got == want
