"""Properties: tables ignore duplication, order and batching; rolling reports equal single refreshes.

The generated events are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagestream import jobs
from pagestream.operators import reports, tables
from pagestream.plans.store import KeyedTableStore, project
from pagestream.schemas import PAGE_EVENT
from tests.compare import norm

START = dt.datetime(2024, 1, 15, 0, 0, 0)

event = st.tuples(
    st.sampled_from(["en", "de", "EN", "\u00e9.x", "e\u0301.x"]),
    st.sampled_from(["r1", "r2"]),
    st.integers(min_value=1, max_value=4),
    st.sampled_from(["ann", "ann2", "bot"]),
    st.booleans(),
    st.integers(min_value=0, max_value=12 * 3600).map(lambda s: START + dt.timedelta(seconds=s)),
    st.sampled_from(["A", "B", "a", "Same"]),
    st.integers(min_value=1, max_value=6),
)


def _multiset(df):
    return collections.Counter(norm(tuple(r)) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, min_size=1, max_size=25), cut=st.integers(min_value=0, max_value=25),
       seed=st.integers(min_value=0, max_value=10_000))
def test_tables_ignore_duplication_order_and_batching(spark, tmp_path_factory, rows, cut, seed):
    events = spark.createDataFrame(rows, PAGE_EVENT)
    shuffled = list(rows) + rows[: cut % (len(rows) + 1)]
    random.Random(seed).shuffle(shuffled)
    first, second = shuffled[: cut % (len(shuffled) + 1)], shuffled[cut % (len(shuffled) + 1):]
    store = KeyedTableStore(spark, str(tmp_path_factory.mktemp("store")), compact_every=2)
    for seq, part in enumerate([second, first]):
        if part:
            store.merge(spark.createDataFrame(part, PAGE_EVENT), seq=seq)
    for name in tables.TABLE_NAMES:
        assert _multiset(store.read(name)) == _multiset(project(name, events))


def test_each_rolling_refresh_equals_a_single_refresh(spark, data_root):
    base = f"{data_root}/sf0.01"
    rolling = jobs.rolling_domain_stats(spark, base).cache()
    ds = tables.domain_stats(jobs.clean_events(spark, base)).cache()
    for as_of in ["2026-03-05T00:00:00", "2026-03-09T12:30:00", "2026-03-12T07:15:00"]:
        refresh_at = reports.floor_hour(dt.datetime.fromisoformat(as_of))
        one = rolling.where(rolling.refresh_at == refresh_at).drop("refresh_at")
        assert _multiset(one) == _multiset(reports.hourly_domain_stats(ds, as_of))
    bots = jobs.rolling_bot_stats(spark, base)
    refresh_at = dt.datetime(2026, 3, 9, 12)
    one = bots.where(bots.refresh_at == refresh_at).drop("refresh_at")
    assert _multiset(one) == _multiset(reports.bot_pages_by_domain(ds, "2026-03-09T12:30:00"))
