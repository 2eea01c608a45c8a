"""How replayed tables are cut into files, and how two tables are compared."""

from __future__ import annotations

from pagestream.plans.ingest import differing_rows


def test_differing_rows_count_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    assert {tuple(r) for r in differing_rows(left, right).collect()} == {(1, "a", 1), (3, "c", 1), (4, "d", -1)}
    assert differing_rows(left, left).isEmpty()
