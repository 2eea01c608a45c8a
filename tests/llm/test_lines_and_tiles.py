"""Line dedup on odd tables, and the tile comparison of near-duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pagestream.llm import components, near_duplicates

RANDOM = random.Random(8)


def test_common_items_are_counted_in_stripes(monkeypatch):
    monkeypatch.setattr(near_duplicates, "STRIPE", 7)
    sets = [[sorted(RANDOM.sample(range(60), RANDOM.randint(0, 40))) for _ in range(n)] for n in (9, 13)]
    got = near_duplicates.shared_counts(*(pa.array(side, pa.list_(pa.int32())) for side in sets))
    assert np.array_equal(got, [[len(set(a) & set(b)) for b in sets[1]] for a in sets[0]])
    empty = pa.array([[]], pa.list_(pa.int32()))
    assert near_duplicates.shared_counts(empty, empty).tolist() == [[0]]


def test_large_buckets_give_the_groups_of_small_ones(spark, monkeypatch):
    words = [f"w{k}" for k in range(500)]
    passage = RANDOM.choices(words, k=90)
    texts = [" ".join(passage + RANDOM.choices(words, k=35)) for _ in range(90)]
    texts += [t.rsplit(" ", 3)[0] for t in texts[::2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_duplicates, "TILE", 20)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == whole
    component = {doc: root for doc, _, root in whole}
    assert all(component[90 + k] == component[2 * k] for k in range(45))


def test_sketches_are_compared_by_code_that_the_jvm_compiles(spark, capsys):
    sketches = [[RANDOM.getrandbits(256).to_bytes(32, "little") for _ in range(2)] for _ in range(60)]
    sketches = [(a, bytes(x if RANDOM.random() < k / 60 else y for x, y in zip(a, b))) for k, (a, b) in enumerate(sketches)]
    rows = [(k, np.frombuffer(a, np.int64).tolist(), np.frombuffer(b, np.int64).tolist()) for k, (a, b) in enumerate(sketches)]
    pairs = spark.createDataFrame(rows, "k int, a array<long>, b array<long>").where(components._alike(F.col("a"), F.col("b")))
    assert {r.k for r in pairs.collect()} == {k for k, (a, b) in enumerate(sketches) if sum(x == y for x, y in zip(a, b)) >= components.AGREEING}
    capsys.readouterr()
    pairs.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods are interpreted
