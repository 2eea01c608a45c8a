"""Connected components of a large graph, as a sequence of joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestream.llm.stored import stored

#: Members of a bucket that all others are compared with in the second pass.
CENTRES = 4
#: A sketch has a byte for each of 32 least hashes, as four longs. Of two sets whose similarity is 0.75, 24 agree on average, and practically never fewer than so many.
AGREEING = 8
#: Sets with fewer items share the same hash in many places of a sketch, which then says too little.
SKETCHED = 16
#: Members of a bucket that one task compares with all others.
TILE = 1000


def _outward(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _inward(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges point from a to a smaller b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.toDF("a", "b").union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (columns a, b): component is the smallest id reachable.

    Distributed union-find by alternating star contractions: neighbours are
    re-linked to ever smaller ones until each component is a star around its
    smallest node, after about log(n) steps. Minima are pre-aggregated and
    joined back, so a node with very many links is never gathered in one task.
    Self-links and repeated links are ignored; no edges give no rows.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = stored(_inward(_outward(links)), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def crowded(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (distinct pairs of id and bucket) whose bucket holds more than one."""
    shared = members.groupBy("bucket").count().where("count > 1")
    return members.join(shared.select("bucket"), "bucket")


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (id and an array of distinct items) have a Jaccard similarity of ``percent`` or more."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return both.where((100 + percent) * shared >= percent * total).select("a", "b")


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links with each end replaced by its component so far."""
    for end in ("a", "b"):
        links = links.join(groups.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.select("a", "b")


def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are in different components."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.toDF(end, f"group_{end}"), end, "left")
    return pairs.where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")


def _relabelled(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` after some of their components were joined to others, and single ids to them."""
    moved = groups.join(joined.toDF("component", "root"), "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    return moved.union(joined.join(groups, "id", "left_anti"))


def _alike(a: Column, b: Column) -> Column:
    """Whether enough bytes of two sketches agree for their sets to be compared in full.

    Each XOR is written twice only: the JVM never compiles very long generated methods, which makes every pair many times slower.
    """
    differing = []
    for k in range(4):
        bits = a[k].bitwiseXOR(b[k])
        for half in (bits, F.shiftrightunsigned(bits, 8)):  # every other byte, with room for a carry that marks those above zero
            marked = half.bitwiseAND(F.lit(0x00FF00FF00FF00FF)) + F.lit(0x00FF00FF00FF00FF)
            differing.append(F.bit_count(marked.bitwiseAND(F.lit(0x0100010001000100))))
    return sum(differing) <= 32 - AGREEING


def _possible(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """Whether two members can be similar, by the sizes of their sets and by their sketches.

    The smaller of two similar sets has at least ``percent`` of the larger one's items.
    """
    sizes = 100 * F.least(a("most"), b("most")) >= percent * F.greatest(a("fewest"), b("fewest"))
    return sizes & ((F.least(a("most"), b("most")) < SKETCHED) | _alike(a("sketch"), b("sketch")))


SKETCH = ("id", "sketch", "fewest", "most")
MEMBER = (*SKETCH, "component")


def _around_centres(labelled: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's centres with its members of other components."""
    orders = [F.xxhash64("id", "bucket", F.lit(k)) for k in range(CENTRES)] if turn else [F.col("id")]
    centres = labelled.groupBy("bucket").agg(F.array(*[F.min(F.struct(order.alias("order"), *MEMBER)) for order in orders]).alias("centres"), F.min("component").alias("low"), F.max("component").alias("high"))
    centres = centres.where("low < high").select("bucket", F.explode("centres").alias("centre"))
    apart = labelled.join(centres, "bucket").where((F.col("component") != F.col("centre.component")) & _possible(F.col, F.col("centre").getField, percent))
    return apart.select(F.least("centre.id", "id").alias("a"), F.greatest("centre.id", "id").alias("b")).distinct()


def unresolved(labelled: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components, with the bucket's main one and its size.

    The main component is that of the smallest member, mostly the largest one.
    """
    mixed = labelled.groupBy("bucket").agg(F.min_by("component", "id").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    return labelled.join(mixed.where("low < high").select("bucket", "main", "n"), "bucket")


def all_apart(members: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of ``unresolved`` members of a bucket that are in different components and can be similar.

    The main component is only compared with the rest. Large buckets are dealt over several tasks.
    """
    rest = members.where("component <> main")
    tiles = rest.groupBy("bucket").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    left = rest.join(tiles, "bucket").select("bucket", F.expr("pmod(xxhash64(id), tiles)").alias("tile"), *[F.col(c).alias(f"{c}_a") for c in MEMBER])
    right = members.join(tiles, "bucket").select("bucket", F.explode(F.expr("sequence(0L, tiles - 1)")).alias("tile"), "main", *MEMBER)
    once = F.expr("component_a <> component and (component = main or id_a < id)")
    pairs = left.join(right, ["bucket", "tile"]).where(once & _possible(lambda c: F.col(f"{c}_a"), F.col, percent))
    return pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def _compared(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """All pairs (a, b) that can be similar in buckets of up to ``TILE`` members, and the members of larger buckets.

    One shuffle serves both, so members travel once and those alone in their bucket go no further.
    """
    counted = members.withColumn("n", F.count("*").over(Window.partitionBy("bucket")))
    small = counted.where(F.col("n").between(2, TILE))
    left = small.select("bucket", *[F.col(c).alias(f"{c}_a") for c in SKETCH])
    pairs = left.join(small.select("bucket", *SKETCH), "bucket").where(F.expr("id_a < id") & _possible(lambda c: F.col(f"{c}_a"), F.col, percent))
    large = counted.where(F.col("n") > TILE).select("bucket", *SKETCH)
    rows = stored(pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b")).unionByName(large, allowMissingColumns=True), "compared")
    return rows.where("a is not null").select("a", "b").distinct(), rows.where("a is null").select("bucket", *SKETCH)


def _merged(groups: DataFrame | None, found: DataFrame) -> DataFrame | None:
    """``groups`` after the links ``found`` joined some of them."""
    if found.isEmpty():
        return groups
    joined = stored(connected_components(found if groups is None else _between(found, groups)), "groups")
    return joined if groups is None else stored(_relabelled(groups, joined), "groups")


def _grouped_around_centres(members: DataFrame, groups: DataFrame | None, linked: Callable[[DataFrame], DataFrame], percent: int,
                            remaining: Callable[[DataFrame, int], DataFrame]) -> DataFrame | None:
    """``groups`` after all links between ``members`` of a bucket: first those with a few centres, then whatever is still apart."""
    passes = (lambda rows: _around_centres(rows, 0, percent), lambda rows: _around_centres(rows, 1, percent), lambda rows: remaining(stored(unresolved(rows), "unresolved"), percent))
    for candidates in passes:
        labelled = members.withColumn("component", F.col("id"))
        if groups is not None:
            labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        groups = _merged(groups, stored(linked(candidates(labelled)), "similar"))
    return groups


def grouped_in_buckets(members: DataFrame, sketches: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int,
                       remaining: Callable[[DataFrame, int], DataFrame] = all_apart) -> DataFrame | None:
    """Components (id, component) of all links between ids that share a bucket, or None without a link.

    ``linked`` returns those of the candidate pairs (a, b) that hold. Two passes
    compare each bucket's members with a few centres only, first the smallest member,
    then others picked by hashes; this joins large groups by few pairs. ``remaining``
    then gives all pairs of members that are still in different components, so no link
    is left. ``sketches`` (id, sketch, fewest, most: bounds of the set's size) spare
    pairs that are far from similar the full comparison.
    """
    return _grouped_around_centres(stored(members.join(sketches, "id"), "members"), None, linked, percent, remaining)


def grouped_by_pairs(members: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """As ``grouped_in_buckets``, for buckets that are mostly small: these are compared in full at once.

    ``members`` carry their sketches. Only buckets of more than ``TILE`` members are compared around centres.
    """
    pairs, large = _compared(members, percent)
    groups = _merged(None, stored(linked(pairs), "similar"))
    return groups if large.isEmpty() else _grouped_around_centres(large, groups, linked, percent, all_apart)
