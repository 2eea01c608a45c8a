"""A table kept current by merging batches, on plain Parquet and without overwriting a file.

Every batch becomes a delta folder of its own, named by its writer and number. It is
written aside and renamed when complete, so readers see all of a batch or nothing.
Readers resolve the base plus the deltas that it doesn't hold yet. Compaction writes
the storage partitions that deltas touch into a new version folder. A small marker
file then names the version of each partition and the last batch folded in per
writer; replacing the marker is the only switch. A crash at any point leaves the
former state whole, and what was half written is never read.

Any number of writers may add deltas at the same time, each in the order of its
numbers. Compaction is for one job at a time. Adding a batch again changes nothing.
Folders that the marker no longer names stay until an operator of the cluster deletes
them; readers that still use them are not disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestream.session import list_names, path_exists, publish_folder, read_text_file, remove_own_folder, write_text_file

PARTITION_COLUMN = "part"
VERSION_COLUMN = "version"


class MergedTable:
    """A table under ``root`` with one row per key.

    ``resolve`` reduces a union of rows to one per key, whatever their order; it may add
    values up, as it gets each batch once. ``partition`` gives a row's storage partition from its key columns;
    ``sort`` orders rows within files, and its first column gets a Bloom filter.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition: Column,
                 resolve: Callable[[DataFrame], DataFrame], sort: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.StringType())])
        self.partition = partition
        self.resolve = resolve
        self.sort = sort
        self._written: set[str] = set()  # folders that this object has written

    # -- state -------------------------------------------------------------

    def _state(self) -> dict | None:
        """``parts``: the version folder of each storage partition; ``folded``: the last batch in the base, by writer."""
        text = read_text_file(self.spark, f"{self.root}/CURRENT")
        return None if text is None else json.loads(text)

    def _publish(self, parts: dict[str, str], folded: dict[str, int]) -> None:
        write_text_file(self.spark, f"{self.root}/CURRENT", json.dumps({"parts": parts, "folded": folded}))

    def _batches(self) -> list[tuple[str, int]]:
        names = (n.rpartition("-") for n in list_names(self.spark, f"{self.root}/deltas"))
        return sorted((writer, int(number)) for writer, _, number in names)

    def _folded(self) -> dict[str, int]:
        return (self._state() or {"folded": {}})["folded"]

    def pending(self) -> list[tuple[str, int]]:
        """Batches that the base doesn't hold yet, as (writer, number)."""
        folded = self._folded()
        return [(w, n) for w, n in self._batches() if n > folded.get(w, -1)]

    def exists(self) -> bool:
        return self._state() is not None or bool(self._batches())

    # -- reading -----------------------------------------------------------

    def _stored(self, parts: dict[str, str]) -> DataFrame:
        """The given storage partitions of the base."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION_COLUMN, T.StringType())])
        folders = [f"{self.root}/base/{VERSION_COLUMN}={version}/{PARTITION_COLUMN}={part}" for part, version in sorted(parts.items())]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/base").parquet(*folders).drop(VERSION_COLUMN)

    def _deltas(self, batches: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/deltas/{w}-{n}" for w, n in batches])

    def read_with_partition(self) -> DataFrame:
        """The current table with its storage partition; only partitions that deltas touch are resolved again."""
        state, pending = self._state(), self.pending()
        if state is None and not pending:
            raise FileNotFoundError(f"no table under {self.root}")
        base = self._stored(state["parts"]) if state else None
        if not pending:
            return base
        deltas = self._deltas(pending)
        if not state or not state["parts"]:
            return self.resolve(deltas.select(self.columns)).withColumn(PARTITION_COLUMN, self.partition)
        touched = deltas.select(PARTITION_COLUMN).distinct()
        names = [*self.columns, PARTITION_COLUMN]
        untouched = base.join(touched, PARTITION_COLUMN, "left_anti").select(names)
        changed = base.join(touched, PARTITION_COLUMN, "left_semi").select(self.columns).union(deltas.select(self.columns))
        return untouched.union(self.resolve(changed).withColumn(PARTITION_COLUMN, self.partition).select(names))

    def read(self) -> DataFrame:
        return self.read_with_partition().select(self.columns)

    def batch(self, writer: str, number: int) -> DataFrame:
        """The rows that one batch added, as long as it isn't folded in."""
        return self._deltas([(writer, number)]).select(self.columns)

    def rows_where(self, condition: Column) -> DataFrame:
        """The current rows that fulfil a condition on key columns, which prunes both the base and the deltas."""
        state, pending = self._state(), self.pending()
        rows = self._stored(state["parts"] if state else {}).where(condition).select(self.columns)
        return self.resolve(rows.union(self._deltas(pending).where(condition).select(self.columns))) if pending else rows

    # -- writing -----------------------------------------------------------

    def add(self, rows: DataFrame, writer: str, number: int) -> None:
        """Add batch ``number`` of ``writer``; a batch that was added before is left as it is."""
        target = f"{self.root}/deltas/{writer}-{number}"
        if path_exists(self.spark, target) or number <= self._folded().get(writer, -1):
            return
        aside = f"{self.root}/aside/{uuid.uuid4().hex}"
        rows.select(self.columns).withColumn(PARTITION_COLUMN, self.partition).write.parquet(aside)
        publish_folder(self.spark, aside, target)
        self._written.add(target)

    def _write_version(self, rows: DataFrame) -> dict[str, str]:
        """Write resolved rows as a new version; returns it for each storage partition that has rows."""
        version = uuid.uuid4().hex[:12]
        self._written.add(f"{self.root}/base/{VERSION_COLUMN}={version}")
        # Rebalancing gives each storage partition as many tasks as its size needs, so a
        # busy day or key is written in parallel, and small ones share a task.
        laid_out = rows.select(self.columns).withColumn(PARTITION_COLUMN, self.partition).hint("rebalance", F.col(PARTITION_COLUMN))
        (laid_out.sortWithinPartitions(PARTITION_COLUMN, *self.sort).write.partitionBy(PARTITION_COLUMN)
         .option(f"parquet.bloom.filter.enabled#{self.sort[0]}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
         .parquet(f"{self.root}/base/{VERSION_COLUMN}={version}"))
        written = list_names(self.spark, f"{self.root}/base/{VERSION_COLUMN}={version}")
        prefix = f"{PARTITION_COLUMN}="
        return {n.removeprefix(prefix): version for n in written if n.startswith(prefix)}

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, one per key, the whole table; batches added so far count as folded in."""
        folded = self._folded() | dict(self._batches())
        self._publish(self._write_version(rows), folded)

    def replace_partitions(self, rows: DataFrame, emptied: Collection[str] = ()) -> None:
        """Put ``rows``, one per key, in place of the storage partitions that they fall in; all others stay.

        Partitions named in ``emptied`` lose their former rows even if no new row falls in them.
        """
        state = self._state() or {"parts": {}, "folded": {}}
        kept = {part: version for part, version in state["parts"].items() if part not in emptied}
        self._publish(kept | self._write_version(rows), state["folded"])

    def compact(self) -> None:
        """Fold the pending deltas into the base, writing only the storage partitions that they touch."""
        pending = self.pending()
        if not pending:
            return
        state = self._state() or {"parts": {}, "folded": {}}
        deltas = self._deltas(pending)
        touched = {r[0] for r in deltas.select(PARTITION_COLUMN).distinct().collect()}
        current = self._stored({p: v for p, v in state["parts"].items() if p in touched})
        merged = self.resolve(current.select(self.columns).union(deltas.select(self.columns)))
        self._publish(state["parts"] | self._write_version(merged), state["folded"] | dict(pending))

    def remove_replaced(self) -> list[str]:
        """Delete the folders that the marker no longer names, where this object wrote them.

        Returns the others, written by earlier runs, for an operator of the cluster to
        delete. No reader may still be using an older state of the table.
        """
        state = self._state() or {"parts": {}, "folded": {}}
        unused = [(f, f) for f in (f"{self.root}/deltas/{w}-{n}" for w, n in self._batches() if n <= state["folded"].get(w, -1))]
        for name in list_names(self.spark, f"{self.root}/base"):
            version = f"{self.root}/base/{name}"
            parts = [n for n in list_names(self.spark, version) if n.startswith(f"{PARTITION_COLUMN}=")]
            unused += [(f"{version}/{part}", version) for part in parts
                       if f"{VERSION_COLUMN}={state['parts'].get(part.partition('=')[2])}" != name]
        for folder, written in unused:
            if written in self._written:
                remove_own_folder(self.spark, folder)
        return [folder for folder, written in unused if written not in self._written]
