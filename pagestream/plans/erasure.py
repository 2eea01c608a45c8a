"""Stored clean events and keyed tables from which users can be erased for good.

Deleting a user's rows from the keyed tables would not be enough. A page that others
created too must get back the latest of their titles, and a replay of the feed must not
bring the user back. So the clean events are kept beside the tables, erased ids are
kept as well, and every batch is cleared of them before it is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestream.functions.columns import as_int32
from pagestream.operators import tables
from pagestream.plans.merged import PARTITION_COLUMN, MergedTable
from pagestream.plans.store import BUCKETS, KeyedTableStore, partition_of, project
from pagestream.schemas import PAGE_EVENT

#: Tables laid out by the date of the event, as the clean events are.
BY_DATE = ("pages_by_date", "domain_stats")


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the rows of a keyed table in two states, and the keys of both whose titles differ."""
    key, titled = tables.TABLE_KEYS[name], "page_title" in before.columns
    title = lambda rows, side: rows.select(*key, F.struct(F.col("page_title") if titled else F.lit("").alias("page_title")).alias(side))
    both = title(before, "old").join(title(after, "new"), key, "full")
    return both.agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
                    F.count_if(F.col("old.page_title") != F.col("new.page_title")).alias("titles_changed")).select(F.lit(name).alias("table_name"), "*")


class ErasableStore:
    """Clean events, the five keyed tables and the ids of erased users under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.tables = KeyedTableStore(spark, f"{root}/tables", buckets)
        # Sorted by user within a day, so a search for a user skips most row groups.
        self.events = MergedTable(spark, f"{root}/clean_events", PAGE_EVENT, partition_of("domain_stats"), DataFrame.distinct, ["user_id"])
        self.erased = MergedTable(spark, f"{root}/erased", T.StructType([PAGE_EVENT["user_id"]]), F.lit("all"), DataFrame.distinct, ["user_id"])

    def without_erased(self, events: DataFrame) -> DataFrame:
        return events.join(self.erased.read(), "user_id", "left_anti").select(events.columns) if self.erased.exists() else events

    def merge(self, events: DataFrame, writer: str, number: int) -> None:
        """Store a batch of clean events and merge it into the tables, without the events of erased users."""
        batch = self.without_erased(events).persist()
        self.events.add(batch, writer, number)
        self.tables.merge(batch, seq=f"{writer}-{number}")

    def _rebuild(self, target: MergedTable, name: str | None, parts: list[str]) -> None:
        """Write storage partitions again from the events of all users who are not erased."""
        by_date = name is None or name in BY_DATE
        rest = self.without_erased(self.events.rows_where((F.col(PARTITION_COLUMN) if by_date else target.partition).isin(parts)))
        target.replace_partitions(project(name, rest) if name else rest, parts)

    def erase(self, users: DataFrame) -> DataFrame:
        """Erase every user in ``users`` (user_id); returns ``table_name, rows_before, rows_after, titles_changed``.

        Afterwards the tables equal those built from the events of all other users, and
        only storage partitions that held an event of the users have been written. The
        clean events are cleared last, so an interrupted erasure is completed by running
        it again. Replaced files are deleted if this object wrote them;
        ``left_to_delete`` names those of earlier runs. Pause ingestion meanwhile. Unknown
        ids change nothing, but are kept too.
        """
        self.erased.add(users.select(as_int32("user_id").alias("user_id")).dropna().distinct(), uuid.uuid4().hex, 0)
        self.events.compact()
        self.tables.compact_all()
        names = tables.TABLE_NAMES
        before = {name: self.tables.read(name) for name in names}
        gone = self.events.read().join(self.erased.read(), "user_id", "left_semi")
        targets = {**self.tables.tables, "events": self.events}
        touched = gone.agg(*[F.collect_set(t.partition).alias(name) for name, t in targets.items()]).first()
        if touched["events"]:
            self.tables.each_table(lambda name: self._rebuild(self.tables.tables[name], name, touched[name]))
        changes = table_changes(names[0], before[names[0]], self.tables.read(names[0]))
        for name in names[1:]:
            changes = changes.union(table_changes(name, before[name], self.tables.read(name)))
        # Counted now, as the files of the former state go.
        changes = changes.checkpoint()
        if touched["events"]:
            self._rebuild(self.events, None, touched["events"])
        self.left_to_delete = [folder for t in targets.values() for folder in t.remove_replaced()]
        return changes
