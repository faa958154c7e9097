"""Keyed tables maintained by streaming upserts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.schemas import BIGINT, BOOLEAN, STRING, columns
from echolake.sources.catalog import Partition
from echolake.sources.warehouse import TableSpec, Warehouse

# Compact a period into a single set of files once this many batches have written changes to it.
COMPACT_AFTER_BATCHES = 32

# Maximum writer tasks per period in a batch, unless the data volume requires more.
_WRITERS_PER_PERIOD = 8

_LATEST_CHANGES_SQL = """
    SELECT {columns}
    FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY batch_id DESC) AS age FROM {{changes}})
    WHERE age = 1 AND NOT is_deleted
"""


class UpsertTable:
    """A merge-on-read table that stores a per-batch changelog and reads the latest change per key.

    Each batch writes only its changed rows, regardless of table size. Writes are idempotent: a
    batch replayed after a restart sees the same snapshot as its first attempt and overwrites its
    own changes, so nothing is double-counted, even in a job that writes to multiple tables.

    Current rows are exposed as a catalog view under the table's name. ``period``, such as a date
    or an hour, partitions the files so that reads and compaction touch only the relevant periods;
    it must be derived from the key alone. Readers see the rows matching the SQL predicate
    ``shown``, with the ``hidden`` columns dropped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        key: Sequence[str],
        period: Column | None = None,
        fold_after: int = COMPACT_AFTER_BATCHES,
        shown: str = "true",
        hidden: Sequence[str] = (),
    ) -> None:
        changelog_schema = columns(
            spec.schema, is_deleted=BOOLEAN, key_period=STRING, batch_id=BIGINT
        )
        bucket_expr = f"pmod(xxhash64({', '.join(key)}), {_WRITERS_PER_PERIOD})"
        self.changes = warehouse.table(
            TableSpec(
                f"{spec.name}_changes",
                changelog_schema,
                ("key_period", "batch_id"),
                bucket_expr,
            )
        )
        self._spark = warehouse.spark
        self._view = warehouse.qualified(spec.name)
        self._columns = spec.schema.names
        self._latest = _LATEST_CHANGES_SQL.format(
            columns=", ".join(self._columns), key=", ".join(key)
        )
        self._period = F.lit(None) if period is None else period
        self._fold_after = fold_after
        self._shown, self._hidden = shown, hidden

    @property
    def is_empty(self) -> bool:
        """Whether the changelog is empty."""
        return not self.changes.partitions()

    def prepare(self, fresh: bool = False) -> UpsertTable:
        """Create the table if it does not exist. If ``fresh`` is set, drop it first."""
        latest_sql = self._latest.format(changes=self.changes.prepare(fresh).name)
        visible_columns = ", ".join(
            name for name in self._columns if name not in self._hidden
        )
        query = f"SELECT {visible_columns} FROM ({latest_sql}) WHERE {self._shown}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")
        return self

    def periods(self) -> set[str | None]:
        """Return the periods that have at least one changelog partition."""
        return {period for period, _ in self.changes.partitions()}

    def periods_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct periods that the keys in ``df`` map to."""
        return {period for (period,) in df.select(self._period).distinct().collect()}

    def read(self) -> DataFrame:
        """Return the current rows as exposed by the view."""
        return self.entries().where(self._shown).drop(*self._hidden)

    def entries(
        self, before: float = math.inf, periods: Collection[str | None] | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the one preceding batch ``before``, for all or given periods."""
        partitions = [
            part
            for part in self._earlier(before)
            if periods is None or part[0] in periods
        ]
        changes_df = self.changes.read(partitions)
        if max(Counter(period for period, _ in partitions).values(), default=0) <= 1:
            return changes_df.where("NOT is_deleted").select(*self._columns)
        return self._spark.sql(self._latest, changes=changes_df)

    def write(
        self, df: DataFrame, batch_id: int, is_deleted: Column | bool = False
    ) -> None:
        """Delete the keys flagged by ``is_deleted`` and upsert the rest. Expects one row per key."""
        replayed_partitions = [
            part for part in self.changes.partitions() if part[1] == batch_id
        ]
        self._store(df, batch_id, is_deleted, replacing=replayed_partitions)

        # Earlier batches can no longer be replayed, so their changes are safe to compact.
        prior_partitions = self._earlier(batch_id)
        batch_counts = Counter(period for period, _ in prior_partitions)
        if periods_to_compact := {
            period
            for period, count in batch_counts.items()
            if count >= self._fold_after
        }:
            old_partitions = [
                (period, batch)
                for period, batch in prior_partitions
                if period in periods_to_compact
            ]
            self._store(
                self.entries(batch_id, periods_to_compact),
                batch_id - 1,
                False,
                replacing=old_partitions,
            )

    def _earlier(self, before: float) -> list[Partition]:
        return [
            (period, batch)
            for period, batch in self.changes.partitions()
            if batch < before
        ]

    def _store(
        self,
        df: DataFrame,
        batch_id: int,
        is_deleted: Column | bool,
        replacing: list[Partition],
    ) -> None:
        metadata = {
            "is_deleted": is_deleted,
            "key_period": self._period,
            "batch_id": batch_id,
        }
        changes_df = df.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        self.changes.replace_partitions(changes_df, replacing)
