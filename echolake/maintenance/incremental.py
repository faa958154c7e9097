"""Incrementally merge new bronze commits into a table, applying each commit exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echolake.functions import epoch
from echolake.layers.bronze import EVENT_HOUR_SQL
from echolake.schemas import BIGINT, STRING, TIMESTAMP, columns
from echolake.sources.warehouse import Table, TableSpec

Transform = Callable[[DataFrame], DataFrame]

_MERGE_JOB = "merge"


def date_partitioned_spec(
    name: str, schema: StructType, hour: str = EVENT_HOUR_SQL
) -> TableSpec:
    """Build a table spec with an added ``event_date`` partition column, clustered by ``hour``."""
    return TableSpec(name, columns(schema, event_date=STRING), ("event_date",), hour)


def with_event_date(results: DataFrame) -> DataFrame:
    """Add ``event_date`` to bronze rows; it is null for invalid timestamps."""
    return results.withColumn("event_date", epoch.format_date(F.col("event_timestamp")))


def collect_event_dates(df: DataFrame) -> set[str | None]:
    """Collect the distinct ``event_date`` values, including null. Date cardinality is bounded."""
    return {date for (date,) in df.select("event_date").distinct().collect()}


def read_dates(table: Table, dates: Iterable[str | None]) -> DataFrame:
    """Read the given date partitions of a table defined by :func:`date_partitioned_spec`."""
    return table.read([(date,) for date in dates])


def merge(
    table: Table,
    changes: DataFrame,
    combine: Transform,
    positions: dict[str, int] | None = None,
) -> None:
    """Overwrite affected partitions with ``combine`` applied to their rows plus ``changes``.

    Other dates are neither read nor written. An unpartitioned table is rewritten in full.
    """
    existing = (
        read_dates(table, collect_event_dates(changes))
        if table.spec.partition_by
        else table.read()
    )
    table.replace_partitions(
        combine(existing.unionByName(changes)), positions=positions
    )


def merge_once(
    table: Table, commits: DataFrame, aggregate: Transform, combine: Transform
) -> None:
    """Aggregate and merge the commits not yet applied to the table, which may arrive in any order.

    Intended for aggregate tables, where replaying a commit would double-count it. A commit is all
    rows sharing a ``committed_at``. A separate ledger table records the commits in each merge.
    Ledger entries are written first but take effect only once the target table commits that merge
    number, so a failure between the two writes leaves the commits unapplied.
    """
    ledger_schema = columns(committed_at=TIMESTAMP, merge_no=BIGINT)
    ledger = table.warehouse.table(
        TableSpec(f"{table.spec.name}_commits", ledger_schema, ("merge_no",))
    )
    merge_no = table.position(_MERGE_JOB) + 1

    applied = ledger.read().where(F.col("merge_no") < merge_no)
    pending = commits.join(applied, "committed_at", "left_anti")
    entries = (
        pending.select("committed_at")
        .distinct()
        .withColumn("merge_no", F.lit(merge_no))
    )
    ledger.replace_partitions(entries, emptied=[(merge_no,)])
    if (merge_no,) in ledger.partitions():
        merge(table, aggregate(pending), combine, {_MERGE_JOB: merge_no})
