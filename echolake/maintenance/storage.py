"""Reclaim storage from replaced files, compacted commits and expired rows.

A file is unused once no table has referenced it for a grace period, which lets running queries
finish, and every stream reading bronze has advanced past it. A process deletes unused files only
in directories it created. Those from other runs are listed for storage lifecycle rules to expire.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import bronze, silver
from echolake.maintenance import compaction, retention
from echolake.maintenance.incremental import with_event_date
from echolake.sources.warehouse import Table, Warehouse

GRACE_SECONDS = epoch.SECONDS_PER_DAY


def run_maintenance(
    warehouse: Warehouse,
    cutoff: int | None = None,
    grace_seconds: float = GRACE_SECONDS,
) -> None:
    """Compact bronze, archive results older than ``cutoff`` if given, and reclaim storage."""
    compaction.compact(warehouse)
    if cutoff is not None:
        retention.expire(warehouse, cutoff)
    vacuum(warehouse, grace_seconds)


def vacuum(warehouse: Warehouse, grace_seconds: float = GRACE_SECONDS) -> None:
    """Delete this process's unused files. Safe to interrupt, since no table is modified."""
    for table in _get_table_snapshots(warehouse, grace_seconds):
        table.free_unused()


def unused_paths(
    warehouse: Warehouse, grace_seconds: float = GRACE_SECONDS
) -> list[str]:
    """List unused files and directories across all tables, whichever process wrote them."""
    tables = _get_table_snapshots(warehouse, grace_seconds)
    return [path for table in tables for path in table.unused_paths()]


def describe(warehouse: Warehouse) -> DataFrame:
    """Count rows and probes per date, plus unreferenced files, in bronze, its archive and silver."""
    locations = {
        "bronze": (bronze.TABLE, warehouse.table(bronze.TABLE).read()),
        "archive": (retention.ARCHIVE, retention.read_archive(warehouse)),
        "silver": (silver.TABLE, warehouse.table(silver.TABLE).read()),
    }
    summaries = [
        with_event_date(df)
        .groupBy(F.lit(location).alias("location"), "event_date")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("prb_id").alias("probes")
        )
        .withColumn(
            "unused_files",
            F.lit(warehouse.table(spec).count_unread_files()).cast("long"),
        )
        for location, (spec, df) in locations.items()
    ]
    return reduce(DataFrame.union, summaries)


def _get_table_snapshots(warehouse: Warehouse, seconds: float) -> list[Table]:
    as_of = time.time() - seconds
    other_tables = [
        table
        for table in warehouse.tables(as_of)
        if table.spec.name != bronze.TABLE.name
    ]
    return [warehouse.table(bronze.TABLE, as_of), *other_tables]
