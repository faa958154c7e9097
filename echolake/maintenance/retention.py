"""Limit the size of the bronze table by archiving expired results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import bronze
from echolake.layers.bronze import HISTORY
from echolake.maintenance.incremental import with_event_date
from echolake.schemas import BIGINT, columns
from echolake.sources.tiered import FileWatermark
from echolake.sources.warehouse import TableSpec, Warehouse

ARCHIVE = TableSpec(
    "bronze_archive",
    columns(HISTORY.schema, move_no=BIGINT),
    partition_by=("event_date", "move_no"),
)

_JOB = "retention"


def build_history(warehouse: Warehouse, results: DataFrame) -> None:
    """Overwrite bronze with the given rows, partitioned by date as if already compacted."""
    table = warehouse.table(bronze.TABLE).prepare(fresh=True)
    table.absorb(HISTORY.arrange(with_event_date(results)), FileWatermark())


def expire(warehouse: Warehouse, cutoff: int) -> None:
    """Move results with an event time before ``cutoff`` (epoch seconds) to the archive.

    Rows with a null timestamp and uncompacted commits are retained. Later partitions are pruned,
    and only partially expired ones are rewritten. The history table is already partitioned by
    date into large files, so rows are copied without a shuffle.

    Each run archives under its own ``move_no``, which the history table then commits atomically
    with the deletion. If it fails in between, the next run overwrites those archive partitions.
    """
    table = warehouse.table(bronze.TABLE)
    if not table.is_compacted:
        return
    history = table.history
    archive = warehouse.table(ARCHIVE)
    move_no = history.position(_JOB) + 1
    date = F.col("event_date")
    timestamp = F.col("event_timestamp")

    cutoff_date = epoch.format_date(F.lit(min(cutoff, epoch.MAX_EPOCH_SECONDS)))
    expired = (
        history.read()
        .where(date.isNull() | (date <= cutoff_date))
        .where(timestamp < cutoff)
    )
    uncommitted_partitions = [
        (day, number) for day, number in archive.partitions() if number == move_no
    ]
    archive_batch = expired.withColumn("move_no", F.lit(move_no))
    archive.replace_partitions(archive_batch, uncommitted_partitions, arranged=True)

    if affected_partitions := [
        (day,) for day, number in archive.partitions() if number == move_no
    ]:
        retained = history.read(affected_partitions).where(
            timestamp.isNull() | (timestamp >= cutoff)
        )
        history.replace_partitions(
            retained, affected_partitions, {_JOB: move_no}, arranged=True
        )


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archive, excluding rows whose deletion from the history table is uncommitted."""
    is_committed = F.col("move_no") <= warehouse.table(HISTORY).position(_JOB)
    return warehouse.table(ARCHIVE).read().where(is_committed).drop("move_no")
