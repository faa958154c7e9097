"""Compact the small files from streaming commits into large, date-partitioned files."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echolake.layers import bronze, silver
from echolake.layers.bronze import HISTORY
from echolake.maintenance.incremental import read_dates, with_event_date
from echolake.operators import screening
from echolake.operators.joins import lookup_join
from echolake.sources.warehouse import Table, Warehouse

TARGET_FILE_BYTES = 128 * 2**20


class _DateSizeStats(NamedTuple):
    rows: int
    bytes: int
    # The date's latest file modification time (epoch milliseconds) and the files with that time.
    modified_at: int
    newest_files: list[str]


def compact(warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the bronze files added since the last run into date partitions.

    Each partition with new rows is fully rewritten, with a file count based on its size. Other
    partitions are untouched, and all streams can keep running. The small files are replaced in
    one atomic commit, so an interruption can't lose or duplicate rows.
    """
    table = warehouse.table(bronze.TABLE).prepare()
    history, pending = table.history, table.pending()

    incoming = with_event_date(_with_file_metadata(pending)).drop("_metadata")
    incoming_stats = _estimate_sizes_per_date(incoming, named=True)
    watermark = table.mark.past(
        _get_latest_files(warehouse.spark, incoming_stats), "name", "modified_at"
    )
    existing = _with_file_metadata(
        read_dates(history, incoming_stats if table.is_compacted else [])
    )
    existing_stats = _estimate_sizes_per_date(existing)
    file_counts = {
        date: math.ceil(
            _estimate_compacted_bytes(stats, existing_stats.get(date))
            / target_file_bytes
        )
        for date, stats in incoming_stats.items()
    }
    df = incoming.unionByName(existing)
    while file_counts:
        table.absorb(_repartition_by_file_count(df, file_counts), watermark)
        file_counts = _plan_file_counts(history, file_counts, target_file_bytes)
        df = read_dates(history, file_counts)


def describe(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct rows, pings and data files per date in the history table.

    A row with a unique hash has no duplicates, so only the rest are shuffled and compared in full.
    """
    history = warehouse.table(HISTORY)
    history_df = history.read()
    row_hash = F.xxhash64(*bronze.COLUMNS)
    bloom_filter = screening.build_duplicate_bloom_filter(history_df, row_hash)
    flagged = screening.split(history_df, row_hash, bloom_filter).marked

    # Null out the values of known-unique rows so they collapse into one group per date and type.
    is_candidate = F.col(screening.MATCH_COLUMN)
    count = F.col("count")
    dedup_keys = [
        F.when(is_candidate, flagged[name])
        for name in bronze.COLUMNS
        if name != "measurement_type"
    ]
    totals = (
        flagged.groupBy("event_date", "measurement_type", is_candidate, *dedup_keys)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_candidate, 1).otherwise(count)).alias("distinct_rows"),
            F.sum(F.when(silver.is_ping(), count).otherwise(0)).alias("ping_rows"),
        )
    )
    summary = lookup_join(
        _count_files_per_date(history), F.broadcast(totals), ["event_date"]
    )
    return summary.select(*totals.columns, "file_count")


def _count_files_per_date(history: Table) -> DataFrame:
    file_counts = {date: count for (date,), count in history.file_counts().items()}
    return history.warehouse.spark.createDataFrame(
        pa.table(
            {"event_date": list(file_counts), "file_count": list(file_counts.values())}
        ),
        "event_date string, file_count bigint",
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "file_id": F.xxhash64("_metadata.file_path"),
            "file_name": F.col("_metadata.file_name"),
            "file_bytes": F.col("_metadata.file_size"),
            "modified_at": F.unix_millis("_metadata.file_modification_time"),
        }
    )


def _estimate_sizes_per_date(
    df: DataFrame, named: bool = False
) -> dict[str | None, _DateSizeStats]:
    """Estimate each date's size by allocating every file's bytes in proportion to row counts.

    Grouping by file name is slower, so the newest files are listed only if ``named`` is set.
    """
    if not named:
        df = df.withColumn("file_name", F.lit(None).cast("string"))
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file_id"))
    is_newest = F.col("modified_at") == F.max("modified_at").over(
        Window.partitionBy("event_date")
    )
    stats_df = (
        df.groupBy("file_id", "file_name", "file_bytes", "modified_at", "event_date")
        .count()
        .withColumn("bytes", F.col("file_bytes") * row_fraction)
        .withColumn("newest", F.when(is_newest, F.col("file_name")))
        .groupBy("event_date")
        .agg(
            F.sum("count"),
            F.ceil(F.sum("bytes")),
            F.max("modified_at"),
            F.collect_set("newest"),
        )
    )
    return {date: _DateSizeStats(*stats) for date, *stats in stats_df.collect()}


def _get_latest_files(
    spark: SparkSession, stats_by_date: dict[str | None, _DateSizeStats]
) -> DataFrame:
    """Return the latest files for each date, which include the table's latest files overall."""
    mtimes = {
        name: stats.modified_at
        for stats in stats_by_date.values()
        for name in stats.newest_files
    }
    return spark.createDataFrame(
        pa.table({"name": list(mtimes), "modified_at": list(mtimes.values())}),
        "name string, modified_at bigint",
    )


def _estimate_compacted_bytes(
    incoming: _DateSizeStats, existing: _DateSizeStats | None
) -> float:
    """Estimate output bytes, preferring the compacted row size since small files overstate it."""
    if existing is None:
        return incoming.bytes
    return existing.bytes + min(
        incoming.bytes, incoming.rows * existing.bytes / existing.rows
    )


def _plan_file_counts(
    history: Table, file_counts: dict[str | None, int], target_file_bytes: int
) -> dict[str | None, int]:
    """Return new file counts for the just-written dates that would fit in half as many files.

    This covers every multi-file date that fits in one file. Smaller gains don't justify a rewrite.
    """
    multi_file_dates = [date for date, count in file_counts.items() if count > 1]
    stats_by_date = _estimate_sizes_per_date(
        _with_file_metadata(read_dates(history, multi_file_dates))
    )
    target_counts = {
        date: math.ceil(stats.bytes / target_file_bytes)
        for date, stats in stats_by_date.items()
    }
    return {
        date: count
        for date, count in target_counts.items()
        if 2 * count <= file_counts[date]
    }


def _repartition_by_file_count(
    df: DataFrame, file_counts: dict[str | None, int]
) -> DataFrame:
    """Repartition to one task per output file, distributing each date's rows evenly.

    Rows are assigned by their position in the scan, which is stable across task retries and
    differs between duplicate rows.
    """
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    layout = df.sparkSession.createDataFrame(
        pa.table(
            {
                "event_date": list(file_counts),
                "files": list(file_counts.values()),
                "first": task_offsets,
            }
        ),
        "event_date string, files bigint, first bigint",
    )
    task_id = F.col("first") + F.pmod(F.xxhash64("place"), "files")
    df = df.withColumn("place", F.monotonically_increasing_id())
    assigned = lookup_join(df, layout, ["event_date"]).withColumn(
        "task", task_id.cast("int")
    )
    return assigned.select(*HISTORY.schema.names, "task").repartitionById(
        max(num_tasks, 1), "task"
    )
