"""Merges of new bronze rows into all incrementally maintained tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import gold
from echolake.maintenance import dedup, probes, star
from echolake.operators.lineage import cached
from echolake.session import run_concurrently
from echolake.sources.warehouse import Warehouse
from echolake.streaming.ingest import follow_bronze
from echolake.streaming.runtime import (
    AVAILABLE_NOW_UNTHROTTLED,
    RunMode,
    finish,
    start_foreach_batch,
)

_MERGES = (
    star.merge_fact,
    star.merge_dimensions,
    dedup.merge_commits,
    probes.merge_commits,
)


def merge_new_rows(warehouse: Warehouse, fresh: bool = False) -> None:
    """Merge new bronze rows, as one commit, into the star schema, deduplicated results and probes.

    A commit replayed after a restart keeps its original timestamp, so each table can detect
    whether it was already applied. ``fresh`` drops the tables and merges all of bronze.
    """
    finish(
        follow_bronze(
            warehouse,
            replace(AVAILABLE_NOW_UNTHROTTLED, fresh=fresh),
            _start_merge_stream,
        )
    )


def _start_merge_stream(
    results: DataFrame, warehouse: Warehouse, mode: RunMode
) -> StreamingQuery:
    fact_table = warehouse.table(star.MERGED_FACT).prepare(mode.fresh)
    for spec in (*gold.DIMENSION_BUILDERS, dedup.TABLE, probes.TABLE):
        warehouse.table(spec).prepare(mode.fresh)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                warehouse.spark,
                [partial(merge, warehouse, batch_df) for merge in _MERGES],
            )

    commits = results.withColumn("committed_at", epoch.as_utc(F.current_timestamp()))
    return start_foreach_batch(commits, merge_batch, fact_table, "merges", mode)
