"""Streaming ingestion into bronze and silver. All queries are stateless and shuffle-free."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from echolake.layers import bronze, services, silver
from echolake.sources.warehouse import Table, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_append_stream

StreamJob = Callable[[DataFrame, Warehouse, RunMode], StreamingQuery]


def start_bronze(
    messages: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Decode a stream of messages into the bronze table, skipping any that aren't JSON objects."""
    return start_append_stream(
        bronze.to_bronze(messages), warehouse.table(bronze.TABLE), "log", mode
    )


def start_silver(
    results: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Transform a stream of bronze rows and append them to the silver table."""
    return start_append_stream(
        silver.to_silver(results), warehouse.table(silver.TABLE), "pings", mode
    )


def start_services(
    messages: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> list[StreamingQuery]:
    """Start one query per silver service table. Each parses only messages of its own type."""
    queries = []
    with ExitStack() as cleanup:
        for measurement_type, spec in services.TABLES.items():
            service_df = services.to_silver(messages, measurement_type)
            queries.append(
                start_append_stream(service_df, warehouse.table(spec), "log", mode)
            )
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def follow_bronze(
    warehouse: Warehouse,
    mode: RunMode = CONTINUOUS,
    start_job: StreamJob = start_silver,
) -> StreamingQuery:
    """Stream the warehouse's bronze table into a job: existing rows first, then each new commit.

    If bronze is dropped and recreated, the job needs a fresh start too. Resuming is rejected
    because it would double-count every replayed row. A job that starts from the beginning needs
    the files of all commits, including those that have been compacted.
    """
    table = warehouse.table(bronze.TABLE)
    if not table.exists:
        raise LookupError(f"There is no table {table.name} to follow.")
    if mode.fresh and not table.has_all_commits():
        raise RuntimeError(
            f"Early commits of {table.name} were freed; replay the log instead."
        )
    mode = replace(mode, source=source_name(table))
    return start_job(table.stream(mode.paced), warehouse, mode)


def source_name(bronze_table: Table) -> str:
    """Return the source identifier for bronze consumers. It changes when bronze is dropped."""
    return f"bronze-{bronze_table.generation}"
