"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from echolake.sources.warehouse import Table

COMMIT_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class RunMode:
    """Query run options. By default, a query resumes and triggers every 10 seconds until stopped."""

    interval: str = COMMIT_INTERVAL
    # Process the data available at startup, then stop (the availableNow trigger).
    drain: bool = False
    # Process a backlog in bounded batches. Best disabled for jobs that rewrite date partitions.
    paced: bool = True
    # Drop and recreate the query's tables, and read its source from the beginning.
    fresh: bool = False
    # Source identifier. A query cannot resume from a different source than it started with.
    source: str = "default"


CONTINUOUS = RunMode()
DRAIN = RunMode(drain=True)
AVAILABLE_NOW_UNTHROTTLED = RunMode(drain=True, paced=False)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, mode: RunMode
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``."""
    trigger = (
        {"availableNow": True} if mode.drain else {"processingTime": mode.interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_append_stream(
    df: DataFrame, table: Table, job_name: str, mode: RunMode
) -> StreamingQuery:
    """Append a stream to a table exactly once, using the commit log of Spark's file sink."""
    writer = table.prepare(mode.fresh).stream_writer(df)
    return start(writer, table.progress_folder(f"{job_name}-from-{mode.source}"), mode)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    job_name: str,
    mode: RunMode,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, table.progress_folder(f"{job_name}-from-{mode.source}"), mode)


def finish(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others.

    ``meanwhile`` is called every few seconds while waiting.
    """
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
            meanwhile()
    finally:
        for query in queries:
            query.stop()
