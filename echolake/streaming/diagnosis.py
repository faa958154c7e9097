"""Join failed pings to traceroutes that ran on the same path within a time window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators.lineage import cached
from echolake.schemas import BIGINT, BOOLEAN, PATH_KEY, STRING, columns
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_foreach_batch
from echolake.streaming.upserts import UpsertTable

MAX_OFFSET_SECONDS = 900

_BUCKET_JOIN_KEY = [*PATH_KEY, "slot"]

PAIRS = TableSpec(
    "failed_ping_traceroutes",
    columns(
        prb_id=BIGINT,
        dst_addr=STRING,
        failed_at=BIGINT,
        traced_at=BIGINT,
        offset_s=BIGINT,
    ),
)
_EVENTS = TableSpec(
    "path_failures_and_traces",
    columns(prb_id=BIGINT, dst_addr=STRING, event_timestamp=BIGINT, is_failure=BOOLEAN),
)


def failure_traces(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by :func:`start_failure_traces`."""
    key_columns = (*PATH_KEY, "failed_at", "traced_at")
    return UpsertTable(
        warehouse, PAIRS, key_columns, epoch.format_hour(F.col("failed_at"))
    )


def start_failure_traces(
    results: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Upsert one row per failed ping and traceroute on the same path within 15 minutes of it.

    An unmatched failure gets one row with null traceroute columns, which is deleted when a match
    arrives. Either side may arrive arbitrarily late, which a stream-stream outer join doesn't
    support. Both sides are therefore stored in hourly partitions, and each micro-batch reprocesses
    only the stored events close in time to its own.
    """
    pairs_table = failure_traces(warehouse).prepare(mode.fresh)
    event_time = F.col("event_timestamp")
    events_table = UpsertTable(
        warehouse, _EVENTS, _EVENTS.schema.names, epoch.format_hour(event_time)
    )
    events_table.prepare(mode.fresh)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_events:
            hours = (
                set() if events_table.is_empty else _collect_candidate_hours(new_events)
            )
            stored_events = _find_candidate_events(
                new_events, events_table.entries(batch_id, hours)
            )
            changes = _changes(stored_events, new_events)
            writes = [
                partial(events_table.write, new_events, batch_id),
                partial(
                    pairs_table.write,
                    changes,
                    batch_id,
                    is_deleted=F.col("is_withdrawn"),
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    is_failure = silver.is_ping() & (F.col("rcvd") == 0)
    events = (
        silver.with_valid_event_time(silver.filter_complete_paths(results))
        .where(is_failure | (F.col("measurement_type") == "traceroute"))
        .select(*PATH_KEY, event_time, is_failure.alias("is_failure"))
    )
    return start_foreach_batch(
        events, process_batch, pairs_table.changes, "failure-traces", mode
    )


def _collect_candidate_hours(events: DataFrame) -> set[str | None]:
    event_time = F.col("event_timestamp")
    bounds = [
        epoch.format_hour(event_time + sign * MAX_OFFSET_SECONDS) for sign in (-1, 1)
    ]
    return {
        hour
        for (hour,) in events.select(F.explode(F.array(*bounds))).distinct().collect()
    }


def _time_bucket() -> Column:
    """Return the event's time bucket. Matching events fall in the same or adjacent buckets."""
    return epoch.period_number(F.col("event_timestamp"), MAX_OFFSET_SECONDS)


def _explode_adjacent_buckets(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "slot",
        F.explode(F.array(_time_bucket() - 1, _time_bucket(), _time_bucket() + 1)),
    )


def _find_candidate_events(
    new_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return the stored events that could match a new event."""
    buckets = _explode_adjacent_buckets(new_events).select(*_BUCKET_JOIN_KEY).distinct()
    return (
        stored_events.withColumn("slot", _time_bucket())
        .join(buckets, _BUCKET_JOIN_KEY, "left_semi")
        .drop("slot")
    )


def _changes(stored_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return new pairs, new unmatched failures, and deletes for failures that now have a match.

    Events are joined by time bucket, and a bucket holds at most one failure and one traceroute
    per second. This keeps join groups small even for heavily skewed paths.
    """
    events = stored_events.withColumn("is_new", F.lit(False)).unionByName(
        new_events.withColumn("is_new", F.lit(True))
    )
    # The join can fan out heavily, so partitions must not be coalesced based on input size.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    failures = (
        events.where("is_failure")
        .withColumn("slot", _time_bucket())
        .repartition(num_partitions, *_BUCKET_JOIN_KEY)
        .groupBy(*_BUCKET_JOIN_KEY, F.col("event_timestamp").alias("failed_at"))
        .agg(F.min("is_new").alias("is_new_failure"))
    )
    traces = _explode_adjacent_buckets(
        events.where("NOT is_failure")
        .groupBy(*PATH_KEY, "event_timestamp")
        .agg(F.min("is_new").alias("is_new_trace"))
    )
    trace_time = F.col("event_timestamp")
    is_new_failure = F.col("is_new_failure")
    join_conditions = [
        F.col(f"failure.{name}") == F.col(f"trace.{name}") for name in _BUCKET_JOIN_KEY
    ]
    join_conditions.append(F.abs(trace_time - F.col("failed_at")) <= MAX_OFFSET_SECONDS)
    # A stored failure may have been unmatched until now, so emit a delete for its null row.
    trace_times = F.when(is_new_failure, F.array(trace_time)).otherwise(
        F.array(trace_time, F.lit(None))
    )
    return (
        failures.alias("failure")
        .join(traces.alias("trace"), join_conditions, "left")
        .where(is_new_failure | F.col("is_new_trace"))
        .select("failure.*", F.explode(trace_times).alias("traced_at"))
        .withColumn("offset_s", F.col("traced_at") - F.col("failed_at"))
        .withColumn("is_withdrawn", F.col("traced_at").isNull() & ~is_new_failure)
    )
