"""Incremental sessionization of results, tracking when each probe is online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators.lineage import cached
from echolake.operators.ranking import first_per_key
from echolake.schemas import BIGINT, columns
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_foreach_batch
from echolake.streaming.upserts import UpsertTable

# An inactivity gap longer than this ends a session.
MAX_GAP_SECONDS = 5_400

_SESSION_COLUMNS = ("prb_id", "started_at", "ended_at", "results", "ping_results")
# A probe's latest session has a null ``day``. Earlier sessions have one row per day they span.
_SESSIONS_TABLE = TableSpec(
    "probe_sessions", columns(**dict.fromkeys(_SESSION_COLUMNS, BIGINT), day=BIGINT)
)
_KEY_COLUMNS = ("prb_id", "started_at", "day")


def probe_sessions(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by :func:`start_probe_sessions`."""
    first_row_filter = f"day IS NULL OR started_at >= day * {epoch.SECONDS_PER_DAY}"
    partition_date = epoch.format_epoch_day(F.col("day"))
    return UpsertTable(
        warehouse,
        _SESSIONS_TABLE,
        _KEY_COLUMNS,
        partition_date,
        shown=first_row_filter,
        hidden=["day"],
    )


def start_probe_sessions(
    results: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Upsert each probe's sessions. An arbitrarily late result can extend one or merge two.

    Spark's session windows require a watermark, which would drop such results, so the table itself
    holds the state. Each micro-batch reads the latest session per probe, plus only the date
    partitions affected by results that predate that session.
    """
    table = probe_sessions(warehouse).prepare(mode.fresh)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df)) as partial_sessions:
            latest_sessions = table.entries(batch_id, [None])
            dates = (
                set()
                if table.is_empty
                else _get_late_arrival_dates(partial_sessions, latest_sessions)
            )
            stored_sessions = table.entries(batch_id, {None, *dates}).join(
                partial_sessions, "prb_id", "left_semi"
            )
            stored_sessions = stored_sessions.select(
                *_SESSION_COLUMNS, F.col("day").isNull().alias("is_latest")
            ).distinct()
            table.write(
                _changes(stored_sessions, partial_sessions),
                batch_id,
                is_deleted=~F.col("is_new"),
            )

    valid_results = silver.with_valid_event_time(results).where(
        F.col("prb_id").isNotNull()
    )
    events = valid_results.select(
        "prb_id", "event_timestamp", silver.is_ping().alias("is_ping")
    )
    return start_foreach_batch(
        events, process_batch, table.changes, "probe-sessions", mode
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial session per probe and time bucket.

    Buckets are ``MAX_GAP_SECONDS`` wide, so events in the same bucket always share a session.
    This yields at most 16 rows per probe per day.
    """
    time_bucket = epoch.period_number(F.col("event_timestamp"), MAX_GAP_SECONDS)
    return (
        events.groupBy("prb_id", time_bucket)
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("results"),
            F.count_if("is_ping").alias("ping_results"),
        )
        .select(*_SESSION_COLUMNS)
    )


def _spanned_days(padding_seconds: int = 0) -> Column:
    """Return the epoch days a session spans when extended by ``padding_seconds`` at each end."""
    bounds = F.col("started_at") - padding_seconds, F.col("ended_at") + padding_seconds
    return F.sequence(
        *(epoch.period_number(bound, epoch.SECONDS_PER_DAY) for bound in bounds)
    )


def _get_late_arrival_dates(
    partial_sessions: DataFrame, latest_sessions: DataFrame
) -> set[str]:
    """Return dates within the session gap of results that predate their probe's latest session."""
    latest_starts = latest_sessions.select(
        "prb_id", F.col("started_at").alias("latest_start")
    )
    late_arrivals = partial_sessions.join(latest_starts, "prb_id").where(
        "started_at < latest_start"
    )
    days = late_arrivals.select(
        F.explode(_spanned_days(MAX_GAP_SECONDS)).alias("day")
    ).distinct()
    return {
        date for (date,) in days.select(epoch.format_epoch_day(F.col("day"))).collect()
    }


def _changes(stored_sessions: DataFrame, partial_sessions: DataFrame) -> DataFrame:
    """Merge sessions and return the rows to upsert (``is_new``) or delete (not ``is_new``)."""
    probe_window = Window.partitionBy("prb_id").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        probe_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("started_at") - max_previous_end > MAX_GAP_SECONDS
    )
    intervals = (
        stored_sessions.select(*_SESSION_COLUMNS, F.lit(False).alias("is_new"))
        .unionByName(partial_sessions.withColumn("is_new", F.lit(True)))
        .withColumn("opening", F.when(is_session_start, F.col("started_at")))
        .withColumn("session_start", F.max("opening").over(probe_window))
    )
    merged_sessions = intervals.groupBy(
        "prb_id", F.col("session_start").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("results").alias("results"),
        F.sum("ping_results").alias("ping_results"),
    )
    is_latest = F.col("started_at") == F.max("started_at").over(
        Window.partitionBy("prb_id")
    )
    changes = (
        merged_sessions.withColumns({"is_latest": is_latest, "is_new": F.lit(True)})
        .unionByName(stored_sessions.withColumn("is_new", F.lit(False)))
        .groupBy(*_SESSION_COLUMNS, "is_latest")
        .agg(F.max("is_new").alias("is_new"), F.count("*").alias("sides"))
        .where("sides = 1")
        .withColumn(
            "day", F.explode_outer(F.when(~F.col("is_latest"), _spanned_days()))
        )
    )
    return first_per_key(changes, _KEY_COLUMNS, [F.desc("is_new")])
