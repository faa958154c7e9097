"""A live status table that tracks whether each path is up, failing or down."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import cached
from echolake.schemas import BIGINT, PATH_KEY, STRING, columns
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_foreach_batch
from echolake.streaming.upserts import UpsertTable

# A failing path is marked down after this many failures since its last success.
DOWN_AFTER_FAILURES = 3

STATUS = TableSpec(
    "path_status",
    columns(
        prb_id=BIGINT,
        dst_addr=STRING,
        last_seen=BIGINT,
        last_success=BIGINT,
        failures_since=BIGINT,
        status=STRING,
    ),
)
# Failures that were unresolved on arrival, meaning no success at or after their time was known.
_FAILURES = TableSpec(
    "path_failures", columns(prb_id=BIGINT, dst_addr=STRING, failed_at=BIGINT)
)
_FAILURE_KEY = (*PATH_KEY, "failed_at")


def status_board(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by :func:`start_path_status`."""
    return UpsertTable(warehouse, STATUS, PATH_KEY)


def start_path_status(
    results: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Upsert each path's status based on event time rather than arrival order.

    A late success resolves only the failures up to its own event time, so the timestamps of all
    unresolved failures must be retained. That state is unbounded for a path that never succeeds,
    so it is stored in a second table, partitioned by date. In-order pings only increment or reset
    a path's count. Stored failures are read only for late pings, and only for the affected dates.
    """
    status_table = status_board(warehouse).prepare(mode.fresh)
    partition_date = epoch.format_date(F.col("failed_at"))
    failures_table = UpsertTable(
        warehouse, _FAILURES, _FAILURE_KEY, partition_date
    ).prepare(mode.fresh)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(_latest(batch_df, _FAILURE_KEY)) as new_outcomes,
            cached(
                _advance_path_state(
                    _latest(new_outcomes, PATH_KEY), status_table.entries(batch_id)
                )
            ) as paths,
        ):
            new_failures = _filter_unresolved_failures(
                new_outcomes.select(*_FAILURE_KEY).dropna(), paths
            )
            stored_failures = failures_table.entries(
                batch_id,
                _get_dates_to_scan(new_failures, paths, failures_table.periods()),
            )
            statuses = _with_status(
                paths, new_failures, _filter_unresolved_failures(stored_failures, paths)
            )
            writes = [
                partial(failures_table.write, new_failures, batch_id),
                partial(status_table.write, statuses, batch_id),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    event_time = F.col("event_timestamp")
    received = F.col("rcvd")
    pings = silver.with_valid_event_time(
        silver.filter_complete_paths(silver.to_silver(results))
    ).where(received >= 0)
    outcomes = pings.select(
        *PATH_KEY,
        F.when(received == 0, event_time).alias("failed_at"),
        event_time.alias("last_seen"),
        F.when(received > 0, event_time).alias("last_success"),
    )
    return start_foreach_batch(
        outcomes, process_batch, status_table.changes, "path-status", mode
    )


def _latest(outcomes: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    return outcomes.groupBy(*group_keys).agg(
        F.max("last_seen").alias("last_seen"),
        F.max("last_success").alias("last_success"),
    )


def _advance_path_state(updates: DataFrame, stored_statuses: DataFrame) -> DataFrame:
    """Return the batch's paths with updated timestamps and their carried-over failure counts.

    A newer success resets the count. If it arrived late, stored failures after it are recounted.
    """
    previous_state = stored_statuses.select(*PATH_KEY, F.struct("*").alias("old"))
    last_success = F.greatest("last_success", "old.last_success")
    is_reset = ~last_success.eqNullSafe(F.col("old.last_success"))
    may_have_later_failures = (last_success < F.col("old.last_seen")) & (
        F.col("old.failures_since") > 0
    )
    return updates.join(previous_state, list(PATH_KEY), "left").select(
        *PATH_KEY,
        F.greatest("last_seen", "old.last_seen").alias("last_seen"),
        last_success.alias("last_success"),
        F.col("old.last_seen").alias("seen_before"),
        F.when(~is_reset, F.col("old.failures_since")).alias("carried"),
        (is_reset & may_have_later_failures).eqNullSafe(True).alias("is_recounted"),
    )


def _filter_unresolved_failures(failures: DataFrame, paths: DataFrame) -> DataFrame:
    return lookup_join(failures, paths, PATH_KEY).where(
        "last_success IS NULL OR failed_at > last_success"
    )


def _get_dates_to_scan(
    new_failures: DataFrame, paths: DataFrame, partition_dates: set[str]
) -> set[str]:
    """Return the date partitions needed to deduplicate new failures or recount stored ones."""
    if not partition_dates:
        return set()
    possible_duplicates = new_failures.where("failed_at <= seen_before").select(
        "failed_at", "failed_at"
    )
    recount_ranges = paths.where("is_recounted").select("last_success", "seen_before")
    bounds = [epoch.format_date(F.col(name)) for name in recount_ranges.columns]
    date_ranges = (
        recount_ranges.union(possible_duplicates).select(bounds).distinct().collect()
    )
    return {
        date
        for date in partition_dates
        if any(start <= date <= end for start, end in date_ranges)
    }


def _with_status(
    paths: DataFrame, new_failures: DataFrame, stored_failures: DataFrame
) -> DataFrame:
    """Derive each path's status, counting distinct unresolved failures not already carried over."""
    increments = (
        new_failures.withColumn("is_added", F.lit(True))
        .unionByName(stored_failures.withColumn("is_added", F.col("is_recounted")))
        .groupBy(*_FAILURE_KEY)
        .agg(F.min("is_added").alias("is_added"))
        .groupBy(*PATH_KEY)
        .agg(F.count_if("is_added").alias("added"))
    )
    failure_count = F.zeroifnull("carried") + F.zeroifnull("added")
    status = (
        F.when(failure_count == 0, "up")
        .when(failure_count < DOWN_AFTER_FAILURES, "failing")
        .otherwise("down")
    )
    joined = paths.join(increments, list(PATH_KEY), "left")
    return joined.withColumns({"failures_since": failure_count, "status": status})
