"""Backfill a date-partitioned silver table, recomputing only the dates with late-arriving rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake import schemas
from echolake.functions import epoch
from echolake.layers import silver
from echolake.maintenance.incremental import collect_event_dates
from echolake.sources.warehouse import TableSpec, Warehouse

TABLE = TableSpec(
    "silver_ping_by_date", schemas.SILVER_PING, ("event_date",), "event_hour"
)


def build(warehouse: Warehouse, results: DataFrame) -> None:
    """Overwrite the table with the pings from the given bronze rows."""
    warehouse.table(TABLE).replace(silver.to_silver(results))


def backfill(
    warehouse: Warehouse, results: DataFrame, appended: DataFrame
) -> set[str | None]:
    """Recompute the date partitions affected by the ``appended`` pings and return their dates.

    ``results`` must contain all of bronze. Pings without a valid timestamp go to the null partition.
    """
    dates = collect_event_dates(silver.to_silver(appended))
    pings = silver.to_silver(results.where(event_date_filter(dates)))
    warehouse.table(TABLE).replace_partitions(pings)
    return dates


def event_date_filter(dates: Collection[str | None]) -> Column:
    """Build a predicate for ``dates`` from timestamp ranges, so Parquet can skip row groups."""
    timestamp = F.col("event_timestamp")
    predicates = [
        (
            timestamp.isNull() | ~epoch.is_valid_epoch(timestamp)
            if None in dates
            else F.lit(False)
        )
    ]
    epoch_days = sorted(
        (dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days for d in dates if d
    )
    for _, group in groupby(enumerate(epoch_days), lambda pair: pair[1] - pair[0]):
        day_range = [day for _, day in group]
        predicates.append(
            timestamp.between(
                day_range[0] * epoch.SECONDS_PER_DAY,
                (day_range[-1] + 1) * epoch.SECONDS_PER_DAY - 1,
            )
        )
    return _any_of(predicates)


def _any_of(predicates: list[Column]) -> Column:
    """OR predicates in a balanced tree; chaining thousands would overflow the optimizer's stack."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
