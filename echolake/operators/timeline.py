"""Time-ordered window operations that scale to any length of history per key.

The input has at most one row per key and epoch second. Rows are partitioned by key and week, which
caps a window partition at 604,800 rows. A second pass combines only the first and last entries of
each week to handle week boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch

WEEK = 7 * epoch.SECONDS_PER_DAY


def with_previous(
    events: DataFrame, keys: Sequence[str], time_col: str, keep: Column | None = None
) -> DataFrame:
    """Add ``previous``: a struct of the key's preceding row, null for its first row.

    ``keep`` filters the result and may reference ``previous``. It is also applied before the
    week-boundary pass, so a selective predicate keeps the second shuffle small.
    """
    keep = F.lit(True) if keep is None else keep
    row_struct = F.struct(*[name for name in events.columns if name not in keys])
    week_window = Window.partitionBy(*keys, "_week").orderBy(time_col)
    boundary_window = Window.partitionBy(*keys, "_inner_week").orderBy(time_col)
    is_interior = (
        F.lag(time_col).over(week_window).isNotNull()
        & F.lead(time_col).over(week_window).isNotNull()
    )
    return (
        events.withColumn("_week", epoch.period_number(F.col(time_col), WEEK))
        .withColumns(
            {
                "previous": F.lag(row_struct).over(week_window),
                "_inner_week": F.when(is_interior, F.col("_week")),
            }
        )
        .where(F.col("_inner_week").isNull() | keep)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .where(keep)
        .drop("_week", "_inner_week")
    )


def find_state_runs(
    events: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Return one row per run of consecutive events in the same state (gaps and islands).

    ``state_col`` must not be null. The output has the keys, the state, ``started_at``, ``ended_at``,
    ``moments`` (the event count) and ``next_at`` (the start of the next run, null for the last).
    """
    weekly_runs = _runs_within_weeks(events, keys, time_col, state_col)
    boundary_window = Window.partitionBy(*keys, "_inner_week").orderBy("started_at")
    continues_run = F.col("_opens_week") & F.lag(state_col).over(
        boundary_window
    ).eqNullSafe(F.col(state_col))
    return (
        weekly_runs.withColumns(
            {
                "_opens_run": ~continues_run,
                "next_at": F.coalesce(
                    "next_at", F.lead("started_at").over(boundary_window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_opens_run").over(boundary_window))
        .groupBy(*keys, "_inner_week", "_run", state_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("moments").alias("moments"),
            F.max_by("next_at", "started_at").alias("next_at"),
        )
        .drop("_inner_week", "_run")
    )


def _runs_within_weeks(
    events: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    week_window = Window.partitionBy(*keys, "_week").orderBy(time_col)
    run_ends = (
        events.withColumn("_week", epoch.period_number(F.col(time_col), WEEK))
        .withColumns(
            {
                "_number": F.row_number().over(week_window),
                "_week_start": F.first(time_col).over(week_window),
                "next_at": F.lead(time_col).over(week_window),
                "_next_state": F.lead(state_col).over(week_window),
            }
        )
        .where(~F.col("_next_state").eqNullSafe(F.col(state_col)))
    )
    state_changed_at = F.lag("next_at").over(week_window)
    is_interior = state_changed_at.isNotNull() & F.col("next_at").isNotNull()
    return run_ends.select(
        *keys,
        state_col,
        F.coalesce(state_changed_at, "_week_start").alias("started_at"),
        F.col(time_col).alias("ended_at"),
        (F.col("_number") - F.lag("_number", 1, 0).over(week_window)).alias("moments"),
        "next_at",
        state_changed_at.isNull().alias("_opens_week"),
        F.when(is_interior, F.col("_week")).alias("_inner_week"),
    )
