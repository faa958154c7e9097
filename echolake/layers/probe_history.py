"""SCD Type 2 probe dimension, with validity intervals so each result matches one version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators import timeline
from echolake.operators.lineage import materialize
from echolake.operators.ranking import number_rows
from echolake.schemas import BIGINT, INT, STRING, columns
from echolake.sources.warehouse import TableSpec

TABLE = TableSpec(
    "gold_dim_probe_history",
    columns(
        prb_id=BIGINT,
        af=INT,
        version=INT,
        src_addr=STRING,
        fw=INT,
        mver=STRING,
        valid_from=BIGINT,
        valid_to=BIGINT,
    ),
)


def build_probe_versions(pings: DataFrame) -> DataFrame:
    """Return one row per interval of unchanged software and address, by probe and address family.

    ``valid_to`` is exclusive, and null for the current version. Conflicts within the same second
    are resolved by the highest firmware, then software version, then address.
    """
    keys = ("prb_id", "af")
    probe_states = (
        silver.with_valid_event_time(pings)
        .where(
            "af IN (4, 6) AND prb_id IS NOT NULL AND fw IS NOT NULL AND src_addr IS NOT NULL"
        )
        .groupBy(*keys, "event_timestamp")
        .agg(F.max(F.struct("fw", "mver", "src_addr")).alias("state"))
    )
    intervals = materialize(
        timeline.find_state_runs(probe_states, keys, "event_timestamp", "state")
    )
    week = epoch.period_number(F.col("started_at"), timeline.WEEK)
    return number_rows(intervals, keys, week, ["started_at"], "version").select(
        *keys,
        F.col("version").cast("int"),
        "state.src_addr",
        "state.fw",
        "state.mver",
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
    )
