"""Streaming network quality metrics and alerts.

None of these queries uses a watermark: results must count however late they arrive, and a probe
whose clock runs ahead must not cause other probes' results to be dropped. Both aggregations use
partial aggregation before the shuffle, and keep one small state entry per group on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import bronze, gold, silver
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import cached
from echolake.operators.quantiles import exact_quantiles
from echolake.schemas import BIGINT, DOUBLE, PATH_KEY, STRING, TIMESTAMP, columns
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import (
    CONTINUOUS,
    RunMode,
    start_append_stream,
    start_foreach_batch,
)
from echolake.streaming.upserts import UpsertTable

_FACT_INPUTS = [
    *PATH_KEY,
    *"event_timestamp af size sent rcvd min_value avg_value max_value".split(),
]

LOSS_WINDOW_SECONDS = 1_800
LOSS_SLIDE_SECONDS = 600
LOSS_MIN_PINGS = 3
LOSS_ALERT_PERCENT = 20

BASELINE_MIN_PINGS = 20
BASELINE_ALERT_FACTOR = 2

LOSS_ALERTS = TableSpec(
    "loss_alerts",
    columns(
        window_start=BIGINT,
        dst_addr=STRING,
        pings=BIGINT,
        packets_sent=BIGINT,
        packets_lost=BIGINT,
        loss_rate=DOUBLE,
    ),
)
_LOSS_KEY = ("window_start", "dst_addr")

BASELINES = TableSpec(
    "latency_baselines", columns(prb_id=BIGINT, dst_addr=STRING, baseline_ms=DOUBLE)
)
LATENCY_ALERTS = TableSpec(
    "latency_alerts",
    columns(
        committed_at=TIMESTAMP,
        prb_id=BIGINT,
        dst_addr=STRING,
        event_timestamp=BIGINT,
        latency_ms=DOUBLE,
        baseline_ms=DOUBLE,
    ),
)


def live_fact(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by :func:`start_hourly_quality`."""
    spec = TableSpec("gold_fact_network_quality_live", gold.FACT.schema)
    return UpsertTable(
        warehouse, spec, gold.FACT_KEY, F.substring_index("datetime_key", "-", 3)
    )


def start_hourly_quality(
    messages: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Upsert the hourly fact table directly from the log, reusing the batch aggregation."""
    table = live_fact(warehouse).prepare(mode.fresh)
    pings = silver.enrich_pings(bronze.decode_types(messages, ["ping"], _FACT_INPUTS))
    fact = gold.network_quality(pings)
    return start_foreach_batch(fact, table.write, table.changes, "hourly-quality", mode)


def loss_alerts(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table maintained by :func:`start_loss_alerts`."""
    return UpsertTable(
        warehouse, LOSS_ALERTS, _LOSS_KEY, epoch.format_date(F.col("window_start"))
    )


def aggregate_loss_windows(pings: DataFrame) -> DataFrame:
    """Aggregate packet loss per destination over 30-minute windows that slide every 10 minutes."""
    slide_index = epoch.period_number(F.col("event_timestamp"), LOSS_SLIDE_SECONDS)
    windows_per_event = LOSS_WINDOW_SECONDS // LOSS_SLIDE_SECONDS
    window_starts = F.array(
        *[(slide_index - i) * LOSS_SLIDE_SECONDS for i in range(windows_per_event)]
    )
    return (
        silver.with_valid_event_time(pings)
        .where("dst_addr IS NOT NULL AND sent > 0 AND rcvd >= 0")
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(*_LOSS_KEY)
        .agg(
            F.count("*").alias("pings"),
            F.sum("sent").alias("packets_sent"),
            F.sum(F.greatest(F.col("sent") - F.col("rcvd"), F.lit(0))).alias(
                "packets_lost"
            ),
        )
        .withColumn("loss_rate", F.col("packets_lost") / F.col("packets_sent"))
    )


def start_loss_alerts(
    results: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Upsert an alert for each window with high packet loss. Later pings can clear an alert."""
    table = loss_alerts(warehouse).prepare(mode.fresh)
    is_alert = (F.col("pings") >= LOSS_MIN_PINGS) & (
        F.col("packets_lost") * 100 >= F.col("packets_sent") * LOSS_ALERT_PERCENT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_empty:
            table.write(batch_df.where(is_alert), batch_id)
            return
        with cached(batch_df):
            active_alerts = table.entries(batch_id, table.periods_of(batch_df))
            cleared_alerts = lookup_join(
                batch_df.where(~is_alert), active_alerts, _LOSS_KEY, "left_semi"
            )
            table.write(
                batch_df.where(is_alert).union(cleared_alerts),
                batch_id,
                is_deleted=~is_alert,
            )

    windows = aggregate_loss_windows(silver.to_silver(results))
    return start_foreach_batch(
        windows, process_batch, table.changes, "loss-alerts", mode
    )


def latency_baselines(pings: DataFrame) -> DataFrame:
    """Return the median latency of each path with at least ``BASELINE_MIN_PINGS`` samples."""
    latencies = silver.with_latency(silver.filter_complete_paths(pings))
    medians = exact_quantiles(latencies, PATH_KEY, "latency_ms", {"baseline_ms": 50})
    return medians.where(F.col("samples") >= BASELINE_MIN_PINGS).drop("samples")


def start_baseline_alerts(
    commits: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    mode: RunMode = CONTINUOUS,
) -> StreamingQuery:
    """Append an alert for each new ping with over twice its path's median latency in ``history``.

    Baselines are persisted on the first run and recomputed only on a fresh start.
    """
    baselines_table = warehouse.table(BASELINES)
    if mode.fresh or not baselines_table.exists:
        baselines_table.replace(latency_baselines(silver.to_silver(history)))
    pings = silver.with_latency(
        silver.filter_complete_paths(silver.enrich_pings(commits))
    )
    alerts = lookup_join(pings, baselines_table.read(), PATH_KEY).where(
        F.col("latency_ms") > BASELINE_ALERT_FACTOR * F.col("baseline_ms")
    )
    return start_append_stream(
        alerts, warehouse.table(LATENCY_ALERTS), "baseline-alerts", mode
    )
