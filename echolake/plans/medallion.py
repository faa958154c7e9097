"""Entry points that run the layers in order. Each layer reads only the previous layer's output.

All of them are safe to rerun at any time: the streams resume from their checkpoints.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echolake.functions import epoch
from echolake.layers import gold
from echolake.maintenance import storage
from echolake.plans.settings import Settings
from echolake.sources.warehouse import Warehouse
from echolake.streaming import receipts
from echolake.streaming.ingest import follow_bronze, start_bronze
from echolake.streaming.publisher import Publisher, PublishReport
from echolake.streaming.runtime import DRAIN, RunMode, finish

logger = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 1


class StepFailed(RuntimeError):
    """A pipeline step failed. Earlier steps are complete, and the original exception is chained."""

    def __init__(self, step: str) -> None:
        super().__init__(f"Step '{step}' failed.")
        self.step = step


def publish(
    spark: SparkSession, settings: Settings, mode: RunMode = DRAIN
) -> PublishReport:
    """Publish the feed to the log and record each frame's delivery outcome."""
    log = settings.log(spark)
    warehouse = settings.warehouse(spark)
    with _publishing(spark, settings, mode) as (publisher, queries):
        finish(*queries.values(), meanwhile=publisher.report)
    finish(receipts.start_reports(log, warehouse, DRAIN))
    return publisher.report()


def ingest(spark: SparkSession, settings: Settings) -> PublishReport:
    """Publish the available frames, drain the log into bronze, and stop."""
    log = settings.log(spark)
    warehouse = settings.warehouse(spark)
    with _step("create log"):
        log.create_if_absent()
    with _step("publish"), _publishing(spark, settings, DRAIN) as (publisher, queries):
        report = publisher.finish()
        finish(*queries.values())
    with ExitStack() as stack:
        with _step("reports"):
            reports_query = receipts.start_reports(log, warehouse, DRAIN)
            stack.callback(reports_query.stop)
        with _step("bronze"):
            finish(start_bronze(log.stream(), warehouse, DRAIN))
        with _step("reports"):
            finish(reports_query)
    return report


def run_layers(spark: SparkSession, settings: Settings) -> PublishReport:
    """Process the available frames through the log, bronze and silver, then rebuild gold."""
    report = ingest(spark, settings)
    with _step("silver"):
        finish(follow_bronze(settings.warehouse(spark), DRAIN))
    with _step("gold"):
        gold.refresh(settings.warehouse(spark))
    return report


def follow_feed(spark: SparkSession, settings: Settings, stop: threading.Event) -> None:
    """Run the publisher, bronze and silver streams concurrently until ``stop`` is set.

    On shutdown, pending data is still delivered and gold is rebuilt. If one stream fails, the
    others are stopped. Table maintenance runs alongside the streams if enabled in the settings.
    """
    mode = RunMode(settings.commit_interval)
    log = settings.log(spark)
    warehouse = settings.warehouse(spark)
    with ExitStack() as stack:
        with _step("publish"):
            publisher, queries = stack.enter_context(_publishing(spark, settings, mode))
        with _step("bronze"):
            bronze_query = start_bronze(log.stream(), warehouse, mode)
            stack.callback(bronze_query.stop)
        with _step("silver"):
            silver_query = follow_bronze(warehouse, mode)
            stack.callback(silver_query.stop)
        queries = queries | {"bronze": bronze_query, "silver": silver_query}
        last_maintenance_at = time.monotonic()
        while not stop.wait(_POLL_INTERVAL_SECONDS):
            publisher.report()
            for name, query in queries.items():
                if not query.isActive:
                    raise StepFailed(name) from query.exception()
            if (
                settings.upkeep_seconds
                and time.monotonic() - last_maintenance_at > settings.upkeep_seconds
            ):
                keep_up(spark, settings)
                last_maintenance_at = time.monotonic()
    run_layers(spark, settings)


def keep_up(spark: SparkSession, settings: Settings) -> None:
    """Compact bronze, archive dates past the retention period, and reclaim storage."""
    today = int(time.time()) // epoch.SECONDS_PER_DAY
    cutoff = (
        None
        if settings.keep_days is None
        else (today - settings.keep_days) * epoch.SECONDS_PER_DAY
    )
    with _step("upkeep"):
        storage.run_maintenance(
            settings.warehouse(spark), cutoff, settings.grace_seconds
        )


def catch_up(messages: DataFrame, warehouse: Warehouse, fresh: bool = False) -> None:
    """Drain a log into bronze, and bronze into silver.

    ``fresh`` drops both tables and their checkpoints, replaying the log from the beginning.
    """
    mode = RunMode(drain=True, fresh=fresh)
    with _step("bronze"):
        finish(start_bronze(messages, warehouse, mode))
    with _step("silver"):
        finish(follow_bronze(warehouse, mode))


@contextmanager
def _publishing(
    spark: SparkSession, settings: Settings, mode: RunMode
) -> Iterator[tuple[Publisher, dict[str, StreamingQuery]]]:
    """Yield the publisher and its active streaming queries, keyed by name.

    In drain mode, the caller must start the reports stream after publishing finishes.
    """
    frames = settings.frames(spark)
    log = settings.log(spark)
    warehouse = settings.warehouse(spark)
    publisher = Publisher(frames, log, mode)
    queries = {"publish": publisher.stream}
    try:
        queries["quarantine"] = receipts.start_quarantine(frames, log, warehouse, mode)
        if not mode.drain:
            queries["reports"] = receipts.start_reports(log, warehouse, mode)
        yield publisher, queries
    finally:
        for query in queries.values():
            query.stop()


@contextmanager
def _step(name: str) -> Iterator[None]:
    logger.info("Starting step '%s'", name)
    try:
        yield
    except Exception as error:
        raise StepFailed(name) from error
