"""Publish feed frames to the message log, keyed by probe."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.layers import feed
from echolake.sources.message_log import MessageLog
from echolake.streaming import runtime
from echolake.streaming.runtime import CONTINUOUS, RunMode

logger = logging.getLogger(__name__)

_OBSERVATION_NAME = "sends"
_REPORT_INTERVAL_SECONDS = 5


@dataclass
class PublishReport:
    """Frame counts by outcome across the batches a publisher has committed."""

    delivered: int = 0
    # Messages that exceed the log's size limit.
    failed: int = 0
    # Invalid frames that produced no message, by rejection reason.
    unusable: Counter[str] = field(default_factory=Counter)


class Publisher:
    """A streaming query from the feed to the message log, started on construction.

    Invalid frames and oversized messages don't stop the query; both are counted and logged, and
    :mod:`echolake.streaming.receipts` quarantines them. If the log itself fails, the query stops
    and retries the whole batch on restart.
    """

    def __init__(
        self, frames: DataFrame, log: MessageLog, mode: RunMode = CONTINUOUS
    ) -> None:
        log.create_if_absent()
        observed_frames = feed.validate_frames(frames, log.max_frame_bytes).observe(
            _OBSERVATION_NAME,
            F.count_if(F.col("reason").isNull()).alias("delivered"),
            F.count_if(F.col("reason") == feed.TOO_LARGE).alias("failed"),
            *[
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in feed.REJECT_REASONS
            ],
        )
        writer = log.writer(feed.messages(observed_frames))
        self.stream = runtime.start(writer, f"{log.location}/publisher", mode)
        self._report = PublishReport()
        self._reported_batch = -1

    def report(self) -> PublishReport:
        """Log the batches committed since the last call, and return the running totals."""
        for progress in self.stream.recentProgress:
            metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
            if metrics is None or not progress.numInputRows:
                continue
            if progress.batchId > self._reported_batch:
                self._reported_batch = progress.batchId
                self._record(metrics.asDict())
        return self._report

    def finish(self) -> PublishReport:
        """Wait until a publisher in drain mode has delivered all pending messages."""
        try:
            while not self.stream.awaitTermination(_REPORT_INTERVAL_SECONDS):
                self.report()
        except StreamingQueryException:
            logger.error(
                "All sends of a batch failed and stay pending, after %s", self.report()
            )
            raise
        finally:
            self.stream.stop()
        return self.report()

    def _record(self, metrics: dict[str, int]) -> None:
        reject_counts = Counter(
            {
                reason: metrics[reason]
                for reason in feed.REJECT_REASONS
                if metrics[reason]
            }
        )
        self._report.delivered += metrics["delivered"]
        self._report.failed += metrics["failed"]
        self._report.unusable += reject_counts
        logger.log(
            logging.WARNING if metrics["failed"] or reject_counts else logging.INFO,
            "Batch %d: %d sends delivered, %d failed; unusable frames: %s",
            self._reported_batch,
            metrics["delivered"],
            metrics["failed"],
            dict(reject_counts),
        )
