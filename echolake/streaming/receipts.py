"""Track each frame's delivery outcome in a quarantine table and a delivery report table.

Each table is written exactly once by its own query. The outcome depends only on the frame, so
the log and both tables stay consistent regardless of where any of the queries is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake import schemas
from echolake.functions import epoch
from echolake.layers import feed
from echolake.schemas import STRING, columns
from echolake.sources.message_log import MessageLog
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_append_stream

REPORTS = TableSpec(
    "delivery_reports",
    columns(schemas.DELIVERY_REPORTS, msg_key=STRING, frame_text=STRING),
)


def start_quarantine(
    frames: DataFrame, log: MessageLog, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Quarantine invalid and oversized frames, which are never published to the log."""
    rejected_frames = feed.get_rejected_frames(
        feed.validate_frames(frames, log.max_frame_bytes)
    )
    return start_append_stream(
        rejected_frames, warehouse.table(feed.QUARANTINE), "feed", mode
    )


def start_reports(
    log: MessageLog, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Write a report per send: its committed partition and offset, or its error and frame."""
    delivered = log.stream().select("log_partition", "log_offset", "msg_key")
    quarantined = warehouse.table(feed.QUARANTINE).prepare().stream()
    oversized = feed.validate_frames(
        quarantined.where(F.col("reason") == feed.TOO_LARGE)
    )
    failed = oversized.select(
        F.lit(feed.TOO_LARGE).alias("error_text"), "msg_key", "frame_text"
    )
    reports = delivered.unionByName(failed, allowMissingColumns=True)
    reports = reports.withColumn("reported_at", epoch.as_utc(F.current_timestamp()))
    return start_append_stream(reports, warehouse.table(REPORTS), "sends", mode)


def build_delivery_ledger(frames: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each recorded frame with its status and its log position or error reason.

    The status is ``delivered``, ``failed`` or ``rejected``. Requires a file-based log, where a
    message's offset equals its frame ID.
    """
    reports, quarantined = (
        warehouse.table(spec).read() for spec in (REPORTS, feed.QUARANTINE)
    )
    acknowledged = reports.where("error_text IS NULL").drop("frame_text")
    frames_by_status = {
        "delivered": acknowledged.join(
            frames, F.col("log_offset") == F.col("frame_id")
        ),
        "failed": reports.where("error_text IS NOT NULL").withColumn(
            "reason", F.col("error_text")
        ),
        "rejected": quarantined.where(F.col("reason") != feed.TOO_LARGE),
    }
    ledger, *others = (
        df.withColumn("status", F.lit(status))
        for status, df in frames_by_status.items()
    )
    for other in others:
        ledger = ledger.unionByName(other, allowMissingColumns=True)
    line_text = F.col("frame_text").alias("line_text")
    return ledger.select(
        line_text, "status", "reason", "msg_key", "log_partition", "log_offset"
    )
