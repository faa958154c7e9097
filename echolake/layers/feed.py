"""Validate feed frames and convert them to keyed messages.

A valid frame is a JSON array of exactly two elements: an event type and a payload object.
The event type is not checked, so feed notifications are forwarded along with results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions.json_values import parse_single_value
from echolake.operators.lineage import with_computed
from echolake.schemas import BIGINT, STRING, TIMESTAMP, columns
from echolake.session import configure
from echolake.sources.warehouse import TableSpec

QUARANTINE = TableSpec(
    "feed_quarantine",
    columns(frame_id=BIGINT, received_at=TIMESTAMP, reason=STRING, frame_text=STRING),
)

# Rejection reasons for invalid frames, in evaluation order.
REJECT_REASONS = (
    "empty",
    "not_json",
    "not_array",
    "wrong_length",
    "payload_not_object",
)
# Rejection reason for an otherwise valid frame that exceeds the size limit.
TOO_LARGE = "too_large"

# Fallback message keys for payloads with a missing or null probe ID.
MISSING_PROBE_KEY = "unknown"
NULL_PROBE_KEY = "None"

# Captures the payload of a valid frame whose event type is a string or another scalar.
_PAYLOAD_PATTERN = (
    r'(?s)\A\s*+\[\s*+(?:"(?:[^"\\]++|\\.)*+"|[^\[{",]++)\s*+,\s*+(\{.*\})'
)


def validate_frames(frames: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a ``reason`` to rejected frames, and ``msg_key`` and ``msg_value`` to valid frames."""
    configure(frames.sparkSession)
    text = F.col("frame_text")
    parsed_frame = F.col("_outline")
    elements = parsed_frame["elements"]
    reject_conditions = (
        text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z"),
        parsed_frame.isNull(),
        elements.isNull(),
        F.size(elements) != 2,
        F.get(elements, 1).isNull(),
    )
    checks = [
        F.when(condition, reason)
        for condition, reason in zip(reject_conditions, REJECT_REASONS, strict=True)
    ]
    if max_bytes is not None:
        checks.append(F.when(F.octet_length(text) > max_bytes, TOO_LARGE))
    is_valid = F.col("reason").isNull()
    return (
        with_computed(frames, "_outline", parse_single_value(text, _outline))
        .withColumn("reason", F.coalesce(*checks))
        .withColumn(
            "msg_key", F.when(is_valid, _message_key(F.get(elements, 1)["prb_id"]))
        )
        .withColumn("msg_value", F.when(is_valid, _extract_payload(text)))
        .drop("_outline")
    )


def messages(validated_frames: DataFrame) -> DataFrame:
    """Return the keyed message for each valid frame."""
    return validated_frames.where(F.col("reason").isNull()).select(
        "frame_id", "msg_key", "msg_value"
    )


def get_rejected_frames(validated_frames: DataFrame) -> DataFrame:
    """Return the rejected frames with their rejection reasons."""
    return validated_frames.where(F.col("reason").isNotNull()).select(
        *QUARANTINE.schema.names
    )


def _outline(parsed: Column, path: str) -> Column:
    """Extract a frame's ``elements`` (null if not an array); non-object elements become null."""
    elements = F.try_variant_get(parsed, path, "array<struct<prb_id: variant>>")
    return F.struct(elements.alias("elements"))


def _message_key(probe_id: Column) -> Column:
    return (
        F.when(probe_id.isNull(), MISSING_PROBE_KEY)
        .when(F.is_variant_null(probe_id), NULL_PROBE_KEY)
        .otherwise(probe_id.try_cast("string"))
    )


def _extract_payload(frame: Column) -> Column:
    """Extract the payload verbatim, reserializing it only if the event type is a nested value."""
    raw_payload = F.get(F.regexp_extract_all(frame, F.lit(_PAYLOAD_PATTERN)), 0)
    return F.coalesce(raw_payload, F.get_json_object(frame, "$[1]"))
