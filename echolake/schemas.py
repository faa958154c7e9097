"""Declared schemas of the feed, the message log and the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in column_types.items()]
    )


# A network path is identified by its probe and destination.
PATH_KEY = ("prb_id", "dst_addr")

FRAMES = columns(frame_id=BIGINT, received_at=TIMESTAMP, frame_text=STRING)

MESSAGES = columns(
    log_offset=BIGINT,
    published_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
    log_partition=INT,
)

MESSAGE_HEADERS = StructType([field for field in MESSAGES if field.name != "msg_value"])

DELIVERY_REPORTS = columns(
    reported_at=TIMESTAMP,
    log_partition=INT,
    log_offset=BIGINT,
    error_text=STRING,
)

BRONZE = columns(
    fw=INT,
    mver=STRING,
    lts=INT,
    dst_name=STRING,
    af=INT,
    dst_addr=STRING,
    src_addr=STRING,
    proto=STRING,
    ttl=INT,
    size=INT,
    dup=INT,
    rcvd=INT,
    sent=INT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    avg_value=DOUBLE,
    msm_id=BIGINT,
    prb_id=BIGINT,
    event_timestamp=BIGINT,
    msm_name=STRING,
    src_public_ip=STRING,
    measurement_type=STRING,
    step=INT,
)

BRONZE_COMMITS = columns(columns(committed_at=TIMESTAMP), BRONZE)

SILVER_PING = columns(
    fw=INT,
    mver=STRING,
    af=INT,
    ip_version=STRING,
    dst_addr=STRING,
    src_addr=STRING,
    proto=STRING,
    ttl=INT,
    size=INT,
    sent=INT,
    rcvd=INT,
    avg_latency_ms=DOUBLE,
    min_latency_ms=DOUBLE,
    max_latency_ms=DOUBLE,
    msm_id=BIGINT,
    prb_id=BIGINT,
    event_timestamp=BIGINT,
    event_time=TIMESTAMP,
    measurement_type=STRING,
    packet_loss=DOUBLE,
    is_success=INT,
    is_failed=INT,
    event_date=STRING,
    event_hour=INT,
)

DIM_PROBE = columns(prb_id=BIGINT, src_addr=STRING, fw=INT, mver=STRING)

DIM_DESTINATION = columns(dst_addr=STRING, proto=STRING, ip_version=STRING)

DIM_DATETIME = columns(
    datetime_key=STRING,
    event_date=STRING,
    event_hour=INT,
    event_year=INT,
    event_month=INT,
    event_day=INT,
    day_period=STRING,
)

FACT_NETWORK_QUALITY = columns(
    datetime_key=STRING,
    prb_id=BIGINT,
    dst_addr=STRING,
    total_measurements=BIGINT,
    successful_measurements=BIGINT,
    failed_measurements=BIGINT,
    avg_latency_ms=DOUBLE,
    min_latency_ms=DOUBLE,
    max_latency_ms=DOUBLE,
    avg_packet_loss=DOUBLE,
    availability_rate=DOUBLE,
    failure_rate=DOUBLE,
    avg_packet_size=DOUBLE,
)
