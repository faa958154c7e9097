"""Column expressions for per-ping metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ip_version(address_family: Column) -> Column:
    """Map an address family to ``IPv4`` or ``IPv6``, or ``UNKNOWN`` for null and other values."""
    return (
        F.when(address_family == 4, "IPv4")
        .when(address_family == 6, "IPv6")
        .otherwise("UNKNOWN")
    )


def measured_latency(rtt_ms: Column) -> Column:
    """Return the round-trip time, or null if it is NaN or negative (the no-reply sentinel)."""
    return F.when((rtt_ms >= 0) & ~F.isnan(rtt_ms), rtt_ms)


def packet_loss(sent: Column, received: Column) -> Column:
    """Return the packet loss ratio to 12 decimal places; negative if received exceeds sent."""
    lost = sent.cast("bigint") - received
    # These operand types give a quotient with a scale of exactly 12, rounded half away from zero.
    loss_ratio = (lost.cast("decimal(11,1)") / sent.cast("decimal(10,0)")).cast(
        "double"
    )
    # Skip the decimal division in the common case of zero loss.
    return F.when(sent > 0, F.when(lost == 0, 0.0).otherwise(loss_ratio))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
