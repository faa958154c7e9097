"""Deployment configuration for the feed, the message log and the warehouse."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from echolake.maintenance.storage import GRACE_SECONDS
from echolake.sources.datasets import FRAMES, stream_frame_lines
from echolake.sources.message_log import FileLog, KafkaLog, MessageLog
from echolake.sources.warehouse import Warehouse
from echolake.streaming.runtime import COMMIT_INTERVAL

ENVIRONMENT_PREFIX = "ECHOLAKE_"


@dataclass(frozen=True)
class Settings:
    """Paths and options for one deployment. On a cluster, all paths must be on shared storage."""

    # Root directory for the warehouse, the message log and all streaming checkpoints.
    home: str
    # Landing directory that contains ``feed_frames.parquet``. Defaults to ``home``.
    feed_dir: str | None = None
    # Alternative to ``feed_dir``: a landing directory of text files with one frame per line.
    feed_lines: str | None = None
    # Larger frames are quarantined rather than published. By default, only Kafka has a limit.
    max_frame_bytes: int | None = None
    # Defaults to the session's current catalog.
    catalog: str | None = None
    database: str = "measurements"
    table_format: str = "parquet"
    commit_interval: str = COMMIT_INTERVAL
    # Interval between maintenance runs (bronze compaction, storage cleanup). Disabled by default.
    upkeep_seconds: int | None = None
    # Retention in days before today; maintenance archives older results. Unlimited by default.
    keep_days: int | None = None
    # Grace period before replaced files are deleted, so that running queries can finish.
    grace_seconds: int = GRACE_SECONDS
    # If brokers are set, the log is a Kafka topic instead of a directory.
    kafka_servers: str | None = None
    kafka_topic: str = "measurements"

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides: str | None
    ) -> Settings:
        """Read each setting from ``ECHOLAKE_<NAME>``. Overrides take precedence."""
        raw_values = {
            field.name: overrides.get(field.name)
            or environment.get(ENVIRONMENT_PREFIX + field.name.upper())
            for field in fields(cls)
        }
        if not raw_values["home"]:
            raise ValueError(
                f"No home folder is set; use {ENVIRONMENT_PREFIX}HOME or --home."
            )
        converters = {
            field.name: int if field.type.startswith("int") else str
            for field in fields(cls)
        }
        return cls(
            **{
                name: converters[name](value)
                for name, value in raw_values.items()
                if value
            }
        )

    def frames(self, spark: SparkSession) -> DataFrame:
        """Return the feed as a streaming DataFrame."""
        if self.feed_lines:
            return stream_frame_lines(spark, self.feed_lines)
        return FRAMES.stream(spark, self.feed_dir or self.home)

    def log(self, spark: SparkSession) -> MessageLog:
        """Return the configured message log."""
        limit_kwargs = (
            {"max_frame_bytes": self.max_frame_bytes} if self.max_frame_bytes else {}
        )
        if self.kafka_servers:
            location = f"{self.home}/kafka/{self.kafka_topic}"
            return KafkaLog(
                spark, location, self.kafka_servers, self.kafka_topic, **limit_kwargs
            )
        return FileLog(spark, f"{self.home}/log", **limit_kwargs)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the warehouse, creating its database if it does not exist."""
        location = f"{self.home}/warehouse"
        return Warehouse(
            spark, location, self.database, self.catalog, self.table_format
        )
