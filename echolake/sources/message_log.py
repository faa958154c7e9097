"""The keyed message log between the publisher and the bronze job, backed by files or Kafka."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from echolake import schemas
from echolake.functions import epoch
from echolake.sources.datasets import file_stream
from echolake.sources.files import Folder

DEFAULT_PARTITIONS = 4


class MessageLog(Protocol):
    """A partitioned log in which messages with the same key go to the same partition."""

    # Shared directory for this log, where the publisher stores its checkpoints.
    location: str
    # Maximum frame size for which the payload is published, or None for no limit.
    max_frame_bytes: int | None

    def create_if_absent(self) -> None:
        """Create the log and its partitions if the log doesn't exist."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of ``frame_id``, ``msg_key`` and ``msg_value``."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, with the ``schemas.MESSAGES`` schema."""


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log with one directory per partition and exactly-once writes.

    Offsets are frame IDs, so they are unique but not contiguous. Assigning them doesn't require
    a single writer per partition, so every task can write to every partition without a shuffle.
    """

    spark: SparkSession
    location: str
    partitions: int = DEFAULT_PARTITIONS
    max_frame_bytes: int | None = None

    @property
    def _messages(self) -> str:
        return f"{self.location}/messages"

    def create_if_absent(self) -> None:
        """Create the partition directories. An existing log must have the same partition count."""
        messages_dir = Folder(self.spark, self._messages)
        if messages_dir.exists("_spark_metadata"):
            partition_count = len(messages_dir.glob("log_partition=*"))
            if partition_count != self.partitions:
                raise ValueError(
                    f"The log has {partition_count} partitions, not {self.partitions}."
                )
        for partition in range(self.partitions):
            messages_dir.make(f"log_partition={partition}")

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that hash-partitions messages by key."""
        log_df = messages_df.select(
            F.col("frame_id").alias("log_offset"),
            epoch.as_utc(F.current_timestamp()).alias("published_at"),
            "msg_key",
            "msg_value",
            F.pmod(F.hash("msg_key"), self.partitions).alias("log_partition"),
        )
        writer = log_df.writeStream.format("parquet").partitionBy("log_partition")
        return writer.option("path", self._messages)

    def stream(self) -> DataFrame:
        """Stream the committed messages, then new commits as they arrive."""
        return file_stream(self.spark, schemas.MESSAGES).parquet(self._messages)

    def read(self) -> DataFrame:
        """Read all committed messages as a batch DataFrame."""
        return self.spark.read.schema(schemas.MESSAGES).parquet(self._messages)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires the ``spark-sql-kafka`` package; not tested against a broker.

    Writes are at-least-once: a batch that is replayed after a restart is published again.
    :func:`echolake.streaming.filters.start_distinct_bronze` removes the duplicates.
    """

    spark: SparkSession
    location: str
    servers: str
    topic: str
    partitions: int = DEFAULT_PARTITIONS
    # Just under the broker's default message size limit.
    max_frame_bytes: int = 1_000_000
    messages_per_task: int = 500_000

    def create_if_absent(self) -> None:
        """Create the topic if it doesn't exist, using the broker's default replication factor."""
        jvm = self.spark._jvm
        admin_api = jvm.org.apache.kafka.clients.admin
        optional = jvm.java.util.Optional
        with closing(
            admin_api.AdminClient.create({"bootstrap.servers": self.servers})
        ) as admin:
            if not admin.listTopics().names().get().contains(self.topic):
                topic = admin_api.NewTopic(
                    self.topic, optional.of(self.partitions), optional.empty()
                )
                admin.createTopics([topic]).all().get()

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that uses Kafka's default key-hash partitioner."""
        writer = self.to_records(messages_df).writeStream.format("kafka")
        # A record must fit both the payload and the key extracted from it.
        writer = writer.option(
            "kafka.max.request.size", max(2 * self.max_frame_bytes, 2**20)
        )
        return writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        )

    def stream(self) -> DataFrame:
        """Stream the topic's messages using all cores, regardless of its partition count."""
        cores = self.spark.sparkContext.defaultParallelism
        records_df = (
            self.spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .option("minPartitions", cores)
            .option("maxOffsetsPerTrigger", cores * self.messages_per_task)
            .load()
        )
        return self.from_records(records_df)

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        """Serialize messages to Kafka records with UTF-8 keys and values."""
        return messages_df.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Deserialize Kafka records to the message schema."""
        return records_df.select(
            F.col("offset").alias("log_offset"),
            epoch.as_utc(F.col("timestamp")).alias("published_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("partition").alias("log_partition"),
        )
