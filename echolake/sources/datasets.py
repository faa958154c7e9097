"""Input datasets: Parquet files or directories named ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from echolake import schemas
from echolake.functions import epoch
from echolake.session import configure

# The default Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20

# Set this session option to true when JSON input has too few row groups to use all cores.
# The input is then repartitioned across all cores before parsing, at the cost of a shuffle.
SPREAD_OPTION = "spark.echolake.spreadJson"

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "100000d"


def file_stream(
    spark: SparkSession, schema: StructType, rate_limited: bool = True
) -> DataStreamReader:
    """Return a file stream reader. ``rate_limited`` caps micro-batches based on cluster size."""
    reader = configure(spark).readStream.schema(schema)
    batch_bytes = 2 * ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes) if rate_limited else reader


@dataclass(frozen=True)
class Dataset:
    """An input dataset with an explicit schema, readable in batch or streaming mode."""

    name: str
    schema: StructType
    # High-cardinality repartition key for JSON, which costs far more to parse than to shuffle.
    spread_by: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        df = configure(spark).read.schema(self.schema).parquet(self.path(data_dir))
        return self._spread(df)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the dataset's existing files, then new files as they arrive."""
        # The file source treats a plain path as a directory; a glob also matches a single file.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"
        return self._spread(file_stream(spark, self.schema).parquet(pattern))

    def _spread(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        if self.spread_by and spark.conf.get(SPREAD_OPTION, "false") == "true":
            return df.repartition(spark.sparkContext.defaultParallelism, self.spread_by)
        return df


def read_frame_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one frame per line from a directory of UTF-8 text files; see ``stream_frame_lines``."""
    return _lines_to_frames(configure(spark).read.text(input_dir, wholetext=True))


def stream_frame_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream one frame per line from existing and newly arriving text files in a directory.

    A frame ID is a 62-bit hash of the file name plus the line index, so it is stable across batches
    and restarts. Each file is read whole by one task to index it, so keep files under about 100 MB.
    """
    reader = file_stream(spark, schemas.columns(value=schemas.STRING))
    return _lines_to_frames(
        reader.option("maxFileAge", UNLIMITED_FILE_AGE).text(input_dir, wholetext=True)
    )


def _lines_to_frames(files_df: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    lines_df = files_df.select(
        "_metadata", F.posexplode(lines).alias("number", "frame_text")
    )
    base_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 2)
    return lines_df.select(
        (base_id + F.col("number")).alias("frame_id"),
        epoch.as_utc(F.col("_metadata.file_modification_time")).alias("received_at"),
        "frame_text",
    )


FRAMES = Dataset("feed_frames", schemas.FRAMES, spread_by="frame_id")
MESSAGES = Dataset("topic_messages", schemas.MESSAGES, spread_by="log_offset")
MESSAGE_HEADERS = Dataset("topic_messages", schemas.MESSAGE_HEADERS)
DELIVERY_REPORTS = Dataset("delivery_reports", schemas.DELIVERY_REPORTS)
MEASUREMENTS = Dataset("bronze_measurements", schemas.BRONZE)
COMMITS = Dataset("bronze_appends", schemas.BRONZE_COMMITS)
