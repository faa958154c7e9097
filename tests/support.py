"""Helpers for building small test inputs and comparing results. All generated rows are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echolake import schemas
from echolake.layers import bronze, silver
from echolake.sources import datasets
from echolake.sources.datasets import Dataset
from echolake.sources.warehouse import Table, Warehouse
from echolake.streaming.runtime import DRAIN, finish, start_append_stream

DATASETS = (
    datasets.FRAMES,
    datasets.MESSAGES,
    datasets.DELIVERY_REPORTS,
    datasets.MEASUREMENTS,
    datasets.COMMITS,
)

NEW_YEAR_EPOCH = 1_735_689_600
HOUR = 3_600
DAY = 86_400
NAN = float("nan")
INF = float("inf")
PADDING_BYTES = 2_000

_SQL_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def epoch_to_utc(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def ping(at: int | None = NEW_YEAR_EPOCH, **values: object) -> dict:
    """Build a bronze row for a successful ping, with ``values`` overriding the defaults."""
    return {
        "measurement_type": "ping",
        "event_timestamp": at,
        "prb_id": 1,
        "msm_id": 100,
        "dst_addr": "192.0.2.1",
        "af": 4,
        "sent": 3,
        "rcvd": 3,
        "min_value": 9.0,
        "avg_value": 10.0,
        "max_value": 11.0,
    } | values


def failed(at: int = NEW_YEAR_EPOCH, **values: object) -> dict:
    return ping(at, rcvd=0, min_value=-1.0, avg_value=-1.0, max_value=-1.0) | values


def make_padded_pings(count: int) -> list[dict]:
    """Build one ping per probe, with a random, hard-to-compress ``dst_name`` of ``PADDING_BYTES``."""
    rng = random.Random(0)
    return [
        ping(prb_id=n, dst_name=rng.randbytes(PADDING_BYTES // 2).hex())
        for n in range(count)
    ]


def trace(probe_id: int, dst_addr: str, at: int, route: Sequence[str]) -> dict:
    """Build a traceroute payload with one responding hop per address in ``route``."""
    hops = [
        {"hop": number, "result": [{"from": address, "rtt": 1}]}
        for number, address in enumerate(route, start=1)
    ]
    key_fields = {"prb_id": probe_id, "dst_addr": dst_addr, "timestamp": at}
    return {"type": "traceroute", "result": hops} | key_fields


def make_message_rows(payloads: Iterable[object], first_offset: int = 0) -> list[dict]:
    """Build log message rows, serializing payloads as JSON unless they are strings or None."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "published_at": epoch_to_utc(NEW_YEAR_EPOCH),
            "msg_value": _as_text(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_frame_rows(frames: Iterable[object], first_id: int = 0) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "received_at": epoch_to_utc(NEW_YEAR_EPOCH),
            "frame_text": _as_text(frame),
        }
        for frame_id, frame in enumerate(frames, first_id)
    ]


def to_frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def to_pings(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return silver.to_silver(to_frame(spark, rows, schemas.BRONZE))


def write_source_file(data_dir: Path, dataset: Dataset, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a dataset."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow(rows, dataset.schema), dataset_dir / f".{name}")
    (dataset_dir / f".{name}").rename(dataset_dir / name)


def stream_into_bronze(
    spark: SparkSession, warehouse: Warehouse, source_dir: Path, rows: Sequence[dict]
) -> None:
    """Write ``rows`` to ``source_dir`` and stream them into bronze as one new commit."""
    write_source_file(source_dir, datasets.MEASUREMENTS, rows)
    stream_df = datasets.MEASUREMENTS.stream(spark, str(source_dir))
    finish(start_append_stream(stream_df, warehouse.table(bronze.TABLE), "test", DRAIN))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    types = [
        _SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual_df: DataFrame, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance; NaN equals NaN."""
    actual_rows = _sorted_rows(actual_df)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def options(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(table: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after a job commits rows to ``table``, and expect it to fail."""
    original_commit = Table._commit

    def commit_with_crash(self: Table, *args: object) -> None:
        should_crash = self.spec.name == table and self.exists
        if after or not should_crash:
            original_commit(self, *args)
        if should_crash:
            raise SimulatedCrash(table)

    with mock.patch.object(Table, "_commit", commit_with_crash), pytest.raises(
        Exception, match=table
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(0, 1, 1, 1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group)).stageIds[0]

    tracker = spark.sparkContext.statusTracker()
    stages = []
    first_stage_id = run_marker_stage() + 1
    yield stages
    tracked_stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, run_marker_stage())
    )
    stages.extend(map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids))


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _to_arrow(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
