"""Migrate the layers to another catalog, database or file format, and validate the copies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from echolake.layers import bronze, gold, silver
from echolake.session import run_concurrently, clone_session
from echolake.sources.warehouse import TableSpec, Warehouse

TABLES = (bronze.TABLE, silver.TABLE, *gold.STAR_SCHEMA_BUILDERS)


class ColumnCounts(NamedTuple):
    """Total, non-null and distinct non-null counts for a column."""

    rows: int = 0
    values: int = 0
    distinct: int = 0


def migrate(
    source: Warehouse,
    target: Warehouse,
    specs: Sequence[TableSpec] = TABLES,
    count: bool = False,
) -> dict[str, list[ColumnCounts]]:
    """Overwrite the target tables with copies of the source tables, leaving the source unchanged.

    Each copy is read back through the target catalog, and a mismatch with the source rows raises
    a ``RuntimeError`` naming the table. Copying and validation need no shuffle and scan each side
    once. If ``count`` is set, the validation scan also computes the column counts needed by
    :func:`describe`, which are returned keyed by table name.
    """
    if source.location == target.location:
        raise ValueError("The target of a migration must differ from its source.")
    isolated_source = source.in_session(clone_session(source.spark))
    target_session = clone_session(target.spark)
    counts = {}

    def record_counts(name: str, df: DataFrame) -> None:
        counts[name] = _count_values(df)

    def copy_table(spec: TableSpec) -> None:
        source_table = isolated_source.table(spec)
        target_table = target.table(spec)
        if not source_table.exists:
            raise LookupError(f"There is no table {source_table.name} to copy.")
        source_df = source_table.read()
        expected = fingerprint(source_df, during=target_table.replace)
        target_df = target_session.table(target_table.name)
        actual = fingerprint(
            target_df, during=partial(record_counts, spec.name) if count else None
        )
        # Retried tasks can be double-counted, so confirm a mismatch with plain scans.
        if actual != expected and fingerprint(target_df) != fingerprint(source_df):
            raise RuntimeError(f"The copy of {spec.name} differs from its source.")

    run_concurrently(source.spark, [partial(copy_table, spec) for spec in specs])
    return counts


def fingerprint(
    df: DataFrame, during: Callable[[DataFrame], None] | None = None
) -> Row:
    """Compute an order-independent checksum: the row count and the exact sum of row hashes.

    If given, ``during`` must be an action that reads every row once. It is run, and its scan is
    reused through an ``Observation``; see :func:`echolake.session.clone_session`.
    """
    # Spark's hashes skip nulls, so add null flags to detect values shifted between columns.
    hash_inputs = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    hashed = df.withColumn("_hash", F.xxhash64(*hash_inputs))
    metrics = F.count("*").alias("rows"), F.sum(
        F.col("_hash").cast("decimal(28)")
    ).alias("hashes")
    if during is not None:
        observation = Observation()
        during(hashed.observe(observation, *metrics).drop("_hash"))
        # Spark prunes empty shuffles from the plan, which also discards their observed metrics.
        with suppress(Py4JJavaError):
            return Row(**observation.get)
    return hashed.select(*metrics).first()


def describe(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = TABLES,
    counts: Mapping[str, Sequence[ColumnCounts]] | None = None,
) -> DataFrame:
    """Return catalog metadata and row, non-null and distinct counts for each table's columns.

    Distinct counts are omitted for doubles, since engines disagree on floating-point equality.
    Tables already in ``counts``, as returned by :func:`migrate`, aren't scanned again.
    """
    actions = [
        partial(_describe_table, warehouse, spec.name, counts or {}) for spec in specs
    ]
    records = [
        record
        for profile in run_concurrently(warehouse.spark, actions)
        for record in profile
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(records),
        "table_name string, position int, column_name string, data_type string, "
        "table_format string, row_count bigint, non_null_count bigint, distinct_count bigint",
    )


def _describe_table(
    warehouse: Warehouse, name: str, known: Mapping[str, Sequence[ColumnCounts]]
) -> list[dict]:
    spark = warehouse.spark
    qualified_name = warehouse.qualified(name)
    df = spark.table(qualified_name)
    metadata = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
    }
    counts = known.get(name) or _count_values(df)
    return [
        {
            "table_name": name,
            "position": index + 1,
            "column_name": column,
            "data_type": dtype,
            "table_format": metadata["Provider"].lower(),
            "row_count": counts[index].rows,
            "non_null_count": counts[index].values,
            "distinct_count": None if dtype == "double" else counts[index].distinct,
        }
        for index, (column, dtype) in enumerate(df.dtypes)
    ]


def _count_values(df: DataFrame) -> list[ColumnCounts]:
    string_columns = [
        (
            F.when(df[column].isNotNull(), "")
            if dtype == "double"
            else df[column].cast("string")
        )
        for column, dtype in df.dtypes
    ]
    counts = (
        df.select(F.posexplode(F.array(*string_columns)).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)),
            F.count("value"),
        )
    )
    counts_by_index = {
        index: ColumnCounts(*stats) for index, *stats in counts.collect()
    }
    return [
        counts_by_index.get(index, ColumnCounts())
        for index in range(len(string_columns))
    ]
