"""Checkpointing and caching helpers that avoid expensive recomputation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.session import scratch_folder
from echolake.sources.files import Folder

# Iterations in one plan reuse their static input's shuffle, but a long plan is slow to optimise.
CHECKPOINT_INTERVAL = 5

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``, which must not be read again.

    Other DataFrames are ignored, so only files written by this process are ever deleted.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, leaving no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` once per iteration, materializing the state periodically and at the end."""
    previous_checkpoints = []
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = materialize(state)
            release(*previous_checkpoints)
            previous_checkpoints = [state]
    return state


def with_computed(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression into every filter that uses it.
    Generator output is never inlined, and the plan still needs no shuffle.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))
