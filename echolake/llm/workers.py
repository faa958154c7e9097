"""Utilities for running vectorized code on executors in size-limited batches of text."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from echolake.llm.ragged import lengths_to_bounds
from echolake.session import scratch_folder
from echolake.sources.files import Folder

Model = TypeVar("Model")

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in cache.
SLICE_BYTES = 2 * 2**20
# Spark defaults to 64 MB, and both the JVM and each worker buffer several copies of a batch.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_c_library = ctypes.CDLL(None) if sys.platform == "linux" else None


def prepare(spark: SparkSession) -> None:
    """Ship the library to executors and set the Arrow batch limit to ``SLICE_BYTES`` if unset."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, SLICE_BYTES)
    _ship_code(spark)


def _ship_code(spark: SparkSession) -> None:
    """Ship the library once per application so executors don't need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create("echolake-workers.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.location}/echolake-workers.zip")
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a fixed-size model. Each worker reuses its copy across tasks."""
    prepare(spark)
    return spark.sparkContext.broadcast(model)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows totalling roughly ``limit`` each. Rows are never split."""
    # Add a fixed per-row overhead so empty rows count too.
    bounds = lengths_to_bounds(sizes.astype(np.int64) + 64)
    # Balance the slices so a batch just over the limit doesn't leave a tiny remainder.
    slice_size = bounds[-1] // max(round(bounds[-1] / limit), 1) + 1
    starts = np.flatnonzero(np.diff(bounds[:-1] // slice_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive texts totalling roughly ``SLICE_BYTES`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to batches of sanitized text as an Arrow UDF returning ``return_type``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts)]
        )
        _release_freed_memory()
        return results

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def _release_freed_memory() -> None:
    """Return freed pages to the OS; allocators would otherwise keep a worker at its peak memory."""
    pa.default_memory_pool().release_unused()
    if hasattr(_c_library, "malloc_trim"):
        _c_library.malloc_trim(ctypes.c_size_t(0))
