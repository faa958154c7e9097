import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from echolake.llm import workers
from tests.support import options


def test_worker_releases_memory_after_large_batch(spark):
    retained_arrays = []

    def measure_rss_then_allocate(texts):
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        # Allocate about 200 MB in small arrays and retain a few beyond the batch.
        retained_arrays.extend([np.ones(8_192) for _ in range(3_000)][::-100])
        return pa.array([resident_pages * mmap.PAGESIZE] * len(texts))

    workers.prepare(spark)
    rss_col = workers.map_texts(
        measure_rss_then_allocate, "long", F.col("id").cast("string")
    )
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        [rss_before], [rss_after] = (
            spark.range(2, numPartitions=1).select(rss_col).collect()
        )
    assert rss_after - rss_before < 50 * 2**20
