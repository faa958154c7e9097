"""The full bronze profile, computed in one run and stored as a set of small tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.operators.lineage import materialize
from echolake.profiling import completeness, preview
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse

TYPE_COLUMN = "measurement_type"
PREVIEW_ORDER = ("event_timestamp", "prb_id", "msm_id")
PREVIEW_ROWS = 100
TRANSPOSED_ROWS = 5


def profile_bronze(bronze_df: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the ``profile_*`` tables and return them by name. Scans bronze twice in total."""
    scans = (
        completeness.null_counts(bronze_df, TYPE_COLUMN),
        preview.head(bronze_df, PREVIEW_ORDER, PREVIEW_ROWS),
    )
    counts, head_df = run_concurrently(
        warehouse.spark, [partial(materialize, scan) for scan in scans]
    )
    sections = {
        "profile_columns": preview.list_columns(bronze_df),
        "profile_head": head_df,
        "profile_preview_long": preview.transpose(
            head_df.where(F.col("row_no") <= TRANSPOSED_ROWS)
        ),
        "profile_type_counts": completeness.group_sizes(counts, TYPE_COLUMN),
        "profile_null_pct": completeness.null_percentages(counts),
        "profile_type_null_rates": completeness.null_rates(counts, TYPE_COLUMN),
        "profile_type_null_extremes": completeness.null_extremes(counts, TYPE_COLUMN),
    }
    writes = [
        partial(warehouse.store, TableSpec(name, df.schema.toNullable()), df)
        for name, df in sections.items()
    ]
    return dict(zip(sections, run_concurrently(warehouse.spark, writes), strict=True))
