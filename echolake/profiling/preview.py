"""Schema and row previews for any table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolake.schemas import DOUBLE, STRING


def list_columns(df: DataFrame) -> DataFrame:
    """Return the position, name and type of each column without scanning any rows."""
    names, types = zip(*df.dtypes, strict=True)
    column_info = {
        "position": range(1, len(names) + 1),
        "column_name": names,
        "data_type": types,
    }
    return df.sparkSession.createDataFrame(
        pa.table(column_info), "position int, column_name string, data_type string"
    )


def head(df: DataFrame, sort_cols: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first rows by ``sort_cols`` and then all other columns, numbered in ``row_no``.

    A distributed table has no inherent row order, so sorting makes the result deterministic. Each
    task emits only its local top ``num_rows`` rows.
    """
    other_cols = [name for name in df.columns if name not in sort_cols]
    order_by = [F.asc_nulls_last(name) for name in (*sort_cols, *other_cols)]
    head_df = df.orderBy(*order_by).limit(num_rows)
    return head_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def transpose(head_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`head` to one row per cell, casting non-doubles to strings."""
    cells = []
    for position, field in enumerate(head_df.drop("row_no").schema, start=1):
        column = F.col(field.name)
        is_double = field.dataType == DOUBLE
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                (F.lit(None) if is_double else column).cast(STRING).alias("text_value"),
                (column if is_double else F.lit(None))
                .cast(DOUBLE)
                .alias("double_value"),
            )
        )
    return head_df.select("row_no", F.inline(F.array(*cells)))
