"""Corpus dataset definitions and helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echolake.sources.datasets import Dataset

# Assumes keys of at most 16 bytes each. Larger key sets fall back to a shuffle join.
MAX_BROADCAST_KEYS = 4_000_000


def _define_dataset(name: str, **columns: str) -> Dataset:
    schema = StructType()
    for column, data_type in columns.items():
        schema.add(column, data_type)
    return Dataset(name, schema)


DOCUMENTS = _define_dataset(
    "documents",
    doc_id="long",
    text="string",
    lang="string",
    source="string",
    n_chars="long",
)
LABELS = _define_dataset("labels", doc_id="long", quality="integer", toxic="integer")
CONVERSATIONS = _define_dataset(
    "conversations", conv_id="long", turn="long", role="string", text="string"
)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key() -> Column:
    """Return a composite key that identifies a document even if ``doc_id`` is null or duplicated.

    The key is never null and sorts by ``doc_id`` first. Rows with the same id and text share a key.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on the materialized, single-column ``keys``.

    The keys are counted first and broadcast if there are few enough, to avoid shuffling the text.
    """
    key_name = unique_column_name(docs, "key")
    keys = keys.toDF(key_name)
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return docs.join(keys, key == F.col(key_name), how)
