"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The whole corpus is one bin packing problem. It is solved on the histogram of chunk lengths, which
has at most ``capacity`` rows. Each chunk is then mapped to a slot in the plan by its rank among
chunks of the same length, so neither the executors nor the driver ever hold a list of chunks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import AtomicType

from echolake.llm import packing_plan, subwords
from echolake.llm.corpus import unique_column_name, with_struct_fields
from echolake.operators.lineage import materialize

CAPACITY = 1_024

_BUCKETS_PER_TASK = 4
_ID_BYTES = subwords.ID_TYPE.itemsize
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "offset",
)
_BUCKET_TYPE = pa.struct({"length": pa.int64(), "number": pa.int64()})


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in
    the document, its ``length`` and its ``token_ids`` as little-endian unsigned 32-bit integers.
    Only documents over the capacity are split, and only their first chunk may be shorter than it.
    A null or empty text yields just the end id. Every row is chunked, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    ids = subwords.token_ids(docs.sparkSession, F.col("text"), tokenizer_file, end_id)
    n_tokens = F.expr(f"octet_length(ids) div {_ID_BYTES}")
    last_index = F.ceil(n_tokens / capacity).cast("int") - 1

    def build_chunk(index: Column) -> Column:
        end = n_tokens - (last_index - index) * capacity
        start = F.greatest(end - capacity, F.lit(0))
        token_ids = F.substring("ids", start * _ID_BYTES + 1, (end - start) * _ID_BYTES)
        return F.struct(index, start, end - start, token_ids)

    chunks = F.inline(F.transform(F.sequence(F.lit(0), last_index), build_chunk))
    encoded = docs.select("doc_id", ids.alias("ids"))
    return encoded.select("doc_id", chunks).toDF(
        "doc_id", "piece", "start", "length", "token_ids"
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` based on its ``length``.

    Chunks are contiguous within a sequence, and no sequence exceeds the capacity. Existing columns
    with these two names are replaced and all others are preserved. Each row gets its own position,
    including duplicates; rows of equal length are assigned in hash order. Rows whose length is null
    or outside 1 to ``capacity`` can't be packed and get nulls.
    """
    spark = chunks.sparkSession
    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    chunks = materialize(chunks)
    histogram = Counter(
        dict(chunks.where(_fits_capacity(capacity)).groupBy("length").count().collect())
    )
    patterns = packing_plan.plan_bins(histogram, capacity)

    # Safe to broadcast: a few patterns per length, each with under sqrt(2 * capacity) distinct lengths.
    slots = pa.array(
        _iter_slots(patterns), pa.struct(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )
    slots = F.broadcast(spark.createDataFrame(pa.table({slot_col: slots})))
    slot, length = F.col(slot_col), F.col("length")
    rank_in_slot = F.col(rank_col) - slot.first_rank
    join_condition = (
        (length == slot.length)
        & (rank_in_slot >= 0)
        & (F.col(rank_col) < slot.end_rank)
    )
    sequence_id = slot.first_sequence + F.call_function(
        "div", rank_in_slot, slot.per_sequence
    )
    offset = slot.offset + rank_in_slot % slot.per_sequence * length
    position = F.struct(sequence_id.alias("sequence_id"), offset.alias("offset"))
    assigned = _with_rank(chunks, rank_col, histogram, capacity).join(
        slots, join_condition, "left"
    )
    return with_struct_fields(assigned, position).drop(rank_col, slot_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and list the chunk positions in ``pieces``."""
    chunk = F.struct("offset", "length", "doc_id", "piece", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("held")
    )
    ids = F.aggregate("held.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    positions = F.transform("held", lambda chunk: chunk.dropFields("token_ids"))
    return grouped.select(
        "sequence_id", ids.alias("token_ids"), positions.alias("pieces")
    )


def _iter_slots(patterns: list[packing_plan.BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement (``_SLOT_FIELDS``) for each length in each pattern."""
    ranks: Counter[int] = Counter()
    first_sequence = 0
    for contents, n_bins in patterns:
        offset = 0
        for length, per_bin in contents:
            yield length, ranks[length], ranks[
                length
            ] + per_bin * n_bins, first_sequence, per_bin, offset
            ranks[length] += per_bin * n_bins
            offset += per_bin * length
        first_sequence += n_bins


def _fits_capacity(capacity: int) -> Column:
    return F.col("length").between(1, capacity)


def _with_rank(
    chunks: DataFrame, rank_col: str, histogram: Counter[int], capacity: int
) -> DataFrame:
    """Add a zero-based rank within each length, or null if the length is out of range.

    Lengths are skewed: half of all chunks may be full length. Each length is therefore salted into
    a number of buckets proportional to its row count. Buckets are ranked independently, then offset
    by the cumulative size of the preceding buckets. Only the bucket sizes are collected and
    broadcast: a few per shuffle partition, plus one per length.
    """
    spark = chunks.sparkSession
    hash_col = unique_column_name(chunks, "lot")
    bucket_col = unique_column_name(chunks, "lane")
    target_buckets = _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = histogram.total() // target_buckets + 1
    buckets_by_length = tuple(
        math.ceil(histogram[length] / rows_per_bucket) for length in range(capacity + 1)
    )
    n_buckets = F.when(
        _fits_capacity(capacity), F.expr(f"array{buckets_by_length}[length]")
    ).otherwise(target_buckets)
    atomic_cols = [
        field.name for field in chunks.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = chunks.withColumn(
        hash_col, F.xxhash64(*(f"`{column}`" for column in atomic_cols))
    )
    bucket_key = F.struct("length", F.pmod(hash_col, n_buckets)).cast(
        from_arrow_type(_BUCKET_TYPE)
    )
    salted = salted.withColumn(bucket_col, bucket_key)

    running_totals: Counter[int] = Counter()
    first_ranks = {}
    bucket_sizes = salted.where(_fits_capacity(capacity)).groupBy(bucket_col).count()
    for (length, salt), size in sorted(bucket_sizes.collect()):
        first_ranks[length, salt] = running_totals[length]
        running_totals[length] += size
    offsets = pa.table(
        {
            bucket_col: pa.array(first_ranks, _BUCKET_TYPE),
            rank_col: pa.array(first_ranks.values(), pa.int64()),
        }
    )
    with_offsets = salted.join(
        F.broadcast(spark.createDataFrame(offsets)), bucket_col, "left"
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(hash_col)) - 1
    )
    return with_offsets.withColumn(rank_col, F.col(rank_col) + rank_in_bucket).drop(
        hash_col, bucket_col
    )
