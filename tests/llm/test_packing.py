import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from echolake.llm import packing, packing_plan, queries
from tests.llm import support
from tests.llm.support import (
    BPE_FILE,
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, options


def expand_bin_patterns(patterns):
    return [
        [length for length, count in contents for _ in range(count)]
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    next_states = {
        tuple(sorted([*rooms[:i], free_space - items[0], *rooms[i + 1 :]]))
        for i, free_space in enumerate([*rooms, capacity])
        if free_space >= items[0]
    }
    return min(fewest_bins(items[1:], capacity, state) for state in next_states)


def expected_chunks(doc_id, text, capacity):
    ids = reference_token_ids(text, 2)
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, i, start, stop - start, pack_token_ids(ids[start:stop]))
        for i, (start, stop) in enumerate(spans)
    ]


def assert_contiguous_packing(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_size_counts = random.Random(1), Counter()
    for _ in range(1_500):
        items = sorted(rng.choices(range(rng.randint(1, 11), 28), k=8), reverse=True)
        fixed_patterns, remainder = packing_plan.pack_dominant_sets(Counter(items), 40)
        bins, remaining_items = expand_bin_patterns(fixed_patterns), tuple(
            Counter(remainder).elements()
        )
        assert sorted([*sum(bins, []), *remaining_items]) == sorted(items) and all(
            sum(b) <= 40 for b in bins
        )
        assert len(bins) + fewest_bins(remaining_items[::-1], 40) == fewest_bins(
            tuple(items), 40
        )
        bin_size_counts.update(map(len, bins))
    assert min(bin_size_counts[1], bin_size_counts[2], bin_size_counts[3]) > 20


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    histogram = Counter([9, 9, 6, 6, 5, 5])
    assert len(expand_bin_patterns(packing_plan.best_fit(histogram, 20))) == 3
    assert len(expand_bin_patterns(packing_plan.plan_bins(histogram, 20))) == 2


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        items, loads = rng.choices(rng.sample(range(1, 51), 6), k=80), []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        assert sorted(
            map(sum, expand_bin_patterns(packing_plan.best_fit(Counter(items), 50)))
        ) == sorted(loads)


def test_plan_stays_compact_for_a_trillion_items():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 1_025)}
    patterns = packing_plan.plan_bins(histogram, 1_024)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(patterns) < 4 * 1_024
        and sum(p.bins for p in patterns) < 1.001 * n_tokens / 1_024
    )


def test_packs_every_token_exactly_once_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *(" a" * n for n in (14, 15, 16, 31, 32))]
    texts += [support.generate_prose(1, 20_000), "x", "x"]
    ids = [*range(len(texts) - 3), None, 99, 99]
    docs_df = with_conflicting_columns(documents(spark, texts, ids), "length", "ids")
    chunks_df = packing.chunk_documents(docs_df, BPE_FILE, end_id=2, capacity=16)
    packed_df = packing.pack(with_conflicting_columns(chunks_df, "offset"), capacity=16)
    rows = packed_df.collect()
    expected = [
        chunk
        for row in zip(ids, texts, strict=True)
        for chunk in expected_chunks(*row, 16)
    ]
    assert_rows_equal([row[:5] for row in rows], expected)

    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.build_sequences(packed_df).collect()
    }
    assert assert_contiguous_packing(rows, 16) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        assert row["rank"] == row.lane == "mine"


def test_chunks_with_invalid_lengths_are_left_unassigned(spark):
    chunks_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    expected = [(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)]
    assert_rows_equal(packing.pack(chunks_df, capacity=10), expected)


@pytest.mark.parametrize("common", [10, None])
def test_skewed_length_is_distributed_across_partitions(spark, common):
    length = F.when(F.col("id") % 2 == 0, common).otherwise(F.col("id") % 9 + 1)
    chunks_df = spark.range(8_000).withColumn("length", length)
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = packing.pack(chunks_df, capacity=10)
        rows = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(8_000))
    assert (
        max(Counter(row.task for row in rows if row.length == common).values())
        < 4_000 / 2
    )
    assert_contiguous_packing([row for row in rows if row.length], 10)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(spark.range(0).toDF("length")).isEmpty()


def test_sample_packing_is_near_optimal(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    chunks = [
        c
        for row in support.load_sample_texts(sample_dir).items()
        for c in expected_chunks(*row, 1_024)
    ]
    assert_rows_equal(
        [row[:5] for row in rows], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    assert assert_contiguous_packing(rows, 1_024) <= 1.005 * math.ceil(
        sum(c[3] for c in chunks) / 1_024
    )
