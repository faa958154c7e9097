"""Tests of generic operators against brute-force results, covering the code paths for large inputs."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echolake.operators import components, graphs, sampling, screening, timeline
from echolake.operators.joins import lookup_join
from echolake.operators.quantiles import exact_quantiles
from echolake.operators.ranking import first_per_key, number_rows
from tests import brute_force
from tests.support import assert_rows_equal, get_executed_plan, options

# Disable AQE partition coalescing so small inputs run across many tasks, as large inputs would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    "task_rows", [0, 50, 10_000], ids=["all_large", "mixed", "all_small"]
)
def test_quantiles_are_exact_for_small_and_large_groups(spark, task_rows):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, None, "hot", str(rng.randrange(40))]),
            value,
            rng.randint(1, 3),
        )
        for _ in range(400)
        for value in (rng.choice([None, 5.0, -1.0]), 100 + rng.random() * 1e-9)
    ]
    percentiles = {"least": 0, "median": 50, "p99": 99, "greatest": 100}
    values = [
        (key, value) for key, value, weight in rows if value for _ in range(weight)
    ]

    def compute_quantile(group, percentile):
        return sorted(group)[max(math.ceil(percentile * len(group) / 100), 1) - 1]

    expected = [
        (
            key,
            len(group),
            *[
                compute_quantile(group, percentile)
                for percentile in percentiles.values()
            ],
        )
        for key, group in brute_force.group_by_key(values).items()
    ]
    df = spark.createDataFrame(rows, "key string, value double, copies int")
    with options(spark, NO_COALESCE_CONF):
        actual_df = exact_quantiles(
            df, ["key"], "value", percentiles, "copies", task_rows
        )
        assert_rows_equal(actual_df, expected)


@pytest.fixture(scope="module")
def moments():
    """Return events in sparse and dense weeks, with states that persist across weeks or flap within them."""
    rng, rows = random.Random(0), []
    for key, flap_probability in enumerate([0.0, 0.05, 0.3, 0.5, 1.0]):
        state = True
        for week in range(-15, 15):
            offsets = rng.sample(
                [*range(8), timeline.WEEK - 1], rng.choice([0, 1, 2, 3, 9])
            )
            for offset in sorted(offsets):
                state ^= rng.random() < flap_probability
                rows.append((key, week * timeline.WEEK + offset, state))
    return rows


@pytest.mark.parametrize("only_changes", [False, True])
def test_finds_previous_event_across_week_boundaries(spark, moments, only_changes):
    expected = [
        (key, ts, prev_row[1] if prev_row[0] == key else None)
        for prev_row, (key, ts, state) in itertools.pairwise([(None,) * 3, *moments])
        if not only_changes or (prev_row[0] == key and prev_row[2] != state)
    ]
    events_df = spark.createDataFrame(moments, "key int, at bigint, state boolean")
    predicate = F.expr("state != previous.state") if only_changes else None
    actual_df = timeline.with_previous(events_df, ["key"], "at", predicate)
    assert_rows_equal(actual_df.select("key", "at", "previous.at"), expected)


def test_state_runs_are_merged_across_week_boundaries(spark, moments):
    runs = [
        list(run) for _, run in itertools.groupby(moments, lambda row: (row[0], row[2]))
    ]
    expected = [
        (
            key,
            state,
            start,
            run[-1][1],
            len(run),
            next_run[0][1] if next_run[0][0] == key else None,
        )
        for run, next_run in itertools.pairwise([*runs, [(None,) * 3]])
        for key, start, state in run[:1]
    ]
    events_df = spark.createDataFrame(moments, "key int, at bigint, state boolean")
    assert_rows_equal(
        timeline.find_state_runs(events_df, ["key"], "at", "state"), expected
    )


def test_row_numbers_are_consecutive_across_buckets(spark):
    df = spark.range(100).withColumn("key", F.when(F.col("id") % 2 == 0, "even"))
    numbered_df = number_rows(df, ["key"], F.floor(F.col("id") / 7), ["id"], "place")
    assert_rows_equal(
        numbered_df.select("id", "place"), [(n, n // 2 + 1) for n in range(100)]
    )


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("key", F.col("id") % 2)
    actual_df = first_per_key(df, ["key"], [F.desc("id")])
    assert_rows_equal(actual_df, [(98, 0), (99, 1)])
    assert "row_number(), 1, Partial" in get_executed_plan(actual_df)


def test_lookup_join_splits_skewed_key_when_joining_own_aggregate(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.hash("id").alias("x")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with options(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(F.col("x") / F.col("count")))
        )


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *[(n, n + 1) for n in range(2_000)],
        *[(-1, n) for n in range(3_000, 5_000)],
        *[
            (rng.randrange(6_000, 7_000), rng.randrange(6_000, 7_000))
            for _ in range(500)
        ],
        *[(9_000, 9_000), (1, 0), (0, 1)],
    ]
    rng.shuffle(edges)
    with options(spark, NO_COALESCE_CONF):
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
        actual = components.connected_components(edges_df).collect()
    nodes_by_component = brute_force.group_by_key(
        (row.component, row.node) for row in actual
    )
    assert len(actual) == len({row.node for row in actual})
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.connected_components(edges)


@pytest.fixture(scope="module")
def links():
    rng = random.Random(0)
    random_edges = {(rng.randrange(20), rng.randrange(25)) for _ in range(45)}
    chain_edges = {(n + 1, n) for n in range(100, 112)} | {(100, 0)}
    return sorted(
        (f"n{src}", f"n{dst}") for src, dst in random_edges | chain_edges if src != dst
    )


def test_page_rank(spark, links):
    edges_df = spark.createDataFrame(links, "source string, target string")
    assert_rows_equal(graphs.page_rank(edges_df, 7), brute_force.page_rank(links, 7))


@pytest.mark.parametrize("goal", ["n0", "unlinked"])
def test_shortest_paths(spark, links, goal):
    edges_df = spark.createDataFrame(links, "source string, target string")
    actual_df = graphs.shortest_paths(
        edges_df, spark.createDataFrame([(goal,)], "node string")
    )
    assert_rows_equal(actual_df, brute_force.shortest_ways(links, goal))


@pytest.fixture
def population(spark, monkeypatch):
    """Return strata of 1, 101 and 30,000 rows, where a third of the largest are duplicates of one row."""
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 64)
    id_col = F.col("id")
    return spark.range(-102, 30_000).select(
        F.when(id_col == -102, "single").when(id_col < 0, "small").alias("kind"),
        F.when(id_col < 20_000, id_col).alias("value"),
    )


def test_stratified_sample_has_exact_sizes_and_treats_duplicates_as_separate_rows(
    population,
):
    sample = sampling.stratified_sample(population, "kind", 100).collect()
    assert Counter(row.kind for row in sample) == {"single": 1, "small": 2, None: 300}
    value_counts = Counter(row.value for row in sample)
    assert 70 <= value_counts.pop(None) <= 130
    assert set(value_counts.values()) == {1}


def test_stratified_sample_depends_only_on_seed(population):
    sample = sampling.stratified_sample(population, "kind", 100, seed=1).collect()
    # A zero margin forces the sampler to raise its selection threshold.
    resampled_df = sampling.stratified_sample(
        population.repartition(3), "kind", 100, seed=1, margin=0
    )
    assert_rows_equal(resampled_df, sample)
    assert set(
        sampling.stratified_sample(population, "kind", 100, seed=2).collect()
    ) != set(sample)


def test_overloaded_bloom_filter_matches_all_duplicates_and_preserves_rows(spark):
    df = spark.range(2_000).union(spark.range(100))
    # Force all hashes into four Bloom filter words.
    hash_col = F.xxhash64("id").bitwiseAND(-screening.BLOOM_FILTER_WORDS | 3)
    bloom_filter = screening.build_duplicate_bloom_filter(df, hash_col)
    candidates_df, unique_df = screening.split(df, hash_col, bloom_filter)
    assert bloom_filter.count() == 4
    assert unique_df.where("id < 100").isEmpty() and 1_000 < unique_df.count() < 1_900
    assert_rows_equal(candidates_df.union(unique_df), df)
