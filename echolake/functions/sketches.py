"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LG_CONFIG_K = 14

_MERGE_GROUPS = 256


def hash_sketch_key(*cols: Column) -> Column:
    """Hash the columns into a single sketch key, or return null if any of them is null.

    Hashing supports composite keys and doubles, as well as empty strings, which sketches ignore.
    """
    return F.when(reduce(and_, [col.isNotNull() for col in cols]), F.xxhash64(*cols))


def distinct_sketch(key: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of integer keys, e.g. from :func:`hash_sketch_key`."""
    return F.hll_sketch_agg(key, HLL_LG_CONFIG_K)


def merge_group() -> Column:
    """Return a grouping key for merging sketches from many tasks in two stages.

    Without it, a single task would receive one sketch per group from every scan task.
    """
    return F.spark_partition_id() % _MERGE_GROUPS


def merged_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the approximate distinct count."""
    merged = F.hll_union_agg(sketch)
    # The estimate of a sketch that was never merged depends on insertion order. A self-union
    # forces the register-based estimator used for all other sketches.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
