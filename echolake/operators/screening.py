"""Bloom filters that prefilter candidate rows by hash without shuffling the remaining rows.

A filter is stored as a table of 64-bit words. It has no false negatives but can return false
positives, so an exact check must follow. Its size is bounded: adding hashes only raises the false
positive rate, to about one in nine at 14 million hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 2**20
# Up to this many hashes, the false positive rate is at most about 10%.
CAPACITY = 12 * BLOOM_FILTER_WORDS

MATCH_COLUMN = "_passes"

_WORD_INDEX_EXPR = f"pmod(_hash, {BLOOM_FILTER_WORDS})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class BloomFilterSplit:
    """Result of a Bloom filter probe. Unpacks into possible matches and definite non-matches.

    Each side scans all rows. ``marked`` holds both in one scan, flagged by ``MATCH_COLUMN``.
    """

    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return (
            self.marked.where(predicate).drop(MATCH_COLUMN)
            for predicate in (F.col(MATCH_COLUMN), ~F.col(MATCH_COLUMN))
        )


def build_bloom_filter(rows: DataFrame, hash_expr: Column) -> DataFrame:
    """Build a Bloom filter from the values of a 64-bit hash expression over ``rows``."""
    grouped_by_word = rows.select(hash_expr.alias("_hash")).groupBy(
        F.expr(_WORD_INDEX_EXPR).alias("_word")
    )
    return grouped_by_word.agg(F.bit_or(F.expr(_BIT_MASK_EXPR)).alias("_bits"))


def build_duplicate_bloom_filter(rows: DataFrame, hash_expr: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit hashes that occur in more than one row."""
    counts = rows.groupBy(hash_expr.alias("_hash")).count()
    return build_bloom_filter(counts.where("count > 1"), F.col("_hash"))


def split(
    rows: DataFrame, hash_expr: Column, bloom_filter: DataFrame
) -> BloomFilterSplit:
    """Probe the Bloom filter to split rows into possible matches and definite non-matches."""
    probed = rows.withColumn("_hash", hash_expr).join(
        F.broadcast(bloom_filter), F.expr(f"{_WORD_INDEX_EXPR} = _word"), "left"
    )
    might_contain = F.expr(f"(~nvl(_bits, 0L) & ({_BIT_MASK_EXPR})) = 0")
    return BloomFilterSplit(
        probed.select(*rows.columns, might_contain.alias(MATCH_COLUMN))
    )
