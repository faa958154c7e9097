"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions.expressions import ceil_div
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.operators.ranking import number_rows

# Approximate block size for enumerating duplicate rows and sorting candidates.
BLOCK_ROWS = 100_000

_DIGEST_COLUMNS = ["_digest_low", "_digest_high"]


def stratified_sample(
    rows: DataFrame, stratum: str, one_in: int, seed: int = 0, margin: float = 5.0
) -> DataFrame:
    """Uniformly sample exactly ceil(n / ``one_in``) of each stratum's n rows.

    Every row, including each duplicate, gets a pseudorandom draw in [0, 1) derived from its content
    and the seed. The lowest draws are selected, regardless of file layout or row order.

    Only draws below a threshold are sorted. The threshold is ``margin`` standard deviations above
    the quota and is raised in the rare case that it yields too few candidates. Sampling runs on
    128-bit digests, and full rows are fetched only for the selected ones.
    """
    quotas = materialize(
        rows.groupBy(stratum)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_quota", ceil_div(F.col("_rows"), one_in))
    )
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in rows.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    hashes = [F.xxhash64(F.lit(2 * seed + i), *hash_inputs) for i in (0, 1)]
    hashed_df = rows.withColumns(dict(zip(_DIGEST_COLUMNS, hashes, strict=True)))
    digest_counts = hashed_df.groupBy(stratum, *_DIGEST_COLUMNS).agg(
        F.count("*").alias("_copies")
    )
    while True:
        expected_candidates = F.col("_quota") + margin * (F.sqrt("_quota") + margin)
        thresholds = quotas.withColumn("_bar", expected_candidates / F.col("_rows"))
        candidates = materialize(
            _filter_draws_below_threshold(digest_counts, thresholds, stratum)
        )
        candidate_counts = lookup_join(
            quotas, candidates.groupBy(stratum).count(), [stratum], "left"
        )
        if candidate_counts.where(
            F.coalesce("count", F.lit(0)) < F.col("_quota")
        ).isEmpty():
            break
        margin = 2 * margin + 1

    bucket = F.floor(F.col("_lot") * F.col("_rows") / BLOCK_ROWS)
    ranked = number_rows(
        candidates, [stratum], bucket, ["_lot", *_DIGEST_COLUMNS], "_place"
    )
    sampled_digests = materialize(
        ranked.where(F.col("_place") <= F.col("_quota")).select(*_DIGEST_COLUMNS)
    )
    full_rows = hashed_df.join(sampled_digests, _DIGEST_COLUMNS, "left_semi").distinct()
    return lookup_join(sampled_digests, full_rows, _DIGEST_COLUMNS).select(
        *rows.columns
    )


def _filter_draws_below_threshold(
    digest_counts: DataFrame, thresholds: DataFrame, stratum: str
) -> DataFrame:
    def draw_uniform(copy_index: Column) -> Column:
        return (
            F.shiftrightunsigned(
                F.xxhash64(*_DIGEST_COLUMNS, copy_index.cast("bigint")), 11
            )
            / 2.0**53
        )

    copy_count = F.col("_copies")
    block_start = F.col("_first_copy")
    return (
        lookup_join(digest_counts, thresholds, [stratum])
        .where((copy_count > 1) | (draw_uniform(F.lit(1)) < F.col("_bar")))
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(BLOCK_ROWS))),
        )
        .repartition(
            digest_counts.sparkSession.sparkContext.defaultParallelism,
            *_DIGEST_COLUMNS,
            block_start,
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + BLOCK_ROWS - 1, copy_count)
                )
            ),
        )
        .withColumn("_lot", draw_uniform(F.col("_copy")))
        .where(F.col("_lot") < F.col("_bar"))
        .select(stratum, *_DIGEST_COLUMNS, "_lot", "_rows", "_quota")
    )
