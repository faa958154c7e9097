"""Decompose a value into the additive effects of two keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.operators.joins import lookup_join
from echolake.operators.lineage import iterate


def fit_additive_effects(
    df: DataFrame,
    value_col: str,
    level_key: str,
    offset_key: str,
    iterations: int,
    agg_func: Callable[[Column], Column] = F.avg,
) -> tuple[DataFrame, DataFrame]:
    """Fit a ``level`` per ``level_key`` and an ``offset`` per ``offset_key`` by backfitting.

    Offsets start at 0. Each iteration sets every level to the mean residual after subtracting the
    offsets, then every offset to the mean residual after subtracting the new levels. This converges
    to the least-squares fit of ``value = level + offset``. With a median as ``agg_func``, it is
    Tukey's median polish. ``df`` should be materialized.
    """

    def fit_effect(
        key: str, effect_col: str, other_key: str, other_effects: DataFrame
    ) -> DataFrame:
        effect = agg_func(F.col(value_col) - F.col(other_effects.columns[-1])).alias(
            effect_col
        )
        return lookup_join(df, other_effects, [other_key]).groupBy(key).agg(effect)

    def update_levels(levels: DataFrame) -> DataFrame:
        return fit_effect(
            level_key,
            "level",
            offset_key,
            fit_effect(offset_key, "offset", level_key, levels),
        )

    levels = df.groupBy(level_key).agg(agg_func(F.col(value_col)).alias("level"))
    levels = iterate(levels, update_levels, iterations - 1)
    return levels, fit_effect(offset_key, "offset", level_key, levels)
