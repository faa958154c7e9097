"""Text statistics used as features by the quality classifier.

They are kept in a separate module so that the workers computing them don't import Spark ML.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from echolake.llm import workers
from echolake.llm.text_stats import CLASSES, TextStats, count_values_per_row

STATISTICS = (
    "n_words",
    "chars_per_word",
    "words_per_line",
    "symbols_per_word",
    "repeated_line_share",
    "repeated_window_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "short_word_share",
    *(f"{name}_share" for name in CLASSES),
)
_SHORT_WORD_LETTERS = 3
# Count distinct words per segment; otherwise their share would decrease with text length.
_SEGMENT_WORDS = 50


def statistics(spark: SparkSession, text: Column) -> Column:
    """Compute the ``STATISTICS`` of a text as a struct column."""
    workers.prepare(spark)
    return workers.map_texts(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = TextStats(texts)
    codes, vocabulary = stats.words
    frequencies = count_values_per_row(codes)
    segments = codes.split(_SEGMENT_WORDS)
    repeats_previous = np.diff(codes.owners() << 32 | codes.values, prepend=-1) == 0
    is_short = pc.less_equal(pc.utf8_length(vocabulary), _SHORT_WORD_LETTERS)
    is_short = pc.and_(is_short, pc.utf8_is_alpha(vocabulary)).to_numpy(
        zero_copy_only=False
    )
    n_words = np.maximum(stats.n_words, 1)
    n_lines = np.maximum(stats.lines.lengths, 1)
    columns = [
        stats.n_words.astype(float),
        stats.word_chars() / n_words,
        stats.n_words / n_lines,
        stats.n_symbols() / n_words,
        stats.n_dup_lines() / n_lines,
        stats.n_repeat_words() / n_words,
        count_values_per_row(segments)
        .joined(np.searchsorted(segments.bounds, codes.bounds))
        .lengths
        / n_words,
        frequencies.fold(np.maximum, frequencies.values) / n_words,
        codes.count(repeats_previous) / n_words,
        codes.count(is_short[codes.values]) / n_words,
        *stats.class_counts.T / np.maximum(stats.class_counts.sum(axis=1), 1),
    ]
    return pa.StructArray.from_arrays(list(map(pa.array, columns)), STATISTICS)
