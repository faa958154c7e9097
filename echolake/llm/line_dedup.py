"""Remove duplicate passages with sliding windows of lines, using only DataFrame operations.

Windows are shuffled as 128-bit hashes. Their first occurrences are found with map-side partial
aggregation, and the join back handles skew by spreading a very frequent window over many tasks.
The only rows ever collected into an array are the spans of a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.llm.corpus import (
    text_or_empty,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from echolake.operators.joins import lookup_join

WINDOW_LINES = 3

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from each ``text`` the lines of every window that occurred earlier in the corpus.

    Adds ``removed_spans`` (see ``find_duplicate_spans``), the original line count ``n_lines`` and
    ``n_removed_lines``, replacing existing columns with these names. Rows are retained even if all
    their lines are removed. A null text stays null and, like an empty one, counts as one blank
    line. Texts are processed without truncation, in time linear in their length.
    """
    key_col, spans_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "spans", "lines")
    )
    duplicate_spans = find_duplicate_spans(docs, window_lines).toDF(key_col, spans_col)
    docs_with_spans = docs.join(
        duplicate_spans, row_key() == F.col(key_col), "left"
    ).withColumns(
        {
            spans_col: F.coalesce(spans_col, F.array().cast(_SPANS_TYPE)),
            lines_col: _split_lines(),
        }
    )
    deduped_text = F.array_join(
        _lines_outside_spans(F.col(lines_col), F.col(spans_col)), "\n"
    )
    n_removed = F.aggregate(
        spans_col, F.lit(0), lambda total, span: total + span.end - span.start
    )
    result = F.struct(
        F.when(F.size(spans_col) > 0, deduped_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size(lines_col).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        F.col(spans_col).alias("removed_spans"),
    )
    return with_struct_fields(docs_with_spans, result).drop(
        key_col, spans_col, lines_col
    )


def find_duplicate_spans(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the ``key`` and merged line ``spans`` of each document that has duplicate windows.

    A span runs from the zero-based ``start`` to ``end`` (exclusive). Lines are split on line feeds
    and compared exactly. Blank lines are excluded from windows, but included in an enclosing span.
    The first occurrence by ``doc_id`` (nulls first) and then by line is retained; it may be in the
    same document. Different texts with the same id are ordered by hash, and rows with the same id
    and text count as one document. A text with too few lines for a window has no duplicates.
    """
    windows = _build_line_windows(docs, window_lines)
    location = F.struct("key", "span")
    repeated_hashes = (
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min(location).alias("first"), F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    duplicates = lookup_join(windows, repeated_hashes, ["hash_a", "hash_b"]).where(
        location != F.col("first")
    )
    spans_by_doc = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    return spans_by_doc.select("key", _merge_spans(F.col("spans")).alias("spans"))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n", -1)


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")
        return F.when(line.rlike(r"\S"), F.struct(*hashes, line_number.alias("number")))

    lines = F.filter(
        F.transform(_split_lines(), hash_line), lambda line: line.isNotNull()
    )
    window = [F.get("lines", F.col("pos") + offset) for offset in range(window_lines)]
    span = F.struct(
        window[0].number.alias("start"), (window[-1].number + 1).alias("end")
    )
    return (
        docs.select(row_key().alias("key"), lines.alias("lines"))
        # With a non-outer explode, Spark would recompute the lines just to check for an empty array.
        .select("key", "lines", F.posexplode_outer("lines"))
        .where(F.col("pos") + window_lines <= F.size("lines"))
        .select(
            "key",
            span.alias("span"),
            F.xxhash64(*(line.a for line in window)).alias("hash_a"),
            F.xxhash64(*(line.b for line in window)).alias("hash_b"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        first_spans, last_spans, lambda a, b: F.struct(a.start, b.end)
    ).cast(_SPANS_TYPE)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
