import random

from echolake.llm import line_dedup, queries
from echolake.statements import build_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    has_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_executed_plan


def lines(letters):
    """Build a text with one line per letter, where a space produces a blank line."""
    return "\n".join(letters)


def test_later_duplicates_are_removed_as_merged_spans(spark):
    texts = ["abcde", "xabcdey", "abx", "ab cZcde", "pqrpqr", "kkkkk", "cdeabc"]
    rows = sorted(
        line_dedup.remove_duplicate_lines(documents(spark, map(lines, texts))).collect()
    )
    assert [row.text for row in rows] == [
        *map(lines, ["abcde", "xy", "abx", "Z", "pqr", "k", ""])
    ]
    expected_spans = [[], [(1, 6)], [], [(0, 4), (5, 8)], [(3, 6)], [(1, 5)], [(0, 6)]]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == expected_spans


def test_preserves_rows_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    texts = [lines("abc"), lines("abcd"), lines("xyz"), lines("xyz"), None, ""]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 2, 3, None]), "n_lines", "span", "pos"
    )
    assert_rows_equal(
        line_dedup.remove_duplicate_lines(docs_df).select(
            "text", "n_lines", "n_removed_lines", "spans"
        ),
        [(lines("abc"), 3, 0, "mine"), ("d", 4, 3, "mine")]
        + [(None, 1, 0, "mine"), ("", 1, 0, "mine")]
        + [(lines("xyz"), 3, 0, "mine")] * 2,
    )


def test_deduplicates_long_text_with_many_spans(spark):
    unique_lines = [str(i) for i in range(40_000)]
    text = "\n".join(f"{line}\na\nb\nc" for line in unique_lines)
    deduped_df = line_dedup.remove_duplicate_lines(
        documents(spark, [lines("abc"), text])
    )
    assert deduped_df.where("doc_id = 1").first().text == lines(unique_lines)


def test_heavily_duplicated_input_matches_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    texts = [lines(rng.choices("abcdefgh  ", k=rng.randrange(15))) for _ in range(150)]
    documents(spark, texts + 2 * EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    deduped_df = queries.texts_without_repeats(spark, str(tmp_path))
    assert_matches_sql(
        deduped_df, build_statement("texts_without_repeats"), str(tmp_path)
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    deduped_df = queries.texts_without_repeats(spark, sample_dir)
    assert_matches_sql(deduped_df, build_statement("texts_without_repeats"), sample_dir)
    assert not has_python_udf(get_executed_plan(deduped_df))
