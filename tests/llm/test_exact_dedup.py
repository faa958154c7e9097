import hashlib

import pytest

from echolake.llm import corpus, queries
from echolake.llm.exact_dedup import DigestIndex
from echolake.statements import build_statement
from tests.llm.support import documents, has_python_udf, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    options,
)


def test_keeps_largest_id_among_exact_duplicates(spark, tmp_path):
    long_text = "x" * 3_000_000
    texts = [
        "a",
        "a",
        "a",
        "A",
        "a ",
        None,
        "",
        long_text,
        long_text + "y",
        "b",
        "b",
        "nameless",
    ]
    ids = [1, 2, None, 3, 4, 6, 5, 7, 8, 9, 9, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "keep_id", "batch"
    )
    result_df = DigestIndex(spark, str(tmp_path)).add(docs_df)
    assert_rows_equal(
        result_df.drop("text_sha256"),
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 7, 8, None)]
        + [(9, 9, 2, True)] * 2,
    )
    assert (
        result_df.where("doc_id = 6").first().text_sha256
        == hashlib.sha256().hexdigest()
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path):
    docs_df = documents(
        spark, ["a", "a", "b", "b", "c", None, ""], [1, 2, 1, 1, None, 4, 3]
    )
    docs_df = with_conflicting_columns(docs_df, "kept")
    deduped_df = DigestIndex(spark, str(tmp_path)).drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (2, "a", "mine"),
        (1, "b", "mine"),
        (None, "c", "mine"),
        (4, None, "mine"),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "key"), expected)


def test_index_persists_after_drop_table_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    original_index = DigestIndex(spark, str(tmp_path), buckets=3)
    original_index.add(documents(spark, ["a", "b"], [1, 2]), batch=1)
    spark.sql(f"DROP TABLE {original_index.table}")

    index = DigestIndex(spark, str(tmp_path), buckets=50)
    for _ in range(2):
        result_df = index.add(
            documents(spark, ["b", "c", "c", "a"], [7, 8, 9, 1]), batch=2
        )
        expected = [(7, 2, False), (8, 9, False), (9, 9, True), (1, 1, False)]
        assert_rows_equal(result_df.select("doc_id", "keep_id", "kept"), expected)
    assert_rows_equal(index.entries().drop("digest"), [(1, 1), (2, 1), (9, 2)])

    digests_df = documents(spark, ["a", "d"]).selectExpr(
        "unhex(sha2(text, 256)) AS digest"
    )
    plan = get_executed_plan(index.unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "3 out of 3" in plan
    assert plan.count("Exchange") == 1


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result_df, build_statement("exact_copies"), sample_dir)
    assert not has_python_udf(get_executed_plan(result_df))


@pytest.mark.parametrize("broadcast_keys", [0, corpus.MAX_BROADCAST_KEYS])
def test_rows_sharing_an_id_are_deduplicated_by_text(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    expected = [
        (1, "own"),
        (2, "copied"),
        (3, "twice"),
        (None, "nameless"),
        (9, "lost"),
    ]
    duplicates = [
        (1, "copied"),
        (3, "twice"),
        (None, "own"),
        (4, "lost"),
        (4, "lost"),
        (5, "lost"),
    ]
    ids, texts = zip(*expected, *duplicates, strict=True)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "key", "n_rows", "any_kept"
    )
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = DigestIndex(spark, str(tmp_path / "index")).drop_copies(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
