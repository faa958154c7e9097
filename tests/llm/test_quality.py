import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from echolake.llm import quality_classifier, quality_rules, queries
from echolake.llm.quality_classifier import Condition, RuleEnsemble
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed


@pytest.fixture(scope="module")
def references(spark):
    """Language profiles fitted on a corpus where near-duplicates of one spam text exceed a third."""
    langs = ["en", "de"] * 60
    texts = [generate_prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    near_duplicates = [f"{junk(0)['keywords']} {i // 2}" for i in range(80)]
    return quality_rules.fit_language_profiles(
        documents(spark, texts + near_duplicates, lang=langs + ["de"] * 80)
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    p = np.array([[1, 1], [1, 0], [1, 0]])
    q = np.array([[5, 5], [0, 1], [1, 1]])
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert quality_rules.jensen_shannon_distance(p, q) == pytest.approx(
        [0, 1, partial_overlap_distance]
    )


def test_near_duplicates_do_not_skew_language_profiles(references):
    german, english = references
    assert {"der", "die", "und"} <= set(list(german.word_shares)[:5])
    assert sum(german.word_shares.values()) == pytest.approx(0.4, abs=0.06)
    assert "the" in english.word_shares and "der" not in english.word_shares


def test_low_quality_texts_fail_expected_rules_and_prose_passes_with_any_lang_label(
    spark, references
):
    texts = [
        *junk(500).values(),
        generate_prose(501),
        generate_prose(502, lang="de"),
        generate_prose(503, 19),
        None,
    ]
    texts.append(" ".join(junk(504)["keywords"].split()[:30]))
    rows = (
        quality_rules.assess_documents(documents(spark, texts), references)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.reason for row in rows] == [
        *("character_classes", "character_classes", "common_words", "repetitive"),
        *(None, None, "too_short", "too_short", None),
    ]
    assert [row.reference_lang for row in rows[4:6]] == ["en", "de"]
    assert all(row.kept == (row.reason is None) for row in rows)


def test_base_counts_match_reference_implementation(spark):
    phrase = "a b c d e f g h i "
    boundary_texts = [2 * phrase + generate_prose(1, n_words) for n_words in (41, 42)]
    texts = (
        2 * EDGE_CASE_TEXTS
        + support.generate_fuzz_texts(200)
        + boundary_texts
        + ["w " * 9, generate_prose(2, 150_000) * 2]
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=[None] * len(texts)), "n_words", "KEPT"
    )
    result_df = quality_rules.assess_documents(
        docs_df, quality_rules.fit_language_profiles(docs_df)
    )
    assert_rows_equal(
        result_df.select(BASE_COLUMNS),
        [expected_base_counts(*row) for row in enumerate(texts)],
    )


def test_only_base_rules_apply_without_language_profiles(spark):
    assert (
        quality_rules.fit_language_profiles(documents(spark, ["too short", None])) == []
    )
    docs_df = with_conflicting_columns(
        documents(spark, [junk(1)["symbols"], ""], [None, None]), "kept"
    )
    assert_rows_equal(
        quality_rules.drop_rejected(docs_df, []), docs_df.where("text != ''")
    )


def test_rules_keep_high_quality_and_drop_low_quality_sample_documents(
    spark, sample_dir
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        expected_base_counts(*row)
        for row in support.load_sample_texts(sample_dir).items()
    ]
    assert_rows_equal([row[: len(BASE_COLUMNS)] for row in rows], expected)
    labels = support.load_sample_labels(sample_dir)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_rules_compile_to_a_logistic_score(spark):
    is_long = Condition("n_words", True, 2.0)
    has_no_symbols = Condition("symbols_per_word", False, 0.0)
    model = RuleEnsemble(-1.0, {(is_long,): 0.5, (is_long, has_no_symbols): 2.0})
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "a b c", "a b c#", None, ""]), "score"
    )
    logits = [-1.0, 1.5, -0.5, -1.0, -1.0]
    expected = [
        (doc_id, 1 / (1 + math.exp(-logit))) for doc_id, logit in enumerate(logits)
    ]
    assert_rows_equal(
        quality_classifier.score(docs_df, model).select("doc_id", "score"), expected
    )
    assert_rows_equal(
        quality_classifier.drop_rejected(docs_df, model),
        docs_df.where("doc_id IN (1, 2)"),
    )
    assert (
        str(model).splitlines()[1] == "+2.000 if n_words > 2 and symbols_per_word <= 0"
    )


def test_sparse_model_classifies_unseen_texts_regardless_of_training_order(spark):
    good_texts = [generate_prose(seed, 30 + 5 * seed) for seed in range(80)]
    bad_texts = [text for seed in range(10) for text in junk(seed).values()]
    label_rows = [
        *enumerate([1] * 80 + [0] * 40),
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    docs_df = documents(spark, good_texts + bad_texts)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality_classifier.fit(
        with_conflicting_columns(docs_df, "label", "quality"), labels_df
    )
    assert 0 < len(model.weights) < 40
    assert model == quality_classifier.fit(
        docs_df.repartition(5), labels_df.orderBy(F.desc("doc_id"))
    )

    unseen_texts = [
        generate_prose(900),
        generate_prose(901, 100_000),
        *junk(902).values(),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = quality_classifier.score(documents(spark, unseen_texts), model)
    scores = [row.score for row in scored_df.collect()]
    assert min(scores[:2]) > 0.7 and max(scores[2:6]) < 0.3
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([1, 1], 0.75), ([1, 0, 0], 0.4)]
)
def test_identical_examples_yield_smoothed_class_prior(spark, marks, share):
    labels_df = spark.createDataFrame([*enumerate(marks)], "doc_id long, quality int")
    docs_df = documents(spark, ["same"] * 3)
    model = quality_classifier.fit(docs_df, labels_df)
    assert quality_classifier.score(docs_df, model).first().score == pytest.approx(
        share
    )


def test_classifier_is_accurate_on_held_out_sample_labels(spark, sample_dir):
    labels = support.load_sample_labels(sample_dir)
    rows = queries.quality_scores(spark, sample_dir).collect()
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(rows) == 1_000 and len(is_correct) > 50 and np.mean(is_correct) > 0.97
