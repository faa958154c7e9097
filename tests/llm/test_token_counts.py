import random

import pytest
import sentencepiece

from echolake.llm import queries, token_counts, transducer
from echolake.llm.vocabulary import Vocabulary
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PIECES_FILE,
    documents,
    generate_prose,
    generate_fuzz_texts,
)
from tests.support import assert_rows_equal

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(PIECES_FILE)


def expected_token_counts(ids, texts):
    pairs = zip(ids, (text or "" for text in texts), strict=True)
    return [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in pairs
    ]


def test_transducer_matches_sentencepiece_when_transition_table_overflows(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 5_000)
    vocabulary = Vocabulary.load(PIECES_FILE)
    counter = transducer.CountingTransducer(vocabulary)
    rng = random.Random(1)
    pieces = list(vocabulary.ids)
    for _ in range(1_000):
        text = "".join(rng.choices(pieces, k=6))
        for variant in (text, text.replace(" ", "") or "x"):
            assert counter.count(f" {variant}") == len(
                REFERENCE_TOKENIZER.encode(variant)
            ), variant


def test_state_size_is_bounded_for_text_without_word_breaks():
    counter = transducer.CountingTransducer(Vocabulary.load(PIECES_FILE))
    for pattern in ("a", "ab", " ", "=", "the"):
        state, token_count = counter.run(transducer.START_STATE, pattern * 2_000)
        assert len(state) < 64 and token_count > 100


@pytest.mark.parametrize("chunk_chars", [7, 256])
def test_counts_are_exact_across_chunk_boundaries(spark, chunk_chars):
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(100)
        + [generate_prose(1, 500), "x" * 255, "🙂a" * 400]
    )
    counts_df = token_counts.count_tokens(
        documents(spark, texts), PIECES_FILE, chunk_chars
    )
    assert_rows_equal(counts_df, expected_token_counts(range(len(texts)), texts))


def test_long_texts_and_duplicate_ids_are_counted_per_row(spark):
    texts = [
        generate_prose(1, 40_000),
        "a" * 40_001,
        "🙂a" * 20_000,
        "same",
        "same",
        "other",
        None,
        "x",
    ]
    ids = [1, 1, 2, 3, 3, 3, None, None]
    docs_df = support.with_conflicting_columns(
        documents(spark, texts, ids), "n_tokens", "chunk", "all"
    )
    assert_rows_equal(
        token_counts.count_tokens(docs_df, PIECES_FILE),
        expected_token_counts(ids, texts),
    )


def test_sample_token_counts_match_sentencepiece(spark, sample_dir):
    texts = support.load_sample_texts(sample_dir)
    expected = [
        (*row, row[2] > 4_096) for row in expected_token_counts(texts, texts.values())
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_dir), expected)
