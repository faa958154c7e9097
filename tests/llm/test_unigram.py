import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from echolake.llm import queries, unigram
from echolake.llm.ragged import Ragged
from echolake.llm.trie import DoubleArrayTrie
from echolake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PIECES_FILE,
    documents,
    generate_prose,
    generate_fuzz_texts,
    with_conflicting_columns,
)


def write_model(path, scores, byte_fallback=True):
    """Write a unigram model: three special pieces, optional byte pieces, then those in ``scores``."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        text_field = encode_field(1, text.replace(" ", "▁").encode())
        return encode_field(
            1,
            text_field + b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    path.write_bytes(
        b"".join(pieces) + trainer_spec + encode_field(3, b"\x18\x01\x20\x00")
    )
    return str(path)


def test_trie_finds_all_matches_within_text_boundaries():
    keys = {
        b"a": 0,
        b"ab": 1,
        b"abc": 2,
        b"bc": 3,
        b"\x00": 4,
        b"\xff\x00": 5,
        b"ca": 6,
    }
    texts = Ragged.of_bytes(pa.array([b"abc", b"a\xff\x00", b"", b"b"]))
    matches = {
        (start, length, value)
        for length, starts, values in DoubleArrayTrie.build(keys).matches(texts)
        for start, value in np.column_stack([starts, values]).tolist()
    }
    assert matches == {
        (0, 1, 0),
        (0, 2, 1),
        (0, 3, 2),
        (1, 2, 3),
        (3, 1, 0),
        (4, 2, 5),
        (5, 1, 4),
    }


def test_encode_prefers_most_likely_segmentation_over_longest_prefix(spark, tmp_path):
    scores = {" ": -1, "a": -5, "b": -5, "c": -9, "ab": -2, "bc": -2}
    model_file = write_model(tmp_path / "small.model", scores)
    row = unigram.encode(documents(spark, ["abcé"]), model_file).first()
    ids = Vocabulary.load(model_file).ids
    assert row.piece_ids == [ids[" "], ids["a"], ids["bc"], 3 + 0xC3, 3 + 0xA9]
    assert (row.n_pieces, row.n_byte_pieces, row.log_score) == (5, 2, -1 - 5 - 2 - 19)


def test_piece_ids_match_sentencepiece_with_same_scores(spark, tmp_path):
    scores = unigram.log_scores(Vocabulary.load(PIECES_FILE))
    reference = sentencepiece.SentencePieceProcessor(
        write_model(tmp_path / "same.model", scores)
    )
    texts = [
        text
        for text in EDGE_CASE_TEXTS + generate_fuzz_texts(600)
        if "▁" not in (text or "")
    ]
    texts += [generate_prose(seed) for seed in range(20)]
    for row in unigram.encode(documents(spark, texts), PIECES_FILE).collect():
        assert row.piece_ids == reference.encode(row.text or ""), row.text


def test_encode_then_decode_preserves_text(spark):
    texts = (
        2 * EDGE_CASE_TEXTS
        + generate_fuzz_texts(200)
        + [generate_prose(1, 400_000), "ab" * 10_000]
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "piece_ids", "decoded"
    )
    decoded_df = unigram.decode(
        unigram.encode(docs_df, PIECES_FILE), PIECES_FILE, "decoded"
    )
    assert decoded_df.where(
        "decoded = coalesce(text, '') AND record = 'mine'"
    ).count() == len(texts)


def test_round_trip_matches_separate_encode_and_decode(spark):
    docs_df = with_conflicting_columns(
        documents(spark, 2 * EDGE_CASE_TEXTS + generate_fuzz_texts(200)), "decoded"
    )
    expected_df = unigram.decode(
        unigram.encode(docs_df, PIECES_FILE), PIECES_FILE, "decoded"
    )
    actual_df = unigram.round_trip(docs_df, PIECES_FILE)
    assert actual_df.sort("doc_id").collect() == expected_df.sort("doc_id").collect()
    assert unigram.round_trip(docs_df.limit(0), PIECES_FILE).isEmpty()


def test_decode_skips_special_null_and_out_of_range_ids(spark):
    word_id = Vocabulary.load(PIECES_FILE).ids[" the"]
    id_lists = [None, [], [1, word_id, None, -1, 99_999, word_id, 2], [3 + 0xC3]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "piece_ids array<int>")
    texts = [row.text for row in unigram.decode(df, PIECES_FILE).collect()]
    assert texts == ["", "", "the the", "�"]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        Vocabulary.load(
            write_model(tmp_path / "lossy.model", {"a": -1}, byte_fallback=False)
        )


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert (
        queries.sentence_pieces(spark, sample_dir).where("round_trips").count() == 1_000
    )
