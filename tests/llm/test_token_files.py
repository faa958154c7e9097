import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from echolake.llm import queries, simple8b, token_files, words
from echolake.llm.ragged import Ragged, lengths_to_bounds
from echolake.llm.subwords import SubwordEncoder
from tests.llm import support
from tests.llm.support import (
    BPE_FILE,
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    generate_prose,
)
from tests.support import assert_rows_equal, options


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 100)
    path = queries.get_tokenizer_path(name)
    encoder = SubwordEncoder(path)
    reference = Tokenizer.from_file(path)
    for texts in (EDGE_CASE_TEXTS[1:], support.generate_fuzz_texts(5_000), [""]):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_simple8b_word_packs_selector_and_values_from_low_bits():
    ids = np.array([0] * 240 + [1, 2, 3, 30_000], np.uint32)
    encoded = simple8b.encode(Ragged(ids, lengths_to_bounds([244])), token_files.ESCAPE)
    assert encoded.values.tolist() == [
        0,
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1,
    ]


@pytest.mark.parametrize("escape", [1, 255, 2**15 - 1, 2**32 - 1])
def test_simple8b_round_trips_across_bit_widths_and_block_sizes(escape):
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, 2, 3, 7, 59, 61, 120, 241, 500] * 33)
    bit_widths = np.repeat(np.repeat(np.arange(33), 10), lengths)
    blocks = Ragged(
        rng.integers(0, 2**bit_widths).astype(np.uint32), lengths_to_bounds(lengths)
    )
    encoded = simple8b.encode(blocks, escape)
    assert np.array_equal(simple8b.decode(encoded, lengths, escape), blocks.values)
    indices = np.array([329, 17, 208])
    decoded_subset = simple8b.decode(encoded.take(indices), lengths[indices], escape)
    assert np.array_equal(decoded_subset, blocks.take(indices).values)
    assert escape < 2**32 - 1 or set((encoded.values >> 60).tolist()) == set(range(16))


def test_shard_reader_reads_ranges_and_rejects_truncated_files(tmp_path):
    ids = np.random.default_rng(1).integers(0, 50_000, 5_000).astype(np.uint32)
    path = tmp_path / "one.s8b"
    token_files.write_shard(
        str(path), [(pa.array([5, 6]), Ragged(ids, lengths_to_bounds([1, 4_999])))]
    )
    reader = token_files.ShardReader(pa.BufferReader(path.read_bytes()))
    for start, end in [(0, 1), (1_023, 1_025), (1_024, 2_048), (4_000, 5_000), (7, 7)]:
        assert np.array_equal(reader.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="no complete shard"):
        token_files.ShardReader(pa.BufferReader(path.read_bytes()[:-8]))


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), "twice", "twice", "nameless"]
    ids = [*range(100, 100 - len(EDGE_CASE_TEXTS), -1), 2**62, -5, -5, None]
    docs_df = support.with_conflicting_columns(
        documents(spark, texts, ids), "start", "token_ids"
    )
    output_dir = tmp_path / "with space"
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_tokens(docs_df, str(output_dir), BPE_FILE, end_id=0)
    shards = sorted((output_dir / "shards").iterdir())
    assert len(shards) > 3
    # Simulate an orphan file left by a task whose executor was lost.
    shutil.copy(shards[0], output_dir / "shards" / "000000-lost.s8b")

    rows = sorted(
        zip(ids, texts, strict=True), key=lambda row: (row[0] is not None, row[0])
    )
    encoded = [(doc_id, reference_token_ids(text, 0)) for doc_id, text in rows]
    starts = accumulate((len(tokens) for _, tokens in encoded), initial=0)
    expected = [
        (doc_id, next(starts), len(tokens), pack_token_ids(tokens))
        for doc_id, tokens in encoded
    ]
    assert_rows_equal(token_files.read_tokens(spark, str(output_dir)), expected)


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in support.load_sample_texts(sample_dir).items():
        ids = reference_token_ids(text, 0)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows_equal(queries.token_file_contents(spark, sample_dir), expected)
