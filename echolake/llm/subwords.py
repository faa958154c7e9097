"""Subword encoding and decoding with a ``tokenizers`` vocabulary file.

The library processes only 1-2 MB per second. Byte-level BPE never merges across word boundaries,
so texts are split into words and each distinct word is encoded only once, which produces the same
token ids. Other tokenizer types fall back to encoding the full text.
"""

from __future__ import annotations

import string
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, decoders, pre_tokenizers

from echolake.llm import workers
from echolake.llm.ragged import Ragged, lengths_to_bounds
from echolake.llm.words import WordCache, Words

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Encoding a run of this many words is about twice as fast as encoding each word separately.
_RUN_WORDS = 100


class SubwordEncoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo = WordCache(pa.binary())
        self._borders = _get_word_boundaries(self.tokenizer)
        # A byte-level vocabulary uses one character per byte, except in added tokens.
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._borders is None:
            return self._encode_whole(texts)
        ends_word, starts_word = self._borders
        words = Words.cut(
            texts, lambda pairs: ends_word[pairs] | np.roll(starts_word[pairs], -1)
        )
        encoded_words = self._memo.recall(words.distinct, self._encode_words)
        ids = Ragged.of_bytes(encoded_words, np.uint32).take(words.codes.values)
        return ids.joined(words.codes.bounds)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
        if self._borders is None or not isinstance(
            self.tokenizer.decoder, decoders.ByteLevel
        ):
            rows = (ids.row(index).tolist() for index in range(len(ids.lengths)))
            texts = [
                self.tokenizer.decode(row, skip_special_tokens=False) for row in rows
            ]
        else:
            text_bytes = self._spellings.take(ids.values).joined(ids.bounds).to_bytes()
            texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    @cached_property
    def _spellings(self) -> Ragged:
        """The raw bytes of each token in a byte-level vocabulary.

        The vocabulary maps printable bytes to themselves and all other bytes, in order, to the
        code points starting at U+0100.
        """
        code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        unprintable = sorted(set(range(256)).difference(code_points))
        byte_map = dict(zip(code_points[-len(unprintable) :], unprintable, strict=True))
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        token_bytes = [
            (
                added_tokens[token_id].content.encode()
                if token_id in added_tokens
                else (self.tokenizer.id_to_token(token_id) or "")
                .translate(byte_map)
                .encode("latin-1")
            )
            for token_id in range(len(self._token_bytes))
        ]
        return Ragged.of_bytes(pa.array(token_bytes, pa.binary()))

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        ids, lengths = array("I"), []
        for text in texts.to_numpy(zero_copy_only=False):
            [encoding] = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
        return Ragged(np.frombuffer(ids, np.uint32), lengths_to_bounds(lengths))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words that are safe to concatenate in runs, then split the ids by byte length."""
        raw = Ragged.of_bytes(words)
        first, second = (
            raw.values.take(raw.bounds[:-1] + i, mode="clip") for i in (0, 1)
        )
        continues_run = self._borders[1][first.astype(np.intp) << 8 | second] & (
            raw.lengths > 1
        )
        continues_run[::_RUN_WORDS] = False
        runs = raw.joined(np.append(np.flatnonzero(~continues_run), len(words)))
        ids = self._encode_whole(runs.to_bytes(pa.string())).values
        bounds = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), raw.bounds)
        return Ragged(ids, bounds).to_bytes()


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int
) -> Column:
    """Encode text as binary-packed token ids followed by ``end_id``. Null is treated as empty."""
    encoder = workers.share(spark, SubwordEncoder(tokenizer_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts).appended(end_id).to_bytes()

    return workers.map_texts(encode_batch, "binary", text)


def _get_word_boundaries(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
    """Return masks of the byte pairs that always span a word boundary and that always start a word.

    Return ``None`` for anything but a plain byte-level tokenizer, as the boundaries are unknown.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
    ):
        return None
    ends_word, starts_word = np.zeros((2, 256, 256), bool)
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    ends_word[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    ends_word[ord("!") : ord("~") + 1, list(string.whitespace.encode())] = True
    starts_word[ord(" "), ord("!") :] = True
    starts_word[ord(" "), _MULTIBYTE_SPACE_LEAD_BYTES] = False
    for content in (token.content.encode() for token in added_tokens):
        starts_word[ord(" "), content[0]] = False
        for pair in pairwise(content):
            ends_word[pair] = False
    return ends_word.ravel(), starts_word.ravel()
