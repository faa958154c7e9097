"""Tokenization utilities that let expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from echolake.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

# Maximum number of words in a worker's result cache.
MEMO_WORDS = 500_000
# Also cap the cache in bytes: in scripts without spaces, one word can be a whole paragraph.
CACHE_BYTES = 16 * 2**20

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words, where ``codes`` holds each text's indices into ``distinct``."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace (space, tab through carriage return), dropping empty words."""
        tokens = pc.ascii_split_whitespace(texts)
        words = cls._coded(
            tokens.flatten(), lengths_to_bounds(tokens.value_lengths().to_numpy())
        )
        is_non_empty = pc.binary_length(words.distinct).to_numpy() > 0
        return cls(words.codes.where(is_non_empty[words.codes.values]), words.distinct)

    @classmethod
    def cut(
        cls, texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Words:
        """Split each text before every byte flagged by ``boundary_fn``, preserving all bytes.

        ``boundary_fn`` receives ``256 * previous_byte + byte`` for each byte.
        """
        data, bounds = Ragged.of_bytes(texts)
        byte_pairs = data.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        is_boundary = np.append(boundary_fn(byte_pairs), True)
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return cls._coded(
            Ragged(data, offsets).to_bytes(pa.string()),
            np.searchsorted(offsets, bounds),
        )

    @classmethod
    def _coded(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(
            Ragged(encoded.indices.to_numpy().astype(np.intp), bounds),
            encoded.dictionary,
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return Ragged(hashes[self.codes.values], self.codes.bounds)

    def local_hashes(self) -> Ragged:
        """Return a cheaper 64-bit hash of each word, comparable only within this batch."""
        return Ragged(
            mix_hash(np.arange(len(self.distinct)))[self.codes.values],
            self.codes.bounds,
        )


class WordCache:
    """Cache of per-word results of one type. Arrow arrays use far less memory than a dict."""

    def __init__(self, kind: pa.DataType) -> None:
        self._known = pa.record_batch(
            [[], []], pa.schema({"word": pa.string(), "result": kind})
        )

    def recall(
        self, words: pa.Array, compute_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's result, computing only cache misses. ``words`` must be distinct."""
        cache = self._known
        # Build the hash table from the requested words, since they are the smaller side.
        matches = pc.index_in(cache["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(cache) + np.arange(len(misses))
            new_words = words.take(misses)
            cache = pa.concat_batches(
                [
                    cache,
                    pa.record_batch([new_words, compute_fn(new_words)], cache.schema),
                ]
            )
        results = cache["result"].take(cache_indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(cache) > MEMO_WORDS or cache.nbytes > CACHE_BYTES:
            cache = cache.take(np.arange(3 * len(cache) // 4))
        self._known = cache
        return results


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FACTORS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_FACTORS[1]
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` values within each row."""
    num_windows = max(len(hashes.values) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset, factor in enumerate(mix_hash(np.arange(width)) | 1):
        windows += hashes.values[offset : offset + num_windows] * factor
    lengths = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged(
        mix_hash(windows[concat_ranges(hashes.bounds[:-1], lengths)]),
        lengths_to_bounds(lengths),
    )
