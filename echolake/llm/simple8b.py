"""Vectorized Simple-8b, the word-aligned integer encoding of Anh and Moffat.

The top four bits of a 64-bit word are a selector, which gives the count and bit width of the
values in the other 60 bits. The first value occupies the lowest bits. Words are never padded and
never span two blocks, so any block can be decoded independently from its offset.
"""

from __future__ import annotations

import numpy as np

from echolake.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = 60


def encode(blocks: Ragged, escape: int) -> Ragged:
    """Encode each block of unsigned 32-bit ids as 64-bit words.

    One large id would increase the bit width of all ids in its word. To avoid this, ids of at least
    ``escape`` are encoded as ``escape``, and the excess is stored after the block's ids.
    """
    outliers = blocks.where(blocks.values >= escape)
    block_ends = np.repeat(blocks.bounds[1:], outliers.lengths)
    values = np.insert(
        np.minimum(blocks.values, escape), block_ends, outliers.values - escape
    )
    return _pack(Ragged(values, blocks.bounds + outliers.bounds))


def decode(words: Ragged, block_lengths: np.ndarray, escape: int) -> np.ndarray:
    """Decode blocks into a flat array of ids, given each block's words and id count."""
    values = _unpack(words)
    excess_indices = concat_ranges(
        values.bounds[:-1] + block_lengths, values.lengths - block_lengths
    )
    ids = np.delete(values.values, excess_indices)
    ids[ids == escape] += values.values[excess_indices]
    return ids


def _pack(blocks: Ragged) -> Ragged:
    best_selectors = _densest_selectors(blocks)
    # Each word's start depends on the previous word, so vectorize across blocks, one word per step.
    is_start = np.zeros(len(best_selectors), bool)
    positions = blocks.bounds[:-1]
    ends = blocks.bounds[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        is_start[positions] = True
        positions = positions + np.take(COUNTS, best_selectors[positions])

    starts = np.flatnonzero(is_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= (
                blocks.values[slot:][offsets].astype(np.uint64)
                << slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return Ragged(words, np.searchsorted(starts, blocks.bounds))


def _densest_selectors(blocks: Ragged) -> np.ndarray:
    """For each position, find the selector that packs the most values into a word starting there."""
    size = len(blocks.values)
    remaining = np.repeat(blocks.bounds[1:], blocks.lengths) - np.arange(size)
    selectors = np.full(size, len(COUNTS) - 1, np.uint8)
    window_max, span = blocks.values, 1
    for count, width in zip(COUNTS[-2::-1], WIDTHS[-2::-1], strict=True):
        # The count at most doubles per step, so two windows of the previous span cover this one.
        window_max = np.maximum(window_max[: span - count], window_max[count - span :])
        span = count
        fits = (window_max < 2**width) & (remaining[: len(window_max)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _unpack(words: Ragged) -> Ragged:
    selectors = (words.values >> _SELECTOR_SHIFT).astype(np.uint8)
    bounds = lengths_to_bounds(np.take(COUNTS, selectors))
    values = np.empty(bounds[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = bounds[word_indices]
        packed = words.values[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][offsets] = (packed >> slot * width) & (2**width - 1)
    return Ragged(values, bounds[words.bounds])
