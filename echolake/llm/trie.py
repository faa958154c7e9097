"""A double-array trie over bytes, with vectorized prefix search from every position of a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from echolake.llm.ragged import Ragged

_NONE = -1


class DoubleArrayTrie(NamedTuple):
    """Trie rooted at node 0, where ``c = base[n] + byte`` is a child of ``n`` if ``check[c] == n``."""

    base: np.ndarray
    check: np.ndarray
    # The value of the key that ends at each node, or -1 for non-terminal nodes.
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys and non-negative values."""
        root: dict = {}
        for key, value in entries.items():
            node = root
            for byte in key:
                node = node.setdefault(byte, {})
            node[None] = value

        occupied = bytearray(b"\1" + bytes(512))
        # Track the search position per child count to skip gaps already found to be too small.
        search_start = [0] * 257
        records, stack = [], [(0, _NONE, root)]
        while stack:
            slot, parent, children = stack.pop()
            value, base = children.pop(None, _NONE), 0
            if children:
                min_byte = min(children)
                first_slot = occupied.index(
                    0, max(search_start[len(children)], min_byte)
                )
                while any(occupied[first_slot - min_byte + byte] for byte in children):
                    first_slot = occupied.index(0, first_slot + 1)
                search_start[len(children)], base = first_slot, first_slot - min_byte
                occupied += bytes(max(0, first_slot + 513 - len(occupied)))
                for byte, child in children.items():
                    occupied[base + byte] = 1
                    stack.append((base + byte, slot, child))
            records.append((slot, base, parent, value))

        slots, *columns = np.array(records).T
        arrays = np.full((3, len(occupied)), _NONE, np.intp)
        arrays[:, slots] = columns
        return cls(*arrays)

    def matches(self, texts: Ragged) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the length, start offsets and values of matching keys, for each length from 1."""
        starts = np.arange(len(texts.values))
        text_ends = np.repeat(texts.bounds[1:], texts.lengths)
        nodes = np.zeros_like(starts)
        length = 0
        while len(starts):
            children = self.base[nodes] + texts.values[starts + length]
            matched = np.flatnonzero(self.check[children] == nodes)
            starts, nodes = starts[matched], children[matched]
            length += 1
            terminals = np.flatnonzero(self.value[nodes] != _NONE)
            yield length, starts[terminals], self.value[nodes[terminals]]
            active = np.flatnonzero(starts + length < text_ends[starts])
            starts, nodes = starts[active], nodes[active]
