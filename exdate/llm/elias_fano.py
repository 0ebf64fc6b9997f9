"""Elias-Fano sequences and the n-gram tries built from them (Pibiri and Venturini, 2017).

Both support vectorized lookups directly on the encoded buffer, such as a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from exdate.llm.arrays import lengths_to_offsets, run_lengths, run_starts
from exdate.session import register_module_by_value

register_module_by_value(__name__)


class EliasFano:
    """A non-decreasing sequence of n integers below u, stored in about 2 + log2(u / n) bits each.

    Each value's low bits are stored verbatim. Its high part is unary-coded as the number of zeros
    before its set bit in a bit vector, excluding a leading sentinel zero. The positions of the ones
    and zeros are indexed lazily; the low bits are always read directly from the buffer.
    """

    def __init__(self, encoded: bytes | pa.Buffer) -> None:
        self.low_bits, n_words = np.frombuffer(encoded, "<i8", 2).tolist()
        self._highs = np.frombuffer(encoded, np.uint8, 8 * n_words, 16)
        self._lows = np.frombuffer(encoded, "<u8", offset=16 + 8 * n_words)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-empty, non-decreasing sequence as bytes."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        set_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        highs = np.zeros((set_positions[-1] // 64 + 2) * 64, bool)
        highs[set_positions] = True
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        header = np.array([low_bits, len(highs) // 64], "<i8")
        packed = (
            np.packbits(bits.ravel(), bitorder="little") for bits in (highs, lows)
        )
        content = b"".join([header, *packed])
        return content + bytes(8 + -len(content) % 8)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts.take(indices).astype(
            np.int64
        ) << self.low_bits | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self.low_bits, len(self._firsts) - 2)
        indices = self._firsts.take(high).astype(np.int64)
        is_match = np.zeros(len(values), bool)
        sizes = self._firsts[1:].take(high) - indices
        active = (sizes > 0).nonzero()[0]
        sizes = sizes.take(active)
        target_low = values.take(active) & ((1 << self.low_bits) - 1)
        while len(active):
            half, starts = sizes >> 1, indices.take(active)
            mid_low = self._low(starts + half)
            is_match[active.compress(mid_low == target_low)] = True
            go_right = mid_low < target_low
            indices[active] = starts + go_right * (half + 1)
            sizes = (sizes - go_right) >> 1
            remaining = (sizes > 0).nonzero()[0]
            active = active.take(remaining)
            sizes = sizes.take(remaining)
            target_low = target_low.take(remaining)
        return indices, is_match

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return _count_preceding_zeros(self._highs) - 1

    @cached_property
    def _firsts(self) -> np.ndarray:
        """For each high part, the index of the first element with an equal or greater high part."""
        return _count_preceding_zeros(~self._highs)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        """Read the low bits from the two aligned words they may span, as unaligned reads are slow."""
        if not self.low_bits:
            return np.zeros_like(indices)
        bit_offsets = indices * np.int64(self.low_bits)
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        lows = self._lows.take(word_indices) >> shifts
        lows |= self._lows[1:].take(word_indices) << (64 - shifts)
        lows &= (1 << self.low_bits) - 1
        return lows.view(np.int64)


def _count_preceding_zeros(packed_bits: np.ndarray) -> np.ndarray:
    """Count the zero bits before each set bit."""
    positions = (
        np.unpackbits(packed_bits, bitorder="little")
        .view(bool)
        .nonzero()[0]
        .astype(np.int32)
    )
    return positions - np.arange(len(positions), dtype=np.int32)


class TrieLevel:
    """The nodes at one depth of a trie, sorted by parent and word.

    ``pointers`` holds each parent's range of child nodes. ``words`` holds each node's word ID,
    offset by the last value of the previous range so that the whole level is monotonic.
    """

    def __init__(self, pointers: bytes | pa.Buffer, words: bytes | pa.Buffer) -> None:
        self.pointers = EliasFano(pointers)
        self.words = EliasFano(words)

    @staticmethod
    def encode(n_children: np.ndarray, words: np.ndarray) -> dict[str, bytes]:
        """Encode the pointer and word sequences. Every parent must have at least one child."""
        pointers = lengths_to_offsets(n_children)
        deltas = words.astype(np.int64) + 1
        bases = lengths_to_offsets(deltas[pointers[1:] - 1])[:-1]
        monotonic_ids = np.append(0, np.repeat(bases, n_children) + deltas)
        return {
            "pointers": EliasFano.encode(pointers),
            "words": EliasFano.encode(monotonic_ids),
        }

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or -1 if it is missing or the parent is -1."""
        is_start = (np.diff(parents, prepend=-2) != 0) | (
            np.diff(words, prepend=-1) != 0
        )
        starts = is_start.nonzero()[0]
        nodes = np.full(len(starts), -1)
        valid = (parents.take(starts) >= 0).nonzero()[0]
        rows = starts.take(valid)
        parent_starts = run_starts(parents.take(rows))
        contexts = parents.take(rows.take(parent_starts))
        n_queries = run_lengths(parent_starts, len(rows))
        bases = self.words[self.pointers[contexts]].repeat(n_queries)
        range_ends = self.pointers[contexts + 1].repeat(n_queries)
        indices, is_match = self.words.successor(bases + words.take(rows) + 1)
        nodes[valid] = indices * (is_match & (indices <= range_ends)) - 1
        return np.repeat(nodes, run_lengths(starts, len(words)))


def trie_nodes(ngrams: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node's first row and each parent's child count, one trie level at a time.

    ``ngrams`` holds the columns of sorted, distinct n-grams.
    """
    is_start = np.zeros(len(ngrams[0]), bool)
    parent_rows = np.zeros(1, np.int64)
    is_start[0] = True
    for column in ngrams:
        is_start[1:] |= column[1:] != column[:-1]
        rows = is_start.nonzero()[0]
        yield rows, run_lengths(np.searchsorted(rows, parent_rows), len(rows))
        parent_rows = rows
