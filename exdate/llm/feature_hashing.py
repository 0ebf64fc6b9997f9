"""Hash word n-grams into CRC-32 buckets without materializing the n-grams.

CRC is linear: the CRC of two concatenated strings can be derived from their individual CRCs and
the length of the second. The cache stores CRCs for frequent words and precomputed buckets for
frequent bigrams. Uncached words are hashed byte by byte. Both paths produce the exact checksum,
so the cache contents affect only performance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exdate.llm.arrays import flatten_bytes, concat_ranges
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Longer words are never cached, which bounds the cache size in bytes.
MAX_CACHED_WORD_BYTES = 32

_CRC_TABLE = np.array(
    [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32
)


def _crc_update(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ byte] ^ (registers >> 8)


# Lookup table for advancing a CRC by n bytes, indexed by [CRC byte position, n * 256 + byte value].
_CRC_SHIFT_TABLE = np.hstack(
    list(
        accumulate(
            [0] * (MAX_CACHED_WORD_BYTES + 1),
            _crc_update,
            initial=np.arange(256, dtype=np.uint32)
            << np.uint32([[0], [8], [16], [24]]),
        )
    )
)


@dataclass(frozen=True)
class NgramHashCache:
    """Precomputed CRCs for frequent ``words`` (with and without a leading space) and ``pairs``."""

    n_buckets: int
    words: pa.Array
    alone: np.ndarray
    spaced: np.ndarray
    pairs: pa.Array
    pair_crcs: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(
        cls,
        words: Sequence[bytes],
        pairs: Iterable[tuple[bytes, bytes]],
        n_buckets: int,
    ) -> NgramHashCache:
        """Build the cache, skipping any pair that contains a word missing from ``words``."""
        word_to_id = {word: i for i, word in enumerate(words)}
        pairs = [pair for pair in pairs if all(word in word_to_id for word in pair)]
        pair_crcs = np.array([zlib.crc32(b" ".join(pair)) for pair in pairs], np.uint32)
        return cls(
            n_buckets,
            pa.array(words, pa.binary()),
            np.array([zlib.crc32(word) for word in words], np.uint32),
            np.array([zlib.crc32(b" " + word) for word in words], np.uint32),
            pa.array(
                [
                    word_to_id[first] << 32 | word_to_id[second]
                    for first, second in pairs
                ],
                pa.int64(),
            ),
            pair_crcs,
            pair_crcs % n_buckets,
        )

    def buckets(
        self, words: pa.Array, n_words: np.ndarray, longest: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram buckets and per-text n-gram counts for each n from 1 to ``longest``."""
        word_buffer = _WordBuffer(*flatten_bytes(words))
        word_ids = _find_indices(words, self.words)
        position_in_text = concat_ranges(np.zeros_like(n_words), n_words)

        # crcs[i] holds the CRC of the n-gram ending at word i.
        crcs = np.zeros(len(words), np.uint32)
        hits = (word_ids >= 0).nonzero()[0]
        misses = (word_ids < 0).nonzero()[0]
        crcs[hits], crcs[misses] = self.alone[word_ids[hits]], word_buffer.continued(
            crcs[misses], misses
        )
        yield crcs % self.n_buckets, n_words

        for length in range(2, longest + 1):
            ends = (position_in_text >= length - 1).nonzero()[0]
            ngram_crcs = crcs[ends - 1]
            buckets = np.empty(len(ends), np.uint32)
            pair_ids = np.full(len(ends), -1)
            if length == 2:
                pair_ids = _find_indices(
                    word_ids[ends - 1] << 32 | word_ids[ends], self.pairs
                )
            pair_hits = (pair_ids >= 0).nonzero()[0]
            pair_misses = (pair_ids < 0).nonzero()[0]
            ngram_crcs[pair_hits] = self.pair_crcs[pair_ids[pair_hits]]
            buckets[pair_hits] = self.pair_buckets[pair_ids[pair_hits]]
            ngram_crcs[pair_misses] = self._extended(
                ngram_crcs[pair_misses], ends[pair_misses], word_ids, word_buffer
            )
            buckets[pair_misses] = ngram_crcs[pair_misses] % self.n_buckets
            crcs[ends] = ngram_crcs
            yield buckets, np.maximum(n_words - length + 1, 0)

    def _extended(
        self,
        crcs: np.ndarray,
        words: np.ndarray,
        word_ids: np.ndarray,
        word_buffer: _WordBuffer,
    ) -> np.ndarray:
        """Return each CRC extended with a space and its corresponding word."""
        word_ids = word_ids[words]
        hits = (word_ids >= 0).nonzero()[0]
        misses = (word_ids < 0).nonzero()[0]
        combined_crcs = self.spaced[word_ids[hits]]
        table_offsets = (word_buffer.lengths(words[hits]) + 1) << 8
        for shift_table, byte in zip(
            _CRC_SHIFT_TABLE, crcs[hits].view(np.uint8).reshape(-1, 4).T, strict=True
        ):
            combined_crcs ^= shift_table[table_offsets + byte]
        extended_crcs = np.empty_like(crcs)
        extended_crcs[hits] = combined_crcs
        extended_crcs[misses] = word_buffer.continued(
            ~_crc_update(~crcs[misses], ord(" ")), words[misses]
        )
        return extended_crcs


@dataclass(frozen=True)
class _WordBuffer:
    """A contiguous byte buffer of words, with the offsets of the word boundaries."""

    data: np.ndarray
    bounds: np.ndarray

    def lengths(self, words: np.ndarray) -> np.ndarray:
        return self.bounds[words + 1] - self.bounds[words]

    def continued(self, crcs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each CRC updated with its word's bytes, vectorizing over words of equal length."""
        starts = self.bounds[words]
        lengths = self.lengths(words)
        crcs = crcs.copy()
        length_bins = np.minimum(lengths, MAX_CACHED_WORD_BYTES + 1).astype(np.uint8)
        bin_ends = np.cumsum(
            np.bincount(length_bins, minlength=MAX_CACHED_WORD_BYTES + 2)
        )
        *short_word_groups, long_word_indices = np.split(
            np.argsort(length_bins, kind="stable"), bin_ends[:-1]
        )
        for length, indices in enumerate(short_word_groups):
            registers = ~crcs[indices]
            group_starts = starts[indices]
            for offset in range(length if len(indices) else 0):
                registers = _crc_update(registers, self.data[offset:][group_starts])
            crcs[indices] = ~registers
        for i in long_word_indices:
            crcs[i] = zlib.crc32(self.data[starts[i] :][: lengths[i]], int(crcs[i]))
        return crcs


def _find_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
