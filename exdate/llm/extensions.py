"""Longest common extensions (LCE) via difference-cover sampling (Burkhardt and Kärkkäinen, 2003).

Only suffixes that start at a cover position are sorted, about one in eight. For any two positions,
a small common offset leads to a pair of sampled suffixes. Symbols are compared directly up to that
offset; the rest is a range minimum query on the samples' longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np

from exdate.llm.arrays import run_lengths, run_starts
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# A perfect difference set: every residue modulo 73 is the difference of two of these values.
PERIOD = 73
DIFFERENCE_COVER = np.array([0, 1, 3, 7, 15, 31, 36, 54, 63])

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
# For each gap, a cover residue x such that (x + gap) % PERIOD is also in the cover.
_COVER_RESIDUE_BY_GAP = np.array(
    [
        next(x for x in DIFFERENCE_COVER if (x + gap) % PERIOD in DIFFERENCE_COVER)
        for gap in range(PERIOD)
    ]
)


class LCEIndex:
    """An LCE index over concatenated texts, each terminated by a unique sentinel symbol.

    ``text_ids`` maps each position to its text. Both it and ``symbols`` must fit in 32 bits.
    """

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray) -> None:
        self.symbols = symbols
        samples = (
            np.arange(0, len(symbols), PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self.samples = samples[samples < len(symbols)]
        self.ranks = np.zeros(len(self.samples), np.int64)
        self.order = np.arange(len(self.samples))
        lcp = self._neighbours_share(self._sort(text_ids))
        self.minima = _build_sparse_table(
            lcp, int(np.bincount(text_ids[self.samples]).max())
        )

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions within the same text."""
        offsets = (_COVER_RESIDUE_BY_GAP[(right - left) % PERIOD] - left) % PERIOD
        # Samples whose first symbols match are still in the same text, so the table covers their ranks.
        lengths = self._compared(left, right, offsets + 1)
        matched = (lengths > offsets).nonzero()[0]
        left_ranks, right_ranks = (
            self._rank_at(side[matched] + offsets[matched]) for side in (left, right)
        )
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        sample_lcp = np.minimum(
            self.minima[level, low], self.minima[level, high - (1 << level)]
        )
        lengths[matched] = offsets[matched] + sample_lcp
        return lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def _compared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths by direct symbol comparison, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active = limits.nonzero()[0]
        offset = 0
        while len(active):
            active = active[
                self.symbols[left[active] + offset]
                == self.symbols[right[active] + offset]
            ]
            offset += 1
            lengths[active] = offset
            active = active[limits[active] > offset]
        return lengths

    def _sort(self, text_ids: np.ndarray) -> list[np.ndarray]:
        """Sort each text's sampled suffixes; return their ranks for prefixes of 1, 2, 4, ... periods.

        The first period is compared symbol by symbol. Sample positions repeat every period, so
        the remaining ties are resolved by prefix doubling.
        """
        tied = self._refine(self.order.copy(), text_ids[self.samples])
        for offset in range(PERIOD):
            if len(tied):
                tied = self._refine(
                    tied, self.symbols[self.samples[self.order[tied]] + offset]
                )
        levels = []
        while len(tied):
            next_samples = self.order[tied] + (len(DIFFERENCE_COVER) << len(levels))
            levels.append(self.ranks.astype(np.int32))
            tied = self._refine(tied, self.ranks[next_samples])
        return levels

    def _refine(self, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Break ties at the given sort positions using ``keys``; return the positions still tied."""
        sample_ids = self.order[tied]
        keys = self.ranks[sample_ids] << 32 | keys
        key_order = np.argsort(keys)
        starts = run_starts(keys[key_order])
        sizes = run_lengths(starts, len(tied))
        self.order[tied] = sample_ids[key_order]
        self.ranks[sample_ids[key_order]] = np.repeat(tied[starts], sizes)
        return tied[np.repeat(sizes > 1, sizes)]

    def _neighbours_share(self, levels: list[np.ndarray]) -> np.ndarray:
        """Return the LCP length of each sampled suffix and the next one in sorted order."""
        left_ids = self.order[:-1]
        right_ids = self.order[1:]
        n_periods = np.zeros(len(left_ids), np.int64)
        for level, ranks in reversed(list(enumerate(levels))):
            offsets = n_periods * len(DIFFERENCE_COVER)
            n_periods += (
                ranks[left_ids + offsets] == ranks[right_ids + offsets]
            ).astype(np.int64) << level
        n_matched = n_periods * PERIOD
        left = self.samples[left_ids] + n_matched
        right = self.samples[right_ids] + n_matched
        return n_matched + self._compared(left, right, np.full(len(left_ids), PERIOD))


def _build_sparse_table(values: np.ndarray, max_range: int) -> np.ndarray:
    """Build a sparse table for range minimum queries of length up to ``max_range``.

    Row k holds the minimum of the 2^k values starting at each index.
    """
    minima = np.zeros((max_range.bit_length(), len(values)), np.int32)
    minima[0] = values
    for level, prev_row in enumerate(minima[:-1]):
        half = 1 << level
        np.minimum(prev_row[:-half], prev_row[half:], out=minima[level + 1, :-half])
    return minima
