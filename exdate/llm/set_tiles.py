"""One tile of a set similarity join: the sets of two blocks that meet in some list.

The lists are scanned here, so pairs never become rows. A pair that meets in many lists is verified
once, on bitmaps of just those shingles that the tile's sets share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exdate.llm.arrays import portions, concat_ranges
from exdate.session import register_module_by_value

register_module_by_value(__name__)

_MAX_BATCH_ITEMS = 1 << 20


def tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Every link between sets of different ``root``, with its exact similarity."""
    one, other, similarity = _find_verified_pairs(tile, percent)
    return _to_edge_table(tile, one, other).append_column("similarity", [similarity])


def tile_forest(tile: pa.Table, percent: int) -> pa.Table:
    """At most one edge per set, which together connect what all of ``tile_links`` would."""
    one, other, _ = _find_verified_pairs(tile, percent)
    roots = np.arange(len(tile))
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        apart = roots[one] != roots[other]
        one = roots[one[apart]]
        other = roots[other[apart]]
    hanging = (roots != np.arange(len(tile))).nonzero()[0]
    return _to_edge_table(tile, hanging, roots[hanging])


def _to_edge_table(tile: pa.Table, one: np.ndarray, other: np.ndarray) -> pa.Table:
    ends = tile["set_id"].to_numpy()[np.array([one, other])]
    return pa.table({"low": ends.min(axis=0), "high": ends.max(axis=0)})


def _find_verified_pairs(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    roots = tile["root"].to_numpy()
    sizes = tile["size"].to_numpy()
    one, other = _find_candidate_pairs(tile)
    apart = roots[one] != roots[other]
    one, other = one[apart], other[apart]
    common = _intersection_sizes(tile["shared"].combine_chunks(), one, other)
    either = sizes[one] + sizes[other] - common
    linked = 100 * common >= percent * either
    return one[linked], other[linked], (common / either)[linked]


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The pairs across the two blocks that are in a list which at least one of them scans."""
    postings = tile["lists"].combine_chunks()
    blocks = tile["block"].to_numpy()
    lists, scans = postings.flatten().flatten()
    owners = pc.list_parent_indices(postings).to_numpy()
    scans = np.asarray(scans)
    # Each list has two stretches: the entries that scan it, and then the others.
    heads = 2 * lists.dictionary_encode().indices.to_numpy().astype(np.int64)
    probes, listed = (
        (blocks[owners] == end).nonzero()[0] for end in (blocks.min(), blocks.max())
    )
    stretches = (heads + ~scans)[listed]
    members = owners[listed[np.argsort(stretches)]]
    stretches = np.sort(stretches)
    starts = np.searchsorted(stretches, heads[probes])
    lengths = np.searchsorted(stretches, (heads + scans)[probes], side="right") - starts

    met = np.zeros(len(tile) ** 2, bool)
    for first, stop in portions(lengths, _MAX_BATCH_ITEMS):
        rows = np.repeat(owners[probes[first:stop]] * len(tile), lengths[first:stop])
        met[rows + members[concat_ranges(starts[first:stop], lengths[first:stop])]] = (
            True
        )
    met = met.reshape(len(tile), -1)
    return np.triu(met | met.T, 1).nonzero()


def _intersection_sizes(
    sets: pa.Array, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingles) > 1
    kept = is_shared[shingles]
    owners = pc.list_parent_indices(sets).to_numpy()
    bits = np.cumsum(is_shared)[shingles[kept]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (owners[kept], bits >> 6), 1 << (bits & 63).view(np.uint64)
    )

    common = np.zeros(len(one), np.int64)
    step = _MAX_BATCH_ITEMS // bitmaps.shape[1] + 1
    for start in range(0, len(one), step):
        both = bitmaps[one[start : start + step]] & bitmaps[other[start : start + step]]
        common[start : start + step] = np.bitwise_count(both).sum(axis=1)
    return common
