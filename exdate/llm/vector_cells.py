"""Per-cell operations for a nearest-neighbour index: splitting, forest building and search."""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exdate.llm.arrays import mix64
from exdate.llm.projection_forest import Forest
from exdate.session import register_module_by_value

register_module_by_value(__name__)

MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell_rank INT, cost DOUBLE, effort BIGINT"

# Well above the floating-point difference between a matrix product and a direct sum.
_ROUNDING_TOLERANCE = 1e-12
_QUERY_BATCH_SIZE = 32


def split_cell(sample: pa.Table, seed: int) -> pa.Table:
    """Fit a tree with ``depth`` levels to a sample of a cell's rows."""
    tree = Forest.fit(
        _jitter_unit_vectors(sample.sort_by("draw")),
        1,
        sample["depth"][0].as_py(),
        seed,
    )
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "content": [_serialize_arrays(tree.normals, tree.medians)],
        }
    )


def route_to_subcells(rows: pa.Table, splits: pa.Table, fanout: int | None) -> pa.Table:
    """Replicate each row to its ``fanout`` lowest-cost subcells if the cell was split."""
    if not len(splits):
        return rows
    costs = Forest(*_deserialize_arrays(splits)).costs(_jitter_unit_vectors(rows))
    subcells = np.argsort(costs, axis=1, kind="stable")[:, :fanout]
    row_indices = np.repeat(np.arange(len(rows)), subcells.shape[1])
    parent_hash = mix64(rows["cell"].to_numpy()[:1].view(np.uint64))
    updates = {
        "cell": mix64(parent_hash + subcells.ravel().astype(np.uint64) + 1).view(
            np.int64
        ),
        "cost": rows["cost"].to_numpy()[row_indices]
        + costs[row_indices, subcells.ravel()],
    }
    return pa.table(
        {name: rows[name].take(row_indices) for name in rows.column_names} | updates
    )


def build_forest(rows: pa.Table, n_trees: int, leaf_size: int, seed: int) -> pa.Table:
    """Fit a forest with at most ``leaf_size`` rows per leaf and serialize it with the rows."""
    rows = rows.sort_by("draw")
    points = _jitter_unit_vectors(rows)
    depth = max(math.ceil(math.log2(len(rows) / leaf_size)), 0)
    forest = Forest.fit(points, n_trees, depth, seed)
    arrays = (
        forest.normals,
        forest.medians,
        forest.leaves(points),
        rows["vec_id"].to_numpy(),
    )
    return pa.table(
        {
            "cell": rows["cell"][:1],
            "content": [_serialize_arrays(*arrays, _extract_vectors(rows))],
        }
    )


def search(queries: pa.Table, cell: pa.Table, k: int, n_leaves: int) -> pa.Table:
    """Return each query's top ``k`` matches from the leaves it probes.

    ``effort`` sums to the number of candidate rows in those leaves.
    """
    normals, medians, leaves, ids, vectors = _deserialize_arrays(cell)
    forest = Forest(normals, medians)
    query_vecs = _rescale_vectors(_extract_vectors(queries))
    cell_vecs = _rescale_vectors(vectors)
    probed_leaves = forest.walk(_normalize_rows(query_vecs), n_leaves)
    unit_vecs = _normalize_rows(cell_vecs)
    # Batch queries by their first leaf, since those tend to share most of their candidates.
    order = np.argsort(probed_leaves[:, 0])
    matches = []
    for batch in np.array_split(order, math.ceil(len(order) / _QUERY_BATCH_SIZE)):
        visited = np.zeros((medians.size, len(batch)), bool)
        visited[probed_leaves[batch].T, np.arange(len(batch))] = True
        candidates = visited.any(axis=1)[leaves].any(axis=1).nonzero()[0]
        is_candidate = visited[leaves[candidates]].any(axis=1).T
        approx_scores = np.where(
            is_candidate,
            _normalize_rows(query_vecs[batch]) @ unit_vecs[candidates].T,
            -np.inf,
        )
        i, j = _top_k_indices(
            approx_scores, queries["vec_id"].to_numpy()[batch], ids[candidates], k
        )
        effort = is_candidate.sum(axis=1)[i] * (np.diff(i, prepend=-1) > 0)
        matches.append(
            _score_matches(
                queries.take(batch[i]),
                ids[candidates[j]],
                cell_vecs[candidates[j]],
                effort,
            )
        )
    return pa.concat_tables(matches)


def examine(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Return each query's exact top ``k`` matches by brute force.

    ``effort`` is the number of leaves that must be probed to find each match.
    """
    normals, medians, leaves, ids, vectors = _deserialize_arrays(cell)
    query_vecs = _normalize_rows(_rescale_vectors(_extract_vectors(queries)))
    cell_vecs = _rescale_vectors(vectors)
    i, j = _top_k_indices(
        query_vecs @ _normalize_rows(cell_vecs).T, queries["vec_id"].to_numpy(), ids, k
    )
    costs = Forest(normals, medians).costs(query_vecs)
    leaf_ranks = np.argsort(np.argsort(costs, axis=1, kind="stable"), axis=1) + 1
    return _score_matches(
        queries.take(i),
        ids[j],
        cell_vecs[j],
        leaf_ranks[i[:, None], leaves[j]].min(axis=1),
    )


def _top_k_indices(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top ``k`` ids, keeping ties and excluding self-matches."""
    scores[query_ids[:, None] == ids] = -np.inf
    n_top = min(k + len(ids) - len(np.unique(ids)), len(ids))
    threshold = (
        np.maximum(np.partition(scores, -n_top, axis=1)[:, [-n_top]], -2)
        - _ROUNDING_TOLERANCE
    )
    return (scores >= threshold).nonzero()


def _score_matches(
    queries: pa.Table, ids: np.ndarray, match_vecs: np.ndarray, effort: np.ndarray
) -> pa.Table:
    """Compute exact cosine similarity per pair, so rounding does not depend on matrix position."""
    query_vecs = _rescale_vectors(
        pc.list_flatten(queries["vector"]).to_numpy().reshape(match_vecs.shape)
    )
    norm_products = np.sqrt((query_vecs * query_vecs).sum(axis=1)) * np.sqrt(
        (match_vecs * match_vecs).sum(axis=1)
    )
    pairs = {
        "query_id": queries["vec_id"],
        "vec_id": ids,
        "score": (query_vecs * match_vecs).sum(1) / norm_products,
    }
    probe_stats = {
        "cell_rank": queries["cell_rank"],
        "cost": queries["cost"],
        "effort": effort,
    }
    return pa.table(pairs | probe_stats)


def _extract_vectors(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so squaring cannot overflow."""
    matrix = vectors.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _jitter_unit_vectors(rows: pa.Table) -> np.ndarray:
    """Return unit vectors jittered by ``draw``, so vectors with the same direction can be split."""
    return _normalize_rows(_rescale_vectors(_extract_vectors(rows))) * (
        1 + 1e-6 * rows["draw"].to_numpy()[:, None]
    )


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(cell: pa.Table) -> list[np.ndarray]:
    with np.load(io.BytesIO(cell["content"][0].as_py())) as arrays:
        return list(arrays.values())
