"""Approximate nearest neighbour search on return vectors, using a hierarchical inverted file index.

Tickers are hash-sampled into nested layers, each many times larger than the previous one, with the
last containing all tickers. The search runs layer by layer: each ticker probes only the cells of
its neighbours from the previous layer, where a neighbour's cell holds the tickers that ranked it
nearest. Dense regions therefore get more cells, and nothing is broadcast or collected.

A vector dominated by one extreme return has few similar vectors, so it is also indexed in, and
probes, a cell keyed by the day of that return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData

from exdate.functions.expressions import exprs
from exdate.functions.numbers import double
from exdate.models.vectors import ReturnVectors
from exdate.operators.skew import join_aggregates
from exdate.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

# A day dominates a unit vector when its entry has at least this magnitude.
_DOMINANT_ENTRY = 0.35

# Deterministic, uniformly distributed value in [0, 1) for each ticker.
_SAMPLING_KEY = f"shiftrightunsigned(xxhash64(ticker), 11) / {double(2**53)}"

_PEER_SCHEMA = "ticker STRING, peer STRING, similarity DOUBLE, closeness DOUBLE"


def similar_tickers(
    vectors: ReturnVectors,
    n_peers: int = 5,
    cell_size: int = 32,
    n_probes: int = 6,
    tile_size: int = 2000,
) -> DataFrame:
    """Return each ticker's ``n_peers`` most similar tickers, probing ``n_probes`` cells per layer.

    Cells are searched exhaustively. Those larger than ``tile_size`` are tiled across multiple tasks.
    """
    vectors_df = checkpoint(
        vectors.rows.selectExpr("ticker", "vector", f"{_SAMPLING_KEY} AS lot")
    )
    # Fetch one extra neighbour because each ticker matches itself.
    top_k = max(n_probes, n_peers + 1)

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_neighbours(
            tile[tile["searches"]], tile[tile["resides"]], top_k
        )

    neighbours = vectors_df.sparkSession.createDataFrame([], _PEER_SCHEMA)
    for threshold in _layer_thresholds(vectors_df, vectors.count, cell_size, top_k):
        tiles = _group_into_tiles(
            _assign_cells(vectors_df, neighbours, threshold, n_probes), tile_size
        )
        # Keep the previous layer's neighbours so a ticker in a sparse cell still gets enough peers.
        candidates = tiles.applyInPandas(search_tile, _PEER_SCHEMA).unionByName(
            neighbours.drop("place")
        )
        neighbours = checkpoint(_rank_candidates(candidates, "closeness", top_k))
    return _rank_candidates(
        neighbours.where("ticker != peer"), "similarity", n_peers
    ).drop("closeness")


def _layer_thresholds(
    vectors_df: DataFrame, n_tickers: int, cell_size: int, top_k: int
) -> list[float]:
    """Return each layer's maximum sampling key, top layer first; it has at least ``top_k`` tickers."""
    smallest_keys = vectors_df.select("lot").orderBy("lot").limit(top_k)
    (min_threshold,) = smallest_keys.selectExpr("nvl(max(lot), 1)").first()
    thresholds = [1.0]
    while thresholds[0] * n_tickers > cell_size and thresholds[0] > min_threshold:
        thresholds.insert(0, max(thresholds[0] / cell_size, min_threshold))
    return thresholds


def _assign_cells(
    vectors_df: DataFrame, neighbours: DataFrame, threshold: float, n_probes: int
) -> DataFrame:
    """Return one row per ticker and probed ``cell``, with ``at_home`` set if it is indexed there."""
    nearest = (
        f"slice(sort_array(collect_list(struct(-closeness, peer))).peer, 1, {n_probes})"
    )
    probe_lists = neighbours.groupBy("ticker").agg(*exprs(f"{nearest} AS nearest"))
    peak = "array_max(transform(vector, (move, day) -> struct(abs(move) AS size, day AS day)))"
    use_day_cell = f"{threshold == 1} AND peak.size >= {double(_DOMINANT_ENTRY)}"
    cells = f"""concat(
        transform(nvl(nearest, array('')), (peer, i) -> struct('near ' || peer, i = 0)),
        if({use_day_cell}, array(struct('day ' || peak.day, true)), array()))"""
    return (
        vectors_df.join(probe_lists, "ticker", "left")
        .selectExpr("*", f"{peak} AS peak")
        .selectExpr("ticker", "vector", "lot", f"inline({cells}) AS (cell, is_own)")
        .selectExpr(
            "* EXCEPT (is_own)", f"is_own AND lot <= {double(threshold)} AS at_home"
        )
    )


def _group_into_tiles(assignments: DataFrame, tile_size: int) -> GroupedData:
    """Split each cell into tiles so that every pair of query and indexed vectors shares a tile."""
    grid_shapes = assignments.groupBy("cell").agg(
        *exprs(
            f"int(ceil(count(*) / {tile_size})) AS n_rows",
            f"int(ceil(count_if(at_home) / {tile_size})) AS n_columns",
        )
    )
    row_tiles = (
        "transform(sequence(0, n_columns - 1), j -> struct(own_row AS i, j AS j))"
    )
    column_tiles = (
        "transform(sequence(0, n_rows - 1), i -> struct(i AS i, own_column AS j))"
    )
    return (
        join_aggregates(assignments, grid_shapes.where("n_columns > 0"), ["cell"])
        .selectExpr(
            "*",
            "int(pmod(xxhash64(ticker, 'row'), n_rows)) AS own_row",
            "int(pmod(xxhash64(ticker, 'column'), n_columns)) AS own_column",
        )
        .selectExpr(
            "*",
            f"inline(if(at_home, array_union({row_tiles}, {column_tiles}), {row_tiles}))",
        )
        .selectExpr(
            "cell",
            "i",
            "j",
            "ticker",
            "vector",
            "lot",
            "i = own_row AS searches",
            "at_home AND j = own_column AS resides",
        )
        .groupBy("cell", "i", "j")
    )


def _find_nearest_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    """Return up to ``top_k`` nearest candidates for each query vector."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    similarity = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
    # Break ties differently per ticker to spread identical vectors across cells and avoid skew.
    jitter = (
        np.subtract.outer(queries["lot"].to_numpy(), candidates["lot"].to_numpy())
        * 2**30
    )
    scores = similarity + jitter % 1 * 1e-9
    k = min(top_k, len(candidates))
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return pd.DataFrame(
        {
            "ticker": queries["ticker"].to_numpy().repeat(k),
            "peer": candidates["ticker"].to_numpy()[nearest].ravel(),
            "similarity": np.take_along_axis(similarity, nearest, axis=1).ravel(),
            "closeness": np.take_along_axis(scores, nearest, axis=1).ravel(),
        }
    )


def _rank_candidates(candidates: DataFrame, score_column: str, top_k: int) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY ticker ORDER BY {score_column} DESC, peer)"
    return (
        candidates.repartition("ticker")
        .groupBy("ticker", "peer")
        .agg(*exprs("max(similarity) AS similarity", "max(closeness) AS closeness"))
        .selectExpr("ticker", f"{rank} AS place", "peer", "similarity", "closeness")
        .where(f"place <= {top_k}")
    )
