"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Random projections recursively partition the table into cells small enough for one task. A forest
with a target leaf size is then built for each cell. A query is routed to its most promising cells,
probes leaves in the order given by the forest's shared priority queue, and ranks the candidates
exactly. The numbers of cells and leaves to probe are tuned against brute-force search.

Each row belongs to exactly one cell, so it is stored and compared once. Trees are never collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.llm.frames import adaptive_join, materialize, shuffle_partitions
from exdate.llm.sql_text import uniform
from exdate.llm.vector_cells import (
    MATCH_SCHEMA,
    route_to_subcells,
    examine,
    build_forest,
    search,
    split_cell,
)
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Number of sampled queries searched by brute force to measure recall.
TRIAL_QUERIES = 200
# Cells that receive more rows or queries than this are processed in multiple tiles.
TILE_ROWS = 2048

# Maximum split depth per pass over the table, and rows sampled per resulting subcell.
_LEVELS_PER_PASS, _SAMPLE_PER_PART = 8, 64
_ROUTED_COLUMNS = ["vec_id", "vector", "draw", "cell", "cost"]
_CELL_SCHEMA = "cell BIGINT, content BINARY"


@dataclass(frozen=True)
class VectorIndex:
    """Partitioning trees per pass (``splits``), forests per cell (``cells``) and search parameters.

    A query probes ``n_leaves`` leaves in each of up to ``n_cells`` cells whose routing cost is at
    most ``reach``.
    """

    splits: list[DataFrame]
    cells: DataFrame
    k: int
    n_cells: int
    n_leaves: int
    reach: float


def build_index(
    df: DataFrame,
    k: int = 5,
    trees: int = 8,
    target_recall: float = 0.98,
    leaf_rows: int = 32,
    cell_rows: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Index ``vec_id`` and ``embedding``, tuned to reach ``target_recall`` on sampled queries.

    Rows are skipped if their id is null or their vector is null, all zeros or contains a null or
    non-finite value. Vectors of different dimensions have no cosine similarity and never match.
    Rows are deduplicated, and other columns are ignored.
    """
    df = materialize(_drop_excess_duplicates(_filter_valid_vectors(df), k))
    splits = []
    trial_queries = materialize(
        df.orderBy("draw").limit(TRIAL_QUERIES).dropDuplicates(["vec_id"])
    )
    while (
        split_trees := _split_oversized_cells(df, cell_rows, seed + len(splits))
    ) is not None:
        splits.append(split_trees)
        df = _descend_trees(df, split_trees, 1)
    leaf_rows = max(leaf_rows, 2 * (k + 1))
    cells = materialize(
        df.repartition(shuffle_partitions(df), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: build_forest(cell, trees, leaf_rows, seed), _CELL_SCHEMA
        )
    )
    exact_matches = _apply_per_cell(
        _route_queries(trial_queries, splits, None),
        cells,
        partial(examine, k=k),
        MATCH_SCHEMA,
    )
    return VectorIndex(
        splits,
        cells,
        k,
        *_tune_search_params(_top_k_matches(exact_matches, k).toArrow(), target_recall),
    )


def nearest_neighbours(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity, ties are broken by the smaller id, and a query never
    matches its own id. Duplicate ids count once, with their best score. Queries are filtered by the
    same validity rules as indexed rows. ``n_compared`` is the number of candidates compared with
    the query.
    """
    routed = _route_queries(
        materialize(_filter_valid_vectors(queries)), index.splits, index.n_cells
    )
    search_tile = partial(search, k=index.k, n_leaves=index.n_leaves)
    matches = _apply_per_cell(
        routed.filter(f"cost <= {index.reach}D"), index.cells, search_tile, MATCH_SCHEMA
    )
    return _top_k_matches(matches, index.k).drop("cell_rank", "cost", "effort")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep distinct valid rows and assign each an initial cell by vector dimension."""
    is_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .distinct()
        .selectExpr("*", f"{uniform('vec_id', 'vector')} AS draw")
        .selectExpr("*", "bigint(size(vector)) AS cell", "0D AS cost")
    )


def _drop_excess_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per vector; duplicates tie, so no others can rank in a top k."""
    ranked = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY vector ORDER BY vec_id) AS copy"
    )
    return ranked.filter(f"copy <= {k + 1}").drop("copy")


def _split_oversized_cells(
    df: DataFrame, cell_rows: int, seed: int
) -> DataFrame | None:
    """Build a partitioning tree for each cell over ``cell_rows``, or return None if all cells fit.

    The tree depth targets subcells slightly below the limit.
    """
    depth_expr = f"int(least(ceil(log2(1.25 * count / {cell_rows})), {_LEVELS_PER_PASS})) AS depth"
    cell_sizes = df.groupBy("cell").count()
    oversized_cells = materialize(
        cell_sizes.filter(f"count > {cell_rows}").selectExpr("*", depth_expr)
    )
    if oversized_cells.isEmpty():
        return None
    return materialize(
        adaptive_join(df, oversized_cells, "cell", "draw")
        .filter(
            f"{uniform(str(seed), 'draw')} * count < shiftleft({_SAMPLE_PER_PART}, depth)"
        )
        .groupBy("cell")
        .applyInArrow(lambda sample: split_cell(sample, seed), _CELL_SCHEMA)
    )


def _descend_trees(
    df: DataFrame, trees: DataFrame, max_subcells: int | None
) -> DataFrame:
    def route_tile(tile: pa.Table, splits: pa.Table) -> pa.Table:
        return route_to_subcells(tile.select(_ROUTED_COLUMNS), splits, max_subcells)

    return materialize(
        _apply_per_cell(
            df, trees, route_tile, df.select(*_ROUTED_COLUMNS).schema.simpleString()
        )
    )


def _route_queries(
    queries: DataFrame, splits: list[DataFrame], n_cells: int | None
) -> DataFrame:
    """Route each query to its ``n_cells`` lowest-cost cells (all if None), adding ``cell_rank``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY vec_id, draw ORDER BY cost, cell) AS cell_rank"
    )
    routed = queries.selectExpr("*", "1 AS cell_rank")
    for trees in splits:
        ranked = _descend_trees(routed, trees, n_cells).selectExpr("*", rank_expr)
        routed = materialize(
            ranked.filter(f"cell_rank <= {n_cells}" if n_cells else "true")
        )
    return routed


def _apply_per_cell(
    df: DataFrame,
    cells: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Salt ``df`` into tiles per cell; apply ``func`` to each and its ``cells`` row, if any."""
    tile_counts = materialize(
        df.groupBy("cell").agg(*exprs(f"ceil(count(*) / {TILE_ROWS}) n_tiles"))
    )
    salted_rows = adaptive_join(df, tile_counts, "cell", "draw").selectExpr(
        "*", "pmod(hash(draw), n_tiles) AS tile"
    )
    replicated_cells = adaptive_join(cells, tile_counts, "cell", "cell").selectExpr(
        "*", "explode(sequence(0L, n_tiles - 1)) AS tile"
    )
    left, right = (
        side.repartition(shuffle_partitions(df), "cell", "tile").groupBy("cell", "tile")
        for side in (salted_rows, replicated_cells)
    )
    return left.cogroup(right).applyInArrow(lambda tile, cell: func(tile, cell), schema)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    by_query = "PARTITION BY query_id"
    search_stat_exprs = [
        "min(cell_rank) AS cell_rank",
        "min(cost) AS cost",
        "sum(effort) AS effort",
    ]
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(*exprs("max(score) AS score", *search_stat_exprs))
        .selectExpr(
            "query_id",
            f"row_number() OVER ({by_query} ORDER BY score DESC, vec_id) AS rank",
            "* EXCEPT (query_id)",
            f"sum(effort) OVER ({by_query}) AS n_compared",
        )
        .filter(f"rank <= {k}")
    )


def _tune_search_params(
    ground_truth: pa.Table, target_recall: float
) -> tuple[int, int, float]:
    """Choose ``(n_cells, n_leaves, max_cost)`` to reach the recall with the fewest leaf probes."""
    cell_ranks = ground_truth["cell_rank"].to_numpy()
    leaf_probes = ground_truth["effort"].to_numpy()

    def estimate_probes(n_cells: int) -> tuple[float, int, float]:
        required_leaves = np.where(cell_ranks <= n_cells, leaf_probes, np.inf)
        n_leaves = np.quantile(required_leaves, target_recall, method="higher")
        return n_cells * n_leaves, n_cells, n_leaves

    _, n_cells, n_leaves = min(
        map(estimate_probes, np.unique(cell_ranks)), default=(1, 1, 1)
    )
    max_cost = ground_truth["cost"].to_numpy()[cell_ranks <= n_cells].max(initial=0)
    return int(n_cells), int(n_leaves), float(max_cost)
