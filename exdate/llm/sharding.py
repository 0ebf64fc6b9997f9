"""K-d tree sharding that produces shards of similar rows, balanced by size in bytes.

Each node is split at the byte-weighted median of its widest dimension. The medians of a whole
level are computed together by iterative histogram refinement, so the rows are scanned but never
sorted or shuffled, and only one row per node is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row

from exdate.functions.expressions import exprs
from exdate.llm.frames import materialize, number_rows_per_group, unpack_row
from exdate.llm.sql_text import nested_literal, uniform

_BINS = 512
# Stop refining a split once it is within this fraction of a shard of the median.
_PRECISION = 0.001
# Sort key: the split dimension, then the group hash, then the identity hash.
_KEY_COLUMNS = ("value", "kin", "own")
_SEARCH_RANGES_TYPE = (
    "ARRAY<STRUCT<axis: INT, goal: DOUBLE, below: BIGINT, low: ARRAY<DOUBLE>, "
    "high: ARRAY<DOUBLE>, open: INT>>"
)
_SPLITS_TYPE = "ARRAY<STRUCT<axis: INT, key: ARRAY<DOUBLE>>>"


@dataclass(frozen=True)
class _SearchRange:
    """Key range containing a node's median. ``goal`` is the target bytes left of the split."""

    axis: int
    goal: float
    below: int
    weight: int
    heaviest: int
    low: list[float]
    high: list[float]

    @property
    def open(self) -> int:
        """Index of the first key column that varies in this range, or the key length if none do."""
        return next(
            (i for i in range(len(_KEY_COLUMNS)) if self.low[i] < self.high[i]),
            len(_KEY_COLUMNS),
        )

    def is_settled(self, target_bytes: float, tolerance: float) -> bool:
        error = min(self.goal - self.below, self.below + self.weight - self.goal)
        if self.open == _KEY_COLUMNS.index("own"):
            return error <= max(tolerance * target_bytes, self.heaviest)
        return self.open == len(_KEY_COLUMNS) or error <= _PRECISION * target_bytes

    def cut(self) -> dict:
        """Return the axis and the right child's minimum key, using the bound nearest the median."""
        exclusive_high = [*self.high[:-1], math.nextafter(self.high[-1], math.inf)]
        split_at_low = self.goal - self.below < self.weight / 2
        return {"axis": self.axis, "key": self.low if split_at_low else exclusive_high}


def shard_by_kd_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str,
    identity: str,
    group: str | None = None,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a pseudo-random position in it, ``slot``.

    ``dimensions`` (numeric), ``size``, ``identity`` and ``group`` are SQL expressions. Nodes are
    split until the leaves reach ``target_bytes``, or the total size divided by ``shards`` if that
    is set. Dimension widths are normalized by their global range before they are compared.

    Rows with equal dimensions and ``group`` are co-located, unless that would move a split by more
    than one such row and more than ``tolerance`` of a shard. Rows that also share an ``identity``
    are always co-located. Null or NaN dimensions and null sizes are treated as 0. Rows are never
    split, so an oversized row overfills its shard and leaves adjacent shards smaller. Small inputs
    can leave shards empty. Other columns are preserved, and existing ``shard`` and ``slot``
    columns are overwritten.
    """
    clamped_dims = [
        f"least(greatest(nanvl(nvl(double({d}), 0), 0), -1E300), 1E300)"
        for d in dimensions
    ]
    keyed_df = df.selectExpr(
        "struct(*) AS row",
        f"array({', '.join(clamped_dims)}) AS point",
        f"greatest(bigint({size}), 0) AS weight",
        f"{uniform(group or identity)} AS kin",
        f"{uniform(identity)} AS own",
        "0 AS node",
    )
    points_df = materialize(keyed_df.drop("row"))
    extents = _collect_node_extents(points_df, len(dimensions))
    root = extents.get(0)
    total_bytes = root.weight if root else 0
    n_shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    # The range of shard IDs covered by each node in the current level.
    level = [range(n_shards)]
    while any(len(leaves) > 1 for leaves in level):
        if len(level) > 1:
            extents = _collect_node_extents(points_df, len(dimensions))
        ranges = {
            node: _initial_search_range(extent, root, len(level[node]))
            for node, extent in extents.items()
            if len(level[node]) > 1
        }
        splits = _find_median_splits(
            points_df, ranges, len(level), total_bytes / n_shards, tolerance
        )
        points_df = _assign_child_nodes(points_df, splits)
        keyed_df = _assign_child_nodes(keyed_df, splits)
        level = [half for leaves in level for half in _split_leaves(leaves)]
    shard_ids = nested_literal([leaves.start for leaves in level], "ARRAY<INT>")
    sharded_df = keyed_df.selectExpr(
        "row", "own", "kin", _pushdown_barrier(f"{shard_ids}[node]", "shard")
    )
    return unpack_row(
        number_rows_per_group(sharded_df, "shard", "own, kin", "slot"),
        shard="shard",
        slot="slot",
    )


def _split_leaves(leaves: range) -> tuple[range, range]:
    middle = math.ceil(len(leaves) / 2)
    return leaves[:middle], leaves[middle:]


def _extent_aggregates(columns: Sequence[str]) -> list:
    return exprs(
        "sum(weight) AS weight",
        "max(weight) AS heaviest",
        f"array({', '.join(f'min({column})' for column in columns)}) AS low",
        f"array({', '.join(f'max({column})' for column in columns)}) AS high",
    )


def _collect_node_extents(points_df: DataFrame, n_dimensions: int) -> dict[int, Row]:
    aggregates = _extent_aggregates([f"point[{axis}]" for axis in range(n_dimensions)])
    return {
        row.node: row for row in points_df.groupBy("node").agg(*aggregates).collect()
    }


def _initial_search_range(extent: Row, root: Row, n_leaves: int) -> _SearchRange:
    def normalized_width(axis: int) -> float:
        return (extent.high[axis] - extent.low[axis]) / (
            root.high[axis] - root.low[axis] or 1
        )

    axis = max(range(len(root.low)), key=normalized_width)
    target_left_bytes = (
        extent.weight * len(_split_leaves(range(n_leaves))[0]) / n_leaves
    )
    low = [extent.low[axis], 0.0, 0.0]
    high = [extent.high[axis], 1.0, 1.0]
    return _SearchRange(
        axis, target_left_bytes, 0, extent.weight, extent.heaviest, low, high
    )


def _find_median_splits(
    points_df: DataFrame,
    ranges: dict[int, _SearchRange],
    n_nodes: int,
    target_bytes: float,
    tolerance: float,
) -> str:
    """Narrow each search range until it converges, and return the splits as an array literal."""
    while pending := {
        n: r for n, r in ranges.items() if not r.is_settled(target_bytes, tolerance)
    }:
        ranges = ranges | _narrow_boxes(points_df, pending, n_nodes)
    return nested_literal(
        [ranges[n].cut() if n in ranges else None for n in range(n_nodes)], _SPLITS_TYPE
    )


def _narrow_boxes(
    points_df: DataFrame, ranges: dict[int, _SearchRange], n_nodes: int
) -> dict[int, _SearchRange]:
    """Narrow each search range to the histogram bin where the cumulative bytes reach ``goal``."""
    range_structs = [
        asdict(ranges[n]) | {"open": ranges[n].open} if n in ranges else None
        for n in range(n_nodes)
    ]
    in_range = " AND ".join(
        f"{k} BETWEEN box.low[{i}] AND box.high[{i}]"
        for i, k in enumerate(_KEY_COLUMNS)
    )
    start = "box.low[box.open]"
    fraction = f"(array({', '.join(_KEY_COLUMNS)})[box.open] - {start}) / (box.high[box.open] - {start})"
    bins_df = (
        points_df.selectExpr(
            "*",
            _pushdown_barrier(
                f"get({nested_literal(range_structs, _SEARCH_RANGES_TYPE)}, node)",
                "box",
            ),
        )
        .selectExpr("*", "get(point, box.axis) AS value")
        .filter(in_range)
        .groupBy(
            "node", "box.goal", "box.below", *exprs(f"int({fraction} * {_BINS}) AS bin")
        )
        .agg(*_extent_aggregates(_KEY_COLUMNS))
        .selectExpr(
            "*", "below + sum(weight) OVER (PARTITION BY node ORDER BY bin) AS reached"
        )
        .filter("reached - weight < goal AND goal <= reached")
    )
    return {
        b.node: _SearchRange(
            ranges[b.node].axis,
            b.goal,
            b.reached - b.weight,
            b.weight,
            b.heaviest,
            b.low,
            b.high,
        )
        for b in bins_df.collect()
    }


def _assign_child_nodes(points_df: DataFrame, splits: str) -> DataFrame:
    is_right_child = "array(get(point, cut.axis), kin, own) >= cut.key"
    return points_df.selectExpr("*", f"get({splits}, node) AS cut").selectExpr(
        "* EXCEPT (node, cut)",
        _pushdown_barrier(f"2 * node + if({is_right_child}, 1, 0)", "node"),
    )


def _pushdown_barrier(expr: str, alias: str) -> str:
    """Wrap ``expr`` in a generator to block pushdown, which would triple a filter at each level."""
    return f"explode(array({expr})) AS {alias}"
