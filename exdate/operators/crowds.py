"""Aggregate links within large groups of near-duplicate series without materializing all pairs.

Duplicates with different gaps do not collapse into one family, and nearly every pair of them is
linked. Each such candidate group is split into tiles. A task compares one tile in memory and
returns only each family's totals and the few edges needed for a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs, named_exprs
from exdate.operators.graph import find_component_roots
from exdate.operators.skew import TILE, join_aggregates, pair_tiles
from exdate.session import checkpoint, register_module_by_value

register_module_by_value(__name__)


def label_candidate_groups(families: DataFrame, min_days: int) -> DataFrame | None:
    """Assign a group ID (``crowd``) to each ``head`` connected to others by frequent bars.

    Return None if no family has at least ``min_days`` frequent bars.

    Prefix filtering skips each family's ``min_days - 1`` most frequent bars. Every link must
    include a less frequent bar, so no link is lost, and a placeholder value shared by half the
    market does not create a group.
    """
    candidates = families.where(f"size(popular) >= {min_days}")
    if candidates.isEmpty():
        return None
    blocking_keys = f"array_distinct(slice(popular, 1, size(popular) - {min_days - 1}))"
    entries = candidates.selectExpr(
        "head AS high", f"explode({blocking_keys}) AS holders"
    )
    hubs = entries.groupBy("holders").agg(*exprs("min(high) AS low"))
    edges = (
        join_aggregates(entries, hubs, ["holders"])
        .where("low < high")
        .select("low", "high")
    )
    roots = find_component_roots(checkpoint(edges.distinct()))
    return roots.selectExpr(
        "explode(array(node, root)) AS head", "root AS crowd"
    ).distinct()


def compare_within_groups(
    families: DataFrame, min_days: int, tile_size: int
) -> DataFrame:
    """Compare families within each candidate group, returning a row per tile and linked family."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return _compare_tile(tile, min_days)

    schema = "head STRING, n_others BIGINT, neighbours ARRAY<STRING>, days ARRAY<INT>"
    return (
        pair_tiles(families, ["crowd"], "head", tile_size)
        .selectExpr(
            "crowd",
            *TILE,
            "part",
            "other_part",
            "head",
            "n_members",
            "transform(shared, bar -> unix_date(bar.trade_date)) AS days",
            "shared.close_price AS closes",
            "shared.volume_lots AS volumes",
        )
        .groupBy("crowd", *TILE)
        .applyInPandas(compare, schema)
        .withColumns(
            named_exprs(days="transform(days, day -> date_from_unix_date(day))")
        )
    )


def _encode_bars(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's days and a family-by-day matrix of (close, volume) codes, 0 if missing."""
    calendar, columns = np.unique(
        np.concatenate(tile["days"].to_numpy()), return_inverse=True
    )
    close_ids, _ = pd.factorize(np.concatenate(tile["closes"].to_numpy()))
    volume_ids, _ = pd.factorize(np.concatenate(tile["volumes"].to_numpy()))
    codes = np.zeros((len(tile), len(calendar)), np.int32)
    rows = np.arange(len(tile)).repeat(tile["days"].map(len))
    codes[rows, columns] = pd.factorize(close_ids * len(volume_ids) + volume_ids)[0] + 1
    return calendar, codes


def _compare_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    calendar, codes = _encode_bars(tile)
    heads = tile["head"].to_numpy()
    sizes = tile["n_members"].to_numpy()
    component_ids = np.arange(len(tile))
    links = []
    for other_part, rows in tile.groupby("other_part").indices.items():
        candidates = np.flatnonzero(tile["part"] == other_part)
        candidate_codes = np.where(codes[candidates] > 0, codes[candidates], -1)
        for row in rows:
            matches = candidate_codes == codes[row]
            is_linked = (matches.sum(axis=1) >= min_days) & (candidates != row)
            linked_rows = candidates[is_linked]
            if linked_rows.size:
                merged_ids = np.setdiff1d(
                    component_ids[linked_rows], component_ids[row]
                )
                component_ids[np.isin(component_ids, merged_ids)] = component_ids[row]
                days = calendar[matches[is_linked].any(axis=0)]
                links.append(
                    (heads[row], sizes[linked_rows].sum(), heads[merged_ids], days)
                )
    return pd.DataFrame(links, columns=["head", "n_others", "neighbours", "days"])
