"""Pairwise return correlations for tickers that appear in the same user list."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.models.vectors import MIN_DAYS, build_return_series, to_matrix
from exdate.operators.skew import TILE, hash_salt, pair_tiles, salted_join
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Below this fraction of the sum of squares, one-pass variance suffers catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-4


def list_pair_correlations(
    adjusted: DataFrame,
    lists: DataFrame,
    min_days: int = MIN_DAYS,
    tile_size: int = 500,
) -> DataFrame:
    """Compute the correlation of each ticker pair in a list, over days where both have a return.

    Each ticker's history is shuffled per list rather than per pair, and correlations are computed
    by matrix multiplication. Lists longer than ``tile_size`` are tiled across multiple tasks.
    """
    members = lists.select("list_id", "ticker").distinct()
    tiles = pair_tiles(members, ["list_id"], "ticker", tile_size)

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_days)

    return (
        salted_join(
            tiles,
            build_return_series(adjusted, min_days),
            ["ticker"],
            hash_salt("list_id"),
        )
        .groupBy("list_id", *TILE)
        .applyInPandas(
            correlate, "one STRING, other STRING, n_days BIGINT, pearson DOUBLE"
        )
        .groupBy(
            *exprs("least(one, other) AS ticker_a", "greatest(one, other) AS ticker_b")
        )
        .agg(
            *exprs(
                "count(*) AS n_lists",
                "max(n_days) AS n_days",
                "max(pearson) AS correlation",
            )
        )
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    calendar = np.unique(np.concatenate(tile["days"].to_numpy()))
    returns = to_matrix(tile["days"], tile["moves"], calendar, np.nan)
    left = np.flatnonzero(tile["part"] == tile["low_part"])
    right = np.flatnonzero(tile["part"] == tile["high_part"])
    n_days, pearson = _pairwise_pearson(returns[left], returns[right], min_days)
    has_min_days = n_days >= min_days
    rows, columns = np.nonzero(
        np.triu(has_min_days, 1) if np.array_equal(left, right) else has_min_days
    )
    tickers = tile["ticker"].to_numpy()
    return pd.DataFrame(
        {
            "one": tickers[left[rows]],
            "other": tickers[right[columns]],
            "n_days": n_days[rows, columns].astype(np.int64),
            "pearson": pearson[rows, columns],
        }
    )


def _pairwise_pearson(
    x: np.ndarray, y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and correlations between rows of ``x`` and ``y``, ignoring NaNs."""
    mask_x = np.isfinite(x).astype(float)
    mask_y = np.isfinite(y).astype(float)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    n_days = mask_x @ mask_y.T
    sum_x, sum_y = x0 @ mask_y.T, mask_x @ y0.T
    sum_sq_x = x0**2 @ mask_y.T
    sum_sq_y = mask_x @ (y0**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        pearson = (x0 @ y0.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_stable = (sq_dev_x > _CONDITIONING_THRESHOLD * sum_sq_x) & (
        sq_dev_y > _CONDITIONING_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(~is_stable & (n_days >= min_days)):
        overlap = np.stack([x[row], y[column]])[:, mask_x[row] * mask_y[column] > 0]
        pearson[row, column] = (
            np.corrcoef(overlap)[0, 1] if np.ptp(overlap, 1).all() else np.nan
        )
    return n_days, np.clip(pearson, -1, 1)
