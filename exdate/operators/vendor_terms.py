"""Infer vendor adjustment terms: between actions, the adjusted close is linear in the raw close.

A line with a given slope can fit all points within the rounding tolerance if and only if that slope
is feasible for every pair of points. Each additional bar therefore narrows the interval of feasible
slopes, and a period ends just before the interval becomes empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Half a cent, plus a small margin so that prices exactly on the boundary still fit.
ROUNDING_TOLERANCE = 0.00501

_PERIOD_SCHEMA = (
    "ticker STRING, first_date DATE, last_date DATE, n_bars BIGINT, n_false_alarms BIGINT, "
    "multiplier DOUBLE, cash_offset DOUBLE"
)
_BAR_BATCH_SIZE = 48


def recover_terms(
    flagged: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Segment each ticker's bars with positive raw and adjusted closes into maximal linear periods.

    In each period, ``multiplier * close_price + cash_offset`` is within ``tolerance`` of
    ``hfq_close``. The offset is 0 if a multiplier alone fits. ``n_false_alarms`` counts detections
    after the period's first day. Each breakpoint depends on the previous one, so a ticker's bars
    are processed sequentially in one task. The trading calendar bounds the group size, and the
    audit has already partitioned the bars by ticker.
    """

    def fit_ticker_periods(bars: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_fit_periods(bars.sort_by("trade_date"), tolerance))
        )

    return (
        flagged.filter("close_price > 0 AND hfq_close > 0")
        .select("ticker", "trade_date", "close_price", "hfq_close", "detected")
        .groupBy("ticker")
        .applyInArrow(fit_ticker_periods, _PERIOD_SCHEMA)
    )


def _fit_periods(bars: pa.Table, tolerance: float) -> Iterator[dict]:
    points = np.array([bars["close_price"].to_numpy(), bars["hfq_close"].to_numpy()])
    dates = bars["trade_date"]
    detected = bars["detected"].to_numpy()
    start = 0
    while start < len(bars):
        with np.errstate(all="ignore"):
            n_bars, slope_bounds = _longest_fit(points[:, start:], tolerance)
            multiplier, offset = _fit_line(
                *points[:, start : start + n_bars], slope_bounds, tolerance
            )
        yield {
            "ticker": bars["ticker"][0].as_py(),
            "first_date": dates[start].as_py(),
            "last_date": dates[start + n_bars - 1].as_py(),
            "n_bars": n_bars,
            "n_false_alarms": int(detected[start + 1 : start + n_bars].sum()),
            "multiplier": multiplier,
            "cash_offset": offset,
        }
        start += n_bars


def _longest_fit(
    points: np.ndarray, tolerance: float
) -> tuple[int, tuple[float, float]]:
    """Return the length of the longest prefix that one line fits, and its feasible slope bounds."""
    low = -np.inf
    high = np.inf
    extreme_points = points[:, :0]
    for start in range(0, points.shape[1], _BAR_BATCH_SIZE):
        batch = points[:, start : start + _BAR_BATCH_SIZE]
        candidates = np.hstack([extreme_points, batch])
        is_earlier = np.tri(
            batch.shape[1], candidates.shape[1], extreme_points.shape[1], bool
        )
        dx, dy = batch[:, :, None] - candidates[:, None, :]
        dx, dy = np.abs(dx), np.where(dx < 0, -dy, dy)
        lows = np.fmax.reduce(
            (dy - 2 * tolerance) / dx, axis=1, where=is_earlier, initial=low
        )
        highs = np.fmin.reduce(
            (dy + 2 * tolerance) / dx, axis=1, where=is_earlier, initial=high
        )
        lows = np.maximum.accumulate(lows)
        highs = np.minimum.accumulate(highs)
        n_feasible = int(((lows <= highs) & (lows < np.inf) & (highs > -np.inf)).sum())
        if n_feasible:
            low = lows[n_feasible - 1]
            high = highs[n_feasible - 1]
        if n_feasible < _BAR_BATCH_SIZE:
            return start + n_feasible, (low, high)
        extreme_points = _find_extreme_points(candidates, low, high)
    return points.shape[1], (low, high)


def _find_extreme_points(points: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return the points that may have the largest or smallest residual for a feasible slope.

    A point is dominated if another is more extreme at both slope bounds. Pruning dominated points
    avoids a quadratic number of comparisons in periods that span decades.
    """
    raw, adjusted = points
    residuals_low, residuals_high = (
        adjusted - (s if np.isfinite(s) else 0) * raw for s in (low, high)
    )
    order = np.argsort(residuals_low)
    extreme_indices = []
    for sign, indices in ((1, order), (-1, order[::-1])):
        residuals = sign * residuals_high[indices]
        extreme_indices.append(
            indices[
                residuals < np.append(np.inf, np.minimum.accumulate(residuals)[:-1])
            ]
        )
    return points[:, np.concatenate(extreme_indices)]


def _fit_line(
    raw: np.ndarray,
    adjusted: np.ndarray,
    slope_bounds: tuple[float, float],
    tolerance: float,
) -> tuple[float, float]:
    """Fit a line and return its multiplier and offset, preferring a zero offset if it fits."""

    def fit_intercept(slope: float) -> tuple[float, float]:
        residuals = adjusted - slope * raw
        return slope, residuals.min() / 2 + residuals.max() / 2

    def clipped_max_error(line: tuple[float, float]) -> float:
        error = np.abs(line[0] * raw + line[1] - adjusted).max()
        return max(error, tolerance * 1.001) if np.isfinite(error) else np.inf

    ratio = (
        ((adjusted - tolerance) / raw).max() + ((adjusted + tolerance) / raw).min()
    ) / 2
    return min(
        [(ratio, 0.0), fit_intercept(sum(slope_bounds) / 2), fit_intercept(0.0)],
        key=clipped_max_error,
    )
