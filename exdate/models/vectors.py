"""True return vectors, one row per ticker, for models that compare full histories."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.operators.adjust import usable_bars
from exdate.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

MIN_DAYS = 30


@dataclass(frozen=True)
class ReturnVectors:
    """Rows of ``ticker``, ``n_days`` and a unit ``vector`` with one entry per date in ``days``."""

    rows: DataFrame
    days: np.ndarray
    count: int


def build_return_series(adjusted: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Collect each ticker's usable epoch ``days`` and their returns (``moves``).

    Both arrays are bounded by the length of the calendar.
    """
    point = "struct(unix_date(trade_date) AS day, adj_factor - 1 AS move)"
    return (
        usable_bars(adjusted)
        .groupBy("ticker")
        .agg(*exprs("count(*) AS n_days", f"collect_list({point}) AS points"))
        .where(f"n_days >= {min_days}")
        .selectExpr("ticker", "n_days", "points.day AS days", "points.move AS moves")
    )


def to_matrix(
    days: pd.Series, returns: pd.Series, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day of the sorted ``calendar``."""
    matrix = np.full((len(days), len(calendar)), fill_value)
    for row, row_days, row_returns in zip(matrix, days, returns, strict=True):
        row[np.searchsorted(calendar, row_days)] = row_returns
    return matrix


def build_unit_vectors(adjusted: DataFrame) -> ReturnVectors:
    """Build L2-normalised return vectors, filling missing days with 0 and skipping all-zero series."""
    series = checkpoint(
        build_return_series(adjusted).where("exists(moves, move -> move != 0)")
    )
    days, n_tickers = (
        series.selectExpr("posexplode(days) AS (place, day)")
        .selectExpr("sort_array(collect_set(day))", "count_if(place = 0)")
        .first()
    )
    calendar = np.array(days, dtype=np.int32)

    def normalise_returns(days: pd.Series, returns: pd.Series) -> pd.Series:
        matrix = to_matrix(days, returns, calendar, 0.0)
        return pd.Series(list(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))

    vector = F.pandas_udf(normalise_returns, "array<double>")("days", "moves")
    return ReturnVectors(
        series.select("ticker", "n_days", vector.alias("vector")), calendar, n_tickers
    )
