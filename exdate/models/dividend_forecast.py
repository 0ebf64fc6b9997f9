"""Predict a cash dividend from the ticker's earlier corporate actions.

The baseline (``anchor``) is the median of recent payments, which is robust to data entry errors.
A log-scale regression then learns how much weight to give the latest payments, and how much
bonus shares dilute the next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.functions.numbers import clip_number
from exdate.functions.windows import PRECEDING_FRAME
from exdate.operators.actions import clamp_negative_amounts
from exdate.session import checkpoint

_RECENT_PAYMENTS = 6

# Log differences are clipped to this magnitude, roughly a factor of two.
_CLIP_LIMIT = 0.7


def _clip_difference(difference: str) -> str:
    return clip_number(difference, -_CLIP_LIMIT, _CLIP_LIMIT)


def forecast_dividends(actions: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on payments before ``train_cutoff`` and predict the rest, except each ticker's first."""
    payments = checkpoint(_build_payment_features(actions)).withColumn(
        "features", array_to_vector("features")
    )
    is_train = f"ex_date < DATE'{train_cutoff.isoformat()}'"
    train_df = payments.filter(is_train)
    forecast_df = payments.filter(f"NOT {is_train}")
    prediction_expr = "last_cash"
    if not train_df.isEmpty():
        forecast_df = (
            LinearRegression(regParam=0.02, solver="normal")
            .fit(train_df)
            .transform(forecast_df)
        )
        prediction_expr = f"exp(anchor + {_clip_difference('prediction')})"
    return forecast_df.selectExpr(
        "ticker",
        "ex_date",
        "actual_cash",
        "last_cash",
        f"{prediction_expr} AS predicted_cash",
    )


def _build_payment_features(actions: DataFrame) -> DataFrame:
    """Build one row per ticker and cash dividend ex-date, with features from earlier ex-dates only."""
    by_ex_date = "PARTITION BY ticker ORDER BY ex_date"
    recent_window = (
        f"{by_ex_date} ROWS BETWEEN {_RECENT_PAYMENTS} PRECEDING AND 1 PRECEDING"
    )
    median = "(recent[int(size(recent) / 2)] + recent[int((size(recent) - 1) / 2)]) / 2"
    differences = [
        "ln(last_cash) - anchor",
        "second_last - anchor",
        "long_run - anchor",
        "diluted_since_last",
        "diluted_since_recent",
    ]
    return (
        clamp_negative_amounts(actions.filter("ex_date IS NOT NULL"))
        .groupBy("ticker", "ex_date")
        .agg(
            *exprs(
                "max(cash_per_10) AS actual_cash",
                "log1p(max(shares_per_10) / 10) AS issue",
            )
        )
        .selectExpr(
            "*",
            f"coalesce(sum(issue) OVER ({by_ex_date} {PRECEDING_FRAME}), 0D) AS diluted",
        )
        .filter("actual_cash > 0")
        .selectExpr(
            "*",
            f"lag(actual_cash) OVER ({by_ex_date}) AS last_cash",
            f"lag(ln(actual_cash), 2) OVER ({by_ex_date}) AS second_last",
            f"avg(ln(actual_cash)) OVER ({by_ex_date} {PRECEDING_FRAME}) AS long_run",
            f"sort_array(collect_list(ln(actual_cash)) OVER ({recent_window})) AS recent",
            f"diluted - lag(diluted) OVER ({by_ex_date}) AS diluted_since_last",
            f"diluted - avg(diluted) OVER ({recent_window}) AS diluted_since_recent",
        )
        .filter("last_cash IS NOT NULL")
        .selectExpr("*", f"{median} AS anchor")
        .selectExpr(
            "ticker",
            "ex_date",
            "actual_cash",
            "last_cash",
            "anchor",
            f"array({', '.join(map(_clip_difference, differences))}) AS features",
            f"{_clip_difference('ln(actual_cash) - anchor')} AS label",
        )
    )
