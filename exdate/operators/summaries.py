"""Approximate statistics computed from mergeable sketches to avoid a global sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from exdate.functions.dates import period_labels
from exdate.functions.expressions import exprs
from exdate.functions.numbers import double
from exdate.operators.audit import TOLERANCE
from exdate.operators.bars import VENDOR_SERIES

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# A distinct-count sketch keeps 2**14 hashes (128 KB), for a standard error of 0.8%.
SKETCH_BITS = 14


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> str:
    probabilities = ", ".join(map(double, quantiles.values()))
    return f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"


def _alias_quantiles(quantiles: Mapping[str, float]) -> list[str]:
    return [f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)]


def return_quantiles(adjusted: DataFrame) -> DataFrame:
    """Summarize the distribution of true returns in percent, by month and overall."""
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        adjusted.filter("true_pct IS NOT NULL")
        .selectExpr("true_pct", "trunc(trade_date, 'MONTH') AS month")
        .rollup("month")
        .agg(
            *exprs(
                "count(*) AS n_bars",
                "min(true_pct) AS min_pct",
                "max(true_pct) AS max_pct",
                _approx_quantiles("true_pct", quantiles),
            )
        )
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period_label",
            "n_bars",
            "min_pct",
            "max_pct",
            *_alias_quantiles(quantiles),
        )
    )


def divergence_noise(compared: DataFrame) -> DataFrame:
    """Summarize vendor vs. raw return differences on days without actions, by series and price band."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stack_args = ", ".join(
        f"'{s}', {s}_close, abs({s}_ret - raw_ret)" for s in VENDOR_SERIES
    )
    band_expr = "CASE WHEN level < 5 THEN 'under_5' WHEN level < 20 THEN 'under_20' ELSE 'from_20' END"
    return (
        compared.filter("complete AND ordinal > 0 AND n_actions = 0")
        .selectExpr(
            f"stack({len(VENDOR_SERIES)}, {stack_args}) AS (series, level, gap)"
        )
        .filter("level IS NOT NULL AND gap IS NOT NULL")
        .groupBy("series", *exprs(f"{band_expr} AS price_band"))
        .agg(
            *exprs(
                "count(*) AS n_gaps",
                f"count_if(gap > {double(TOLERANCE)}) AS n_over",
                _approx_quantiles("gap", quantiles),
            )
        )
        .selectExpr("* EXCEPT (quantiles)", *_alias_quantiles(quantiles))
    )


def monthly_delivery_sketches(deliveries: DataFrame) -> DataFrame:
    """Compute row counts and distinct bar and ticker sketches per series and load month.

    Theta sketches keep the smallest hashes, so their estimates do not depend on row order.
    """

    def build_sketch_expr(columns: str) -> str:
        return f"theta_sketch_agg(xxhash64({columns}), {SKETCH_BITS})"

    return (
        deliveries.filter("trade_date IS NOT NULL")
        .groupBy("series", *exprs("trunc(CAST(loaded_at AS DATE), 'MONTH') AS month"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"{build_sketch_expr('ticker, trade_date')} AS bars",
                f"{build_sketch_expr('ticker')} AS tickers",
            )
        )
    )


def delivery_estimates(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct bars and tickers per month, year and overall by merging monthly sketches."""
    estimate_exprs = (
        f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS est_{name}"
        for name in ("bars", "tickers")
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"explode({period_labels('month')}) AS period_label"
        )
        .groupBy("series", "period_label")
        .agg(*exprs("sum(n_rows) AS n_rows", *estimate_exprs))
    )
