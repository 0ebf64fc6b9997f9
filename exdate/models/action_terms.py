"""Infer cash dividend and bonus share terms for corporate actions seen only in vendor prices.

The vendor's return implies a single value, the adjusted previous close, which many combinations of
cash and shares could produce. However, bonus issues use a few common ratios, and dividend yields
fall within a narrow range. Both distributions are fitted to confirmed records, and the most likely
combination is proposed as a draft.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.functions.numbers import double
from exdate.operators.actions import AMOUNTS
from exdate.operators.audit import TOLERANCE
from exdate.operators.audit_reports import compare_with_vendor
from exdate.operators.bars import BAR_KEY
from exdate.operators.skew import hash_salt, salted_join
from exdate.session import checkpoint

# Priors: integer bonus ratios up to 10 for 10, and dividend yields around 1.5%.
_N_COMMON_RATIOS = 11
_PRIOR_COUNT = 0.5
_PRIOR_LOG_YIELD = math.log(0.015)
_MIN_LOG_SPREAD = 0.5


@dataclass(frozen=True)
class TermsModel:
    """Bonus ratio frequencies, with and without cash, and a log-normal distribution of yields."""

    # Columns: ``shares`` per 10 (rounded to 0.1), ``pays`` (has a cash dividend) and ``weight``.
    options: DataFrame
    log_yield: float
    log_spread: float


def draft_missing_actions(
    raw: DataFrame, hfq: DataFrame, qfq: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return proposed amounts, a ``confidence`` and a ``verdict`` for each unrecorded event.

    Only ``draft`` rows should be recorded as actions. ``recorded_nearby`` means an action exists on
    the preceding non-trading days, ``vendors_disagree`` means the vendor series imply different
    prices, and ``no_fit`` means no amounts could be inferred.
    """
    aggregations = {"ex_date": F.max, **dict.fromkeys(AMOUNTS, F.sum)}
    events = checkpoint(
        compare_with_vendor(raw, hfq, qfq, actions, aggregations)
        .filter("detected")
        .selectExpr(
            *BAR_KEY,
            *AMOUNTS,
            "n_actions",
            "ex_date <=> trade_date AS recorded",
            "if(prior_close > 0, prior_close, NULL) AS prior_close",
            "try_divide(close_price, 1 + hfq_ret) AS implied_prev_close",
            # Approximate relative error in the implied price from rounding vendor closes to cents.
            "0.0002D + try_divide(0.005D, abs(hfq_close)) AS blur",
            f"abs(hfq_ret - qfq_ret) <= {double(TOLERANCE)} AS vendors_agree",
            f"abs(adj_factor - (1 + hfq_ret)) <= {double(TOLERANCE)} AS confirmed",
        )
    )
    model = _fit_terms_model(events.filter("confirmed AND n_actions = 1"))
    return _propose_terms(events.filter("NOT recorded"), model)


def _fit_terms_model(confirmed: DataFrame) -> TermsModel:
    log_yield = "ln(cash_per_10 / 10 / prior_close)"
    terms = confirmed.filter("shares_per_10 >= 0").selectExpr(
        "round(shares_per_10, 1) AS shares", f"{log_yield} AS log_yield"
    )
    priors = confirmed.sparkSession.range(_N_COMMON_RATIOS).selectExpr(
        "double(id)", "explode(array(false, true))", double(_PRIOR_COUNT)
    )
    candidates = (
        terms.selectExpr("shares", "log_yield IS NOT NULL AS pays", "1D AS weight")
        .union(priors)
        .groupBy("shares", "pays")
        .agg(*exprs("sum(weight) AS weight"))
        .filter("pays OR shares > 0")
    )
    mean, stddev = terms.selectExpr("avg(log_yield)", "stddev(log_yield)").first()
    if stddev is None:
        return TermsModel(candidates, _PRIOR_LOG_YIELD, 1.0)
    return TermsModel(candidates, mean, max(stddev, _MIN_LOG_SPREAD))


def _with_candidate_ratios(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each event to the ``options`` whose share multiplier is comparable to its price drop.

    Larger ratios would exceed the drop, and much smaller ones would imply a cash dividend worth
    most of the price.
    """
    log2_bucket = "floor(log2(1 + shares / 10))"
    candidates_by_bucket = (
        candidates.selectExpr(
            "struct(*) AS option",
            f"explode(sequence({log2_bucket} - 1, {log2_bucket} + 3))",
        )
        .groupBy(*exprs("col AS octave"))
        .agg(*exprs("sort_array(collect_list(option)) AS options"))
    )
    price_ratio = "try_divide(prior_close, implied_prev_close)"
    events = events.selectExpr("*", f"floor(log2({price_ratio})) AS octave")
    return salted_join(
        events, candidates_by_bucket, ["octave"], hash_salt("ticker"), "left"
    )


def _propose_terms(events: DataFrame, model: TermsModel) -> DataFrame:
    def gaussian_kernel(deviation: str, stddev: str) -> str:
        return f"exp(-pow(({deviation}) / {stddev}, 2) / 2) / {stddev}"

    # Dividend yield implied by the price drop after accounting for the candidate's bonus shares.
    implied_yield = "(1 - implied_prev_close / prior_close * (1 + option.shares / 10))"
    log_yield_density = gaussian_kernel(
        f"ln({implied_yield}) - ({double(model.log_yield)})", double(model.log_spread)
    )
    density = f"if(option.pays, try_divide({log_yield_density}, {implied_yield}), {gaussian_kernel(implied_yield, 'blur')})"
    fits = f"""transform(options, option -> struct(
        coalesce(option.weight * {density}, 0D) AS likelihood,
        option.shares AS shares,
        if(option.pays, {implied_yield} * prior_close * 10, 0D) AS cash))"""
    return (
        _with_candidate_ratios(events, model.options)
        .selectExpr("*", f"filter({fits}, fit -> fit.likelihood > 1e-9) AS fits")
        .selectExpr("*", "if(implied_prev_close > 0, array_max(fits), NULL) AS best")
        .selectExpr(
            "ticker",
            "trade_date AS ex_date",
            "best.cash AS cash_per_10",
            "best.shares AS shares_per_10",
            """try_divide(best.likelihood, aggregate(fits, 0D, (sum, fit) -> sum + fit.likelihood))
               AS confidence""",
            """CASE WHEN n_actions > 0 THEN 'recorded_nearby'
                    WHEN best IS NULL THEN 'no_fit'
                    WHEN NOT vendors_agree THEN 'vendors_disagree'
                    ELSE 'draft'
               END AS verdict""",
            "prior_close",
            "implied_prev_close",
        )
    )
