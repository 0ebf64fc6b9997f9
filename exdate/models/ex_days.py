"""Detect ex-dates from raw bars alone, for tickers without vendor series.

The ex-date price drop happens overnight, so the main signal is an opening gap that neither the
market nor the ticker's typical volatility explains. No feature uses actions or future bars.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.functions.numbers import clip_number
from exdate.functions.windows import PRECEDING_FRAME, BY_ORDINAL
from exdate.operators.bars import BAR_KEY
from exdate.session import checkpoint

_SURPRISE = "(gap - market_gap) / usual_gap"

FEATURES = {
    "gap_surprise": clip_number(_SURPRISE, -6, 3),
    "deep_drop": clip_number(f"-{_SURPRISE} - 2", 0, 6),
    "gap": clip_number("gap", -0.05, 0.02),
    "intraday_move": clip_number("intraday", -0.1, 0.1),
    "after_bad_tick": "double(coalesce(abs(gap) > 1.5, false))",
    "days_closed": "ln(days_since_bar)",
}

# Smoothing prior for a new listing's ``usual_gap``: a pseudo-count of bars and their assumed gap.
_PRIOR_BARS = 5
_PRIOR_GAP = 0.005


def score_ex_days(adjusted: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on bars before ``train_cutoff`` and score the rest with the probability of an action."""
    examples = _build_examples(adjusted)
    is_train = f"trade_date < DATE'{train_cutoff.isoformat()}'"
    train_df = examples.filter(is_train)
    scoring_df = examples.filter(f"NOT {is_train}")
    (base_rate,) = train_df.selectExpr("coalesce(avg(label), 0D)").first()
    if base_rate in (0, 1):
        score = F.lit(base_rate)
    else:
        model = LogisticRegression(maxIter=15, regParam=1e-4, family="binomial").fit(
            train_df
        )
        scoring_df = model.transform(scoring_df)
        score = vector_to_array("probability")[1]
    return scoring_df.select(
        *BAR_KEY, F.expr("label = 1 AS has_action"), score.alias("score")
    )


def _build_examples(adjusted: DataFrame) -> DataFrame:
    over_preceding = f"OVER ({BY_ORDINAL} {PRECEDING_FRAME})"
    last_close = (
        f"last(if(close_price > 0, close_price, NULL)) IGNORE NULLS {over_preceding}"
    )
    gap_sum = f"sum({clip_number('abs(gap)', 0, 0.03)}) {over_preceding} + {_PRIOR_BARS * _PRIOR_GAP}"
    bars = checkpoint(
        adjusted.selectExpr("*", f"ln(open_price / {last_close}) AS gap")
        .selectExpr(
            *BAR_KEY,
            "double(n_actions > 0) AS label",
            "gap",
            "ln(try_divide(close_price, open_price)) AS intraday",
            f"({gap_sum}) / (count(gap) {over_preceding} + {_PRIOR_BARS}) AS usual_gap",
            f"datediff(trade_date, lag(trade_date) OVER ({BY_ORDINAL})) AS days_since_bar",
        )
        .filter("days_since_bar IS NOT NULL")
    )
    market_gap = f"avg({clip_number('gap', -0.03, 0.03)}) FILTER (WHERE gap IS NOT NULL) AS market_gap"
    # Safe to broadcast: one row per calendar date, regardless of the number of tickers.
    market = F.broadcast(bars.groupBy("trade_date").agg(*exprs(market_gap)))
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
    return bars.join(market, "trade_date", "left").withColumn("features", features)
