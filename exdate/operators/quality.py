"""Rule-based data quality checks for bar deliveries and corporate actions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.functions.numbers import double, finite
from exdate.functions.windows import BY_ORDINAL
from exdate.operators.actions import AMOUNTS, default_amounts
from exdate.operators.bars import BAR_KEY
from exdate.operators.skew import join_aggregates, matching_pairs
from exdate.session import checkpoint

_CLOSE, _HIGH, _LOW = map(finite, ("close_price", "high_price", "low_price"))

BAR_RULES = {
    "no_date": "trade_date IS NULL",
    "no_close": f"{_CLOSE} IS NULL",
    "close_not_positive": f"{_CLOSE} <= 0",
    "high_below_low": f"{_HIGH} < {_LOW}",
    "close_outside_range": f"{_LOW} <= {_HIGH} AND ({_CLOSE} < {_LOW} OR {_CLOSE} > {_HIGH})",
    "negative_volume": "volume_lots < 0",
}

ACTION_RULES = {
    "no_ex_date": "ex_date IS NULL",
    "no_amount": "cash_per_10 = 0 AND shares_per_10 = 0",
    "negative_amount": "cash_per_10 < 0 OR shares_per_10 < 0",
    "notice_after_ex_date": "notice_date > ex_date",
    "repeated": "seq > first_seq",
    "breaks_price": "breaks_price",
}

# Inclusive bounds on the ratio of consecutive closes; moves outside them are outliers.
NORMAL_MOVE = (0.8, 1.25)


def _violated_rules(rules: Mapping[str, str]) -> str:
    """Build a SQL expression for the comma-separated names of the rules a row violates."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return f"concat_ws(',', {cases})"


def split_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate deliveries and return (valid, invalid); invalid rows list violated ``rules``."""
    validated = checkpoint(
        deliveries.distinct().selectExpr("*", f"{_violated_rules(BAR_RULES)} AS broken")
    )
    invalid = validated.filter("broken != ''").selectExpr(
        "*", "split(broken, ',') AS rules"
    )
    return validated.filter("broken = ''").drop("broken"), invalid.drop("broken")


def find_action_violations(actions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per action and violated rule; ``ledger`` is the actions' ``price_ledger``."""
    dedup_keys = ["ticker", "ex_date", *AMOUNTS]
    records = default_amounts(actions.selectExpr("*", "struct(*) AS record"))
    duplicate_groups = (
        records.filter("ex_date IS NOT NULL")
        .groupBy(*dedup_keys)
        .agg(*exprs("min(seq) AS first_seq", "count(*) AS n_copies"))
        .filter("n_copies > 1")
    )
    price_violations = ledger.filter(
        "price_before > 0 AND coalesce(price_after, 0) <= 0"
    ).selectExpr("ticker", "seq", "true AS breaks_price")
    violations_expr = f"split(nullif({_violated_rules(ACTION_RULES)}, ''), ',')"
    return (
        join_aggregates(records, duplicate_groups, dedup_keys, "left")
        .join(price_violations, ["ticker", "seq"], "left")
        .selectExpr("record.*", f"explode({violations_expr}) AS rule_name")
    )


def near_duplicate_actions(actions: DataFrame, max_days: int = 5) -> DataFrame:
    """Find same-ticker action pairs with equal amounts and ex-dates at most ``max_days`` apart.

    Each action is assigned to its own date bucket and the next, and a pair is emitted only in the
    later action's bucket. This keeps the cost proportional to the number of matching pairs.
    """
    bucket_expr = f"floor(unix_date(ex_date) / {max_days + 1})"
    bucketed = (
        default_amounts(actions)
        .filter("ex_date IS NOT NULL AND (cash_per_10 != 0 OR shares_per_10 != 0)")
        .selectExpr("ticker", "seq", "ex_date", *AMOUNTS, f"{bucket_expr} AS own_span")
        .selectExpr("*", "explode(array(own_span, own_span + 1)) AS span")
    )
    return (
        matching_pairs(bucketed, ["ticker", *AMOUNTS, "span"], "seq")
        .filter("a.span = greatest(a.own_span, b.own_span)")
        .selectExpr(
            "a.ticker",
            "a.seq AS seq_a",
            "b.seq AS seq_b",
            "a.ex_date AS ex_date_a",
            "b.ex_date AS ex_date_b",
            "abs(datediff(a.ex_date, b.ex_date)) AS days_apart",
            *(f"a.{name}" for name in AMOUNTS),
        )
        .filter(f"days_apart <= {max_days}")
    )


def explain_large_moves(adjusted: DataFrame) -> DataFrame:
    """Classify outlier moves between positive closes by ``cause``, without using vendor series."""

    def is_normal_move(ratio: str) -> str:
        return f"({ratio} BETWEEN {' AND '.join(map(double, NORMAL_MOVE))})"

    return (
        adjusted.filter("close_price > 0")
        .selectExpr(
            "*",
            f"lag(close_price, 2) OVER ({BY_ORDINAL}) AS two_back",
            f"lag(close_price) OVER ({BY_ORDINAL}) AS one_back",
            f"lead(close_price) OVER ({BY_ORDINAL}) AS one_ahead",
        )
        .selectExpr(
            *BAR_KEY,
            "close_price / one_back AS raw_ratio",
            "adj_factor",
            f"""CASE WHEN n_actions > 0 AND {is_normal_move("adj_factor")} THEN 'recorded_action'
                     WHEN {is_normal_move("one_ahead / one_back")} THEN 'spike'
                     WHEN {is_normal_move("close_price / two_back")} THEN 'spike_end'
                     ELSE 'unexplained'
                END AS cause""",
        )
        .filter(f"NOT {is_normal_move('raw_ratio')}")
    )
