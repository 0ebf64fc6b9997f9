"""Reports for diagnosing and tuning the audit and for repairing adjustment factors.

``flagged`` is the output of ``flag_divergences``; ``compared`` is that of ``compare_with_vendor``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.dates import split_list_entries
from exdate.functions.expressions import exprs
from exdate.functions.numbers import EPSILON, double
from exdate.operators.actions import Totals
from exdate.operators.adjust import adjust_prices, usable_bars
from exdate.operators.alignment import (
    align_days,
    align_series,
    latest_by_day,
    series_deliveries,
    with_label_partners,
)
from exdate.operators.audit import (
    TOLERANCE,
    audited_days,
    flag_divergences,
    diverges,
    event_date_lists,
    is_recorded,
    mark_recorded,
    missing_events,
)
from exdate.operators.bars import BAR_KEY, VENDOR_SERIES

_TOLERANCE = double(TOLERANCE)


def compare_with_vendor(
    raw: DataFrame,
    hfq: DataFrame,
    qfq: DataFrame,
    actions: DataFrame,
    aggregations: Totals | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest raw bars with computed adjustments, vendor returns and divergence flags."""
    aligned = align_series(raw, hfq, qfq, ("vendor_pct", *carry))
    return adjust_prices(flag_divergences(aligned), actions, aggregations)


def unrecorded_events(flagged: DataFrame, actions: DataFrame) -> DataFrame:
    """Return unrecorded events with the implied previous close and nearest recorded ex-date."""
    distances = (
        "transform(ex_dates, day -> struct(abs(datediff(trade_date, day)), day AS day))"
    )
    return (
        missing_events(flagged, actions)
        .selectExpr(
            *BAR_KEY,
            "raw_ret",
            "hfq_ret",
            "qfq_ret",
            "try_divide(close_price, 1 + hfq_ret) AS implied_prev_close",
            f"array_min({distances}).day AS nearest_ex_date",
        )
        .selectExpr("*", "datediff(trade_date, nearest_ex_date) AS days_after")
    )


def audit_rolled_dates(flagged: DataFrame, actions: DataFrame) -> DataFrame:
    """Run the audit with ex-dates rolled to trading days and count the findings this clears."""
    is_cleared = f"detected AND recorded AND NOT {is_recorded('exact')}"
    days = audited_days(flagged, actions, "rolled")
    return event_date_lists(days, f"count_if({is_cleared}) AS n_cleared")


def label_misalignment(raw: DataFrame, hfq: DataFrame, qfq: DataFrame) -> DataFrame:
    """Compare detection counts per ticker when aligning the series by row label versus by date."""
    days = latest_by_day(series_deliveries(raw, hfq, qfq, ["row_no"])).repartition(
        "ticker"
    )
    by_date = flag_divergences(align_days(with_label_partners(days))).filter("complete")
    by_label = by_date.selectExpr(
        *BAR_KEY,
        "close_price",
        "hfq_partner.close_price AS hfq_close",
        "qfq_partner.close_price AS qfq_close",
        "hfq_partner.trade_date != trade_date OR qfq_partner.trade_date != trade_date AS shifted",
        "detected AS detected_by_date",
    )
    return (
        flag_divergences(by_label)
        .groupBy("ticker")
        .agg(
            *exprs(
                "count(*) AS n_bars",
                "count_if(shifted) AS n_shifted",
                "count_if(detected_by_date) AS n_by_date",
                "count_if(detected) AS n_by_label",
                "count_if(detected AND detected_by_date) AS n_both",
            )
        )
    )


def tolerance_sweep(
    flagged: DataFrame,
    actions: DataFrame,
    basis_points: Sequence[int] = (5, 10, 20, 30, 50, 100, 200),
) -> DataFrame:
    """Count the audit's outcomes at each tolerance, in one pass over the bars."""
    outcomes = {
        "n_detected": "hfq_over AND qfq_over",
        "n_hfq_only": "hfq_over AND NOT qfq_over",
        "n_qfq_only": "qfq_over AND NOT hfq_over",
        "n_confirmed": "hfq_over AND qfq_over AND recorded",
        "n_missing": "hfq_over AND qfq_over AND NOT recorded",
        "n_undetected": "recorded AND NOT (hfq_over AND qfq_over)",
    }
    levels = sorted({int(bp) for bp in basis_points})
    levels_expr = f"explode(array({', '.join(map(str, levels))})) AS tolerance_bp"
    tolerance = "tolerance_bp / 10000D"
    counts = (
        mark_recorded(flagged.filter("complete"), actions)
        .selectExpr("ticker", "raw_ret", "hfq_ret", "qfq_ret", "recorded", levels_expr)
        .selectExpr(
            "*", *(f"{diverges(s, tolerance)} AS {s}_over" for s in VENDOR_SERIES)
        )
        .filter("hfq_over OR qfq_over OR recorded")
        .groupBy("ticker", "tolerance_bp")
        .agg(
            *exprs(*(f"count_if({cond}) AS {name}" for name, cond in outcomes.items()))
        )
        .groupBy("tolerance_bp")
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in outcomes),
                "count_if(n_missing > 0) AS n_tickers_missing",
            )
        )
    )
    all_levels = flagged.sparkSession.sql(f"SELECT {levels_expr}")
    return all_levels.join(counts, "tolerance_bp", "left").fillna(0)


def log_changes(findings: DataFrame, previous_log: DataFrame) -> DataFrame:
    """Classify the audited tickers' previous and current missing dates by change in status."""
    previous = previous_log.selectExpr("ticker", "missing_dates AS earlier_dates")
    return (
        findings.join(previous, "ticker", "left")
        .selectExpr(
            "ticker",
            f"{split_list_entries('earlier_dates')} AS old",
            f"{split_list_entries('missing_dates')} AS new",
            f"{split_list_entries('all_dates')} AS detected",
        )
        .selectExpr(
            "ticker",
            """explode(map(
                'new', array_except(new, old),
                'open', array_intersect(new, old),
                'recorded', array_intersect(array_except(old, new), detected),
                'not_detected', array_except(old, detected))) AS (change_kind, dates)""",
        )
        .selectExpr("ticker", "explode(dates) AS date_text", "change_kind")
    )


def unconfirmed_actions(compared: DataFrame) -> DataFrame:
    """Return bars whose actions are not confirmed by vendor prices, with the likely reason."""
    gap = "abs(true_pct / 100 - raw_ret)"
    required = ("expected_gap", "hfq_close", "qfq_close", "hfq_ret", "qfq_ret")
    return (
        compared.filter("complete AND n_actions > 0 AND NOT detected")
        .selectExpr("*", f"if({gap} < {double(EPSILON)}, 0D, {gap}) AS expected_gap")
        .selectExpr(
            *BAR_KEY,
            "n_actions",
            "expected_gap",
            f"""CASE WHEN {" OR ".join(f"{name} IS NULL" for name in required)} THEN 'not_comparable'
                     WHEN expected_gap <= {_TOLERANCE} THEN 'too_small'
                     WHEN hfq_flag != qfq_flag THEN 'one_series'
                     ELSE 'no_trace'
                END AS reason""",
        )
    )


def reconcile_returns(compared: DataFrame) -> DataFrame:
    """Reconcile computed factors with hfq returns, reporting breaks and total drift per ticker."""
    return (
        usable_bars(compared)
        .filter("complete AND 1 + hfq_ret > 0")
        .selectExpr(
            "*",
            f"abs(adj_factor - (1 + hfq_ret)) > {_TOLERANCE} AS is_break",
            "adj_factor / (1 + hfq_ret) AS ratio",
        )
        .groupBy("ticker")
        .agg(
            *exprs(
                "count(*) AS n_compared",
                "count_if(is_break) AS n_breaks",
                "count_if(is_break AND n_actions > 0) AS n_breaks_on_actions",
                "min(trade_date) FILTER (WHERE is_break) AS first_break",
                "max(trade_date) FILTER (WHERE is_break) AS last_break",
            ),
            F.product("ratio").alias("drift"),
        )
    )


def repair_factors(compared: DataFrame) -> DataFrame:
    """Use the vendor-implied factor where both vendor series agree on an unrecorded action."""
    is_repairable = (
        f"n_actions = 0 AND detected AND abs(hfq_ret - qfq_ret) <= {_TOLERANCE}"
    )
    return compared.selectExpr(
        *BAR_KEY,
        "adj_factor AS own_factor",
        f"if({is_repairable}, 1 + hfq_ret, adj_factor) AS final_factor",
        f"if({is_repairable}, 'vendor', 'own') AS factor_source",
    )


def gaps_closed(
    raw: DataFrame,
    hfq: DataFrame,
    qfq: DataFrame,
    old_actions: DataFrame,
    new_actions: DataFrame,
) -> DataFrame:
    """Check whether each event missing from ``old_actions`` is recorded in ``new_actions``."""
    compared = compare_with_vendor(raw, hfq, qfq, new_actions, {"ex_date": F.max})
    return missing_events(compared, old_actions).selectExpr(
        *BAR_KEY,
        """CASE WHEN ex_date = trade_date THEN 'recorded'
                WHEN n_actions > 0 THEN 'rolled'
                ELSE 'open'
           END AS outcome""",
        "adj_factor AS new_factor",
        f"coalesce(abs(adj_factor - (1 + hfq_ret)) <= {_TOLERANCE}, false) AS matches_vendor",
    )
