"""Adjust for dilution from rights issues, which offer holders new shares at a subscription price."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import named_exprs
from exdate.functions.numbers import finite
from exdate.functions.prices import adjustment_factor, true_return
from exdate.operators.columns import prefix_conflicting_columns, reserve_columns
from exdate.operators.landing import attach_terms


@reserve_columns("actions", "_n_other")
def adjust_for_rights(adjusted: DataFrame, issues: DataFrame) -> DataFrame:
    """Apply rights issues to adjusted bars and add the number applied per bar as ``n_rights``.

    A valid issue has a positive share ratio and a non-negative price. Issues are matched to bars
    like other actions and applied after cash dividends and bonus shares, by ex-date and then ID.
    """
    is_valid = f"{finite('rights_per_10')} > 0 AND {finite('subscription_price')} >= 0"
    terms_struct = "struct(ex_date, issue_id, rights_per_10, subscription_price)"
    valid_issues = issues.filter(is_valid).selectExpr(
        "ticker", "ex_date", f"{terms_struct} AS action"
    )
    subscription_cost = "offer.subscription_price * offer.rights_per_10 / 10"
    ex_rights_lambda = f"(price, offer) -> (price + {subscription_cost}) / (1 + offer.rights_per_10 / 10)"
    restated_pct = finite(true_return("close_price", "prev_close"))
    bars = prefix_conflicting_columns(adjusted, "n_rights").drop("ordinal")
    return (
        attach_terms(bars.withColumnRenamed("n_actions", "_n_other"), valid_issues)
        .withColumnsRenamed({"n_actions": "n_rights", "_n_other": "n_actions"})
        .withColumns(
            named_exprs(
                prev_close=finite(f"aggregate(actions, prev_close, {ex_rights_lambda})")
            )
        )
        .withColumns(
            named_exprs(true_pct=f"if(n_rights > 0, {restated_pct}, true_pct)")
        )
        .withColumns(named_exprs(adj_factor=adjustment_factor("true_pct")))
    )
