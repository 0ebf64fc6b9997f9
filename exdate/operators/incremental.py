"""Update adjusted bars incrementally, without recomputing or rewriting unaffected rows.

Results contain only changed rows. Each row keeps its previous values in the ``was`` struct (null
for a new bar). The struct is carried through the adjustment, so change detection needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs, named_exprs
from exdate.functions.numbers import differs
from exdate.functions.windows import BY_ORDINAL, CUMULATIVE_FRAME, UNBOUNDED_FRAME
from exdate.operators.adjust import DERIVED_COLUMNS, adjust_prices, drop_derived_columns
from exdate.operators.bars import (
    BAR_KEY,
    BUSY_DELIVERIES,
    LATEST_FIRST,
    latest_deliveries,
    nullify_non_finite,
)
from exdate.operators.columns import (
    prefix_conflicting_columns,
    union_frames,
    reserve_columns,
)
from exdate.operators.refresh import changed_tickers
from exdate.operators.selection import broadcast_if_small, build_ticker_request
from exdate.operators.sizing import (
    repartition_if_needed,
    tasks_for_files,
    tasks_for_rows,
)
from exdate.session import checkpoint

# bar_id identifies the delivery, so its other columns do not need to be compared.
_STATE = f"struct(bar_id, close_price, {', '.join(DERIVED_COLUMNS)})"


def readjust(adjusted: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that change when the action history ``before`` is replaced by ``after``."""
    affected_tickers = build_ticker_request(
        adjusted.sparkSession, changed_tickers(before, after)
    )
    bars = _with_previous_state(affected_tickers.select(adjusted))
    tasks = min(tasks_for_files(bars), affected_tickers.count)
    restated = adjust_prices(bars, affected_tickers.prune(after), tasks=tasks)
    return restated.filter(f"{_STATE} IS DISTINCT FROM was")


@reserve_columns("anchor", "recency")
def absorb_deliveries(
    adjusted: DataFrame, deliveries: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return the rows to upsert for new, late-arriving and corrected ``deliveries``.

    A bar does not depend on anything before the last known close, so each ticker is adjusted
    only from its ``anchor``: the last bar with a close before its earliest delivery. A daily load
    therefore recomputes two bars per ticker, regardless of history length. ``actions`` must match
    those used to compute ``adjusted``; use ``readjust`` when they change.
    """
    valid_deliveries = deliveries.filter("trade_date IS NOT NULL")
    aggregations = exprs("min(trade_date) AS first_date", "count(*) AS n_deliveries")
    delivery_stats = _checkpoint_for_self_join(
        valid_deliveries.groupBy("ticker").agg(*aggregations)
    )
    n_tickers, n_new = delivery_stats.selectExpr(
        "count(*)", "nvl(sum(n_deliveries), 0)"
    ).first()
    tail_bounds = _checkpoint_for_self_join(
        _find_tail_bounds(adjusted, broadcast_if_small(delivery_stats, n_tickers))
    )
    (n_stored,) = tail_bounds.selectExpr(
        "nvl(sum(newest - nvl(anchor, 0) + 1), 0)"
    ).first()
    tasks = tasks_for_rows(n_new + n_stored)
    anchors = broadcast_if_small(tail_bounds.select("ticker", "anchor"), n_tickers)
    affected_bars = adjusted.join(anchors, "ticker").filter(
        "anchor IS NULL OR ordinal >= anchor"
    )
    skewed_tickers = build_ticker_request(
        valid_deliveries.sparkSession,
        delivery_stats.filter(f"n_deliveries > {BUSY_DELIVERIES}"),
    )
    deduplicated = latest_deliveries(skewed_tickers.select(valid_deliveries))
    incoming_bars = nullify_non_finite(
        skewed_tickers.exclude(valid_deliveries)
    ).unionByName(deduplicated)
    bars = (
        repartition_if_needed(
            union_frames(
                _with_previous_state(affected_bars),
                prefix_conflicting_columns(incoming_bars, "was"),
            ),
            tasks,
            "ticker",
        )
        .withColumns(
            named_exprs(
                was=f"first(was) IGNORE NULLS OVER ({LATEST_FIRST} {UNBOUNDED_FRAME})",
                recency=f"row_number() OVER ({LATEST_FIRST})",
            )
        )
        .filter("recency = 1")
    )
    return (
        adjust_prices(bars, actions, tasks=tasks)
        .withColumns(
            named_exprs(anchor=f"first(anchor) OVER ({BY_ORDINAL} {CUMULATIVE_FRAME})")
        )
        .filter("anchor IS NULL OR ordinal > 0")
        .withColumns(named_exprs(ordinal="ordinal + coalesce(anchor, 0)"))
        .filter(f"{_STATE} IS DISTINCT FROM was")
    )


def load_changes(changes: DataFrame) -> DataFrame:
    """Return the bars that a load inserted, or whose close, previous close or factor it updated."""
    return changes.filter(
        f"was IS NULL OR {_any_changed('close_price', 'prev_close', 'adj_factor')}"
    ).selectExpr(
        *BAR_KEY,
        "if(was IS NULL, 'inserted', 'updated') AS change_kind",
        "close_price",
        "prev_close",
        "true_pct",
        "adj_factor",
    )


def restatements(changes: DataFrame) -> DataFrame:
    """Return old and new values where a new action history changed the previous close or factor."""
    return changes.filter(_any_changed("prev_close", "adj_factor")).selectExpr(
        *BAR_KEY,
        "was.n_actions AS old_actions",
        "n_actions AS new_actions",
        "was.prev_close AS old_prev_close",
        "prev_close AS new_prev_close",
        "was.adj_factor AS old_factor",
        "adj_factor AS new_factor",
    )


def _checkpoint_for_self_join(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with fresh attribute IDs so that it can be joined back to its source."""
    return checkpoint(df.toDF(*df.columns))


def _find_tail_bounds(adjusted: DataFrame, delivery_stats: DataFrame) -> DataFrame:
    """Return the ordinals of each delivered ticker's ``anchor`` and ``newest`` stored bar."""
    is_anchor_candidate = "trade_date < first_date AND close_price IS NOT NULL"
    return (
        adjusted.select(*BAR_KEY, "close_price", "ordinal")
        .join(delivery_stats, "ticker")
        .groupBy("ticker")
        .agg(
            *exprs(
                f"max(ordinal) FILTER (WHERE {is_anchor_candidate}) AS anchor",
                "max(ordinal) AS newest",
            )
        )
    )


def _with_previous_state(adjusted: DataFrame) -> DataFrame:
    """Save each bar's current state in ``was`` and drop its derived columns for readjustment."""
    return drop_derived_columns(
        prefix_conflicting_columns(adjusted, "was").selectExpr("*", f"{_STATE} AS was")
    )


def _any_changed(*columns: str) -> str:
    return " OR ".join(differs(name, f"was.{name}") for name in columns)
