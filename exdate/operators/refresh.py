"""Merge vendor downloads into the stored corporate action histories."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs, quoted
from exdate.operators import columns
from exdate.operators.actions import AMOUNTS, BLOCK
from exdate.operators.bars import nullify_non_finite
from exdate.operators.skew import salted_join
from exdate.session import checkpoint

HISTORY_KEY = ["ticker", "seq"]

# Within one history or download, a later record overrides an earlier one.
LATER_FIRST = "-seq"

Side = Literal["local", "feed"]


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each ticker's latest download attempt, whether or not it succeeded."""
    latest_expr = "max(struct(fetched_at, fetch_id, fetch_ok)) AS latest"
    return (
        fetches.groupBy("ticker").agg(*exprs(latest_expr)).select("ticker", "latest.*")
    )


def latest_downloads(fetches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed rows of each ticker's latest fetch, discarding them if that fetch failed."""
    successful_fetches = (
        latest_fetches(fetches).filter("fetch_ok").select("ticker", "fetch_id")
    )
    return _join_feed_rows(successful_fetches, nullify_non_finite(feed))


@columns.reserve_columns("_salt")
def _join_feed_rows(fetches: DataFrame, feed: DataFrame) -> DataFrame:
    """Join feed rows to their fetches, salting to spread an oversized download across tasks."""
    return salted_join(
        columns.prefix_conflicting_columns(feed, "ticker"), fetches, ["fetch_id"], BLOCK
    )


def union_actions(downloads: DataFrame, history: DataFrame) -> DataFrame:
    """Union both inputs by column name and add ``source``; either may have extra columns."""
    local = history.selectExpr("*", "'local' AS source")
    feed = downloads.drop("fetch_id").selectExpr("*", "'feed' AS source")
    return nullify_non_finite(columns.union_frames(local, feed))


def value_columns(actions: DataFrame) -> list[str]:
    """Return all column names except the history key, ``ex_date`` and ``source``."""
    return [
        name
        for name in actions.columns
        if name not in (*HISTORY_KEY, "ex_date", "source")
    ]


def route_refresh(actions: DataFrame) -> DataFrame:
    """Assign each ticker a ``route``: ``kept`` (local only), ``first`` (feed only) or ``merged``."""
    return actions.groupBy("ticker").agg(
        *exprs("""CASE WHEN bool_and(source = 'local') THEN 'kept'
                    WHEN bool_and(source = 'feed') THEN 'first'
                    ELSE 'merged'
               END AS route""")
    )


def precedence_rank(prefer: Side) -> str:
    """Build a sort key that ranks the preferred source first, then later records within a source."""
    if prefer not in ("local", "feed"):
        raise ValueError(f"prefer 'local' or 'feed', not {prefer!r}")
    return f"struct(source != '{prefer}', {LATER_FIRST})"


def first_non_null_by_rank(value_expr: str, rank_expr: str) -> str:
    """Build an aggregate expression for the non-null value with the lowest rank."""
    return f"min_by({value_expr}, {rank_expr}) FILTER (WHERE {value_expr} IS NOT NULL)"


def coalesce_by_ex_date(
    df: DataFrame, value_cols: Sequence[str], rank_expr: str = LATER_FIRST
) -> DataFrame:
    """Merge rows by ticker and non-null ex-date, taking each column's first non-null by rank."""
    agg_exprs = [
        f"{first_non_null_by_rank(name, rank_expr)} AS {name}"
        for name in map(quoted, value_cols)
    ]
    return (
        df.filter("ex_date IS NOT NULL")
        .groupBy("ticker", "ex_date")
        .agg(*exprs(*agg_exprs))
    )


def assign_action_seq(merged: DataFrame) -> DataFrame:
    """Add ``seq`` by ascending ex-date to rows that are unique by ticker and ex-date."""
    row_number_expr = "row_number() OVER (PARTITION BY ticker ORDER BY ex_date)"
    return merged.selectExpr("*", f"{row_number_expr} - 1L AS seq")


@columns.reserve_columns("source", "_salt")
def refresh_actions(
    history: DataFrame, downloads: DataFrame, prefer: Side = "local"
) -> DataFrame:
    """Merge one download per ticker into the action histories.

    Tickers found in only one source pass through unchanged. Tickers found in both are merged to
    one action per ex-date: each column comes from the preferred source, or from the other if null.
    """
    # Routing and both branches reuse this, so checkpoint it to filter the feed only once.
    actions = checkpoint(union_actions(downloads, history))
    passthrough_sources = (
        route_refresh(actions)
        .filter("route != 'merged'")
        .selectExpr("ticker", "if(route = 'kept', 'local', 'feed') AS source")
    )
    return _merge_sources(actions, passthrough_sources, precedence_rank(prefer))


@columns.reserve_columns("source", "fetched", "_salt")
def apply_all_downloads(
    history: DataFrame, fetches: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the histories as if every successful download had been merged in order, oldest first.

    No iteration is needed: stored values take precedence, so each value comes from the oldest
    source where it is non-null. A source passes through unmerged only if it is the latest and is
    applied to an empty history. Merging two sources without ex-dates gives an empty history, so
    the preceding sources must all lack ex-dates and be even in number.
    """
    successful_fetches = fetches.filter("fetch_ok").selectExpr(
        "ticker", "fetch_id", "struct(fetched_at, fetch_id) AS fetched"
    )
    downloads = _join_feed_rows(successful_fetches, feed)
    # Sources sort oldest first; the stored history has a null ``fetched``, and nulls sort first.
    actions = checkpoint(union_actions(downloads, history)).selectExpr(
        "* EXCEPT (source, fetched)", "struct(fetched) AS source"
    )
    passthrough_sources = (
        actions.groupBy("ticker", "source")
        .agg(*exprs("count(ex_date) > 0 AS dated"))
        .groupBy("ticker")
        .agg(
            *exprs(
                "mod(count(*) - 1, 2) = 0 AS earlier_pair_up",
                "max(source) AS newest",
                "min(source) FILTER (WHERE dated) AS oldest_dated",
            )
        )
        .filter("earlier_pair_up AND coalesce(oldest_dated, newest) = newest")
        .selectExpr("ticker", "newest AS source")
    )
    return _merge_sources(
        actions, passthrough_sources, f"struct(source, {LATER_FIRST})"
    )


def _merge_sources(
    actions: DataFrame, passthrough_sources: DataFrame, rank_expr: str
) -> DataFrame:
    """Merge each ticker's sources, unless ``passthrough_sources`` names one to keep unchanged."""
    value_cols = value_columns(actions)
    merged = coalesce_by_ex_date(actions, value_cols, rank_expr).join(
        passthrough_sources, "ticker", "left_anti"
    )
    passthrough = salted_join(
        actions, passthrough_sources, ["ticker", "source"], BLOCK
    ).drop("source")
    output_cols = [*HISTORY_KEY, "ex_date", *map(quoted, value_cols)]
    return assign_action_seq(merged).unionByName(passthrough).select(*output_cols)


def fetch_outcomes(
    fetches: DataFrame, feed: DataFrame, saved: bool = True
) -> DataFrame:
    """Return each ticker's latest fetch ``status``; ``saved`` is whether the history was written."""
    row_counts = feed.groupBy("fetch_id").agg(*exprs("count(*) AS n_rows"))
    return (
        latest_fetches(fetches)
        .join(row_counts, "fetch_id", "left")
        .selectExpr(
            "ticker",
            "fetch_id",
            f"{outcome('fetch_ok', 'n_rows IS NOT NULL', str(saved))} AS status",
            "if(fetch_ok, coalesce(n_rows, 0), 0) AS n_downloaded",
        )
    )


def outcome(fetched: str, has_records: str, saved: str) -> str:
    """Build a SQL expression for a ticker's refresh status: the first failure, or ``updated``."""
    return f"""
        CASE WHEN NOT ({fetched}) THEN 'fetch_failed'
             WHEN NOT ({has_records}) THEN 'no_records'
             WHEN NOT ({saved}) THEN 'save_failed'
             ELSE 'updated'
        END"""


def refresh_status(
    outcomes: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each ticker's history row counts before and after refresh to its ``fetch_outcomes`` row."""
    row_counts = (
        before.selectExpr("ticker", "true AS is_old")
        .union(after.selectExpr("ticker", "false"))
        .groupBy("ticker")
        .agg(*exprs("count_if(is_old) AS n_before", "count_if(NOT is_old) AS n_after"))
    )
    return outcomes.join(row_counts, "ticker", "left").fillna(
        0, ["n_before", "n_after"]
    )


def changed_tickers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the tickers whose histories differ in any column used for price adjustment."""
    compare_cols = [*HISTORY_KEY, "ex_date", *AMOUNTS]
    combined = nullify_non_finite(
        before.select(*compare_cols).union(after.select(*compare_cols))
    )
    return (
        combined.groupBy(*compare_cols)
        .count()
        .filter("count = 1")
        .select("ticker")
        .distinct()
    )
