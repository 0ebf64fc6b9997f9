"""Reports on the vendor's corporate action feed and the effects of merging it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.dates import HISTORY_DATE, format_date, time_slot
from exdate.functions.expressions import exprs, quoted
from exdate.functions.windows import PRECEDING_FRAME, CUMULATIVE_FRAME
from exdate.operators.actions import AMOUNTS
from exdate.operators.bars import nullify_non_finite
from exdate.operators.refresh import (
    LATER_FIRST,
    first_non_null_by_rank,
    coalesce_by_ex_date,
    value_columns,
)
from exdate.operators.skew import hash_salt, salted_join

SESSION_KEY = ["ticker", "first_at"]
SESSION_GAP_MINUTES = 30


def change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ex-dates that a refresh adds, drops, deduplicates or fills in."""
    value_cols = [quoted(name) for name in value_columns(after)]
    has_new_values = " OR ".join(
        f"count({name}) FILTER (WHERE is_new) > count({name}) FILTER (WHERE NOT is_new)"
        for name in value_cols
    )
    combined = before.selectExpr("*", "false AS is_new").unionByName(
        after.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )
    return (
        nullify_non_finite(combined)
        .groupBy("ticker", "ex_date")
        .agg(
            *exprs(
                "count_if(NOT is_new) AS n_before",
                "count_if(is_new) AS n_after",
                f"{has_new_values} AS gained",
            )
        )
        .selectExpr(
            "ticker",
            f"{format_date('ex_date', HISTORY_DATE)} AS ex_date_text",
            """CASE WHEN n_before = 0 THEN 'added'
                    WHEN n_after = 0 THEN 'dropped'
                    WHEN n_after < n_before THEN 'collapsed'
                    WHEN n_before = 1 AND n_after = 1 AND gained THEN 'filled'
               END AS change_kind""",
            "n_before",
            "n_after",
        )
        .filter("change_kind IS NOT NULL")
    )


def feed_conflicts(history: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the amounts that are present in both the local history and the feed but differ."""
    local = coalesce_by_ex_date(nullify_non_finite(history), AMOUNTS)
    feed = coalesce_by_ex_date(nullify_non_finite(downloads), [*AMOUNTS, "fetch_id"])
    stack_args = ", ".join(f"'{name}', ours.{name}, theirs.{name}" for name in AMOUNTS)
    return (
        local.alias("ours")
        .join(feed.alias("theirs"), ["ticker", "ex_date"])
        .selectExpr(
            "ticker",
            "ex_date",
            f"stack({len(AMOUNTS)}, {stack_args}) AS (field_name, local_value, feed_value)",
            "fetch_id",
        )
        .filter("local_value != feed_value")
    )


def _consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch with the previous fetch of the same ticker.

    The window is partitioned by ticker and hour to limit skew from frequently polled tickers.
    Only the last fetch of each hour is carried over to the next partition.
    """
    bucketed = fetches.selectExpr("*", f"{time_slot('fetched_at', 60)} AS slot")
    slot_boundaries = (
        bucketed.groupBy("ticker", "slot")
        .agg(*exprs("max(struct(fetched_at, fetch_id)).fetch_id AS last_id"))
        .selectExpr(
            "ticker",
            "slot",
            "lag(last_id) OVER (PARTITION BY ticker ORDER BY slot) AS handed_over",
        )
    )
    prev_in_slot = (
        "lag(fetch_id) OVER (PARTITION BY ticker, slot ORDER BY fetched_at, fetch_id)"
    )
    return (
        bucketed.join(slot_boundaries, ["ticker", "slot"])
        .selectExpr(
            "ticker",
            "fetch_id",
            f"coalesce({prev_in_slot}, handed_over) AS prev_fetch_id",
        )
        .filter("prev_fetch_id IS NOT NULL")
    )


def vendor_revisions(fetches: DataFrame, feed: DataFrame) -> DataFrame:
    """Diff each non-empty download against the ticker's previous one, by ex-date."""
    non_empty_fetches = fetches.filter("fetch_ok").join(
        feed.select("fetch_id").distinct(), "fetch_id"
    )
    comparisons = _consecutive_fetches(non_empty_fetches).selectExpr(
        "*", "stack(2, 'new', fetch_id, 'old', prev_fetch_id) AS (side, download)"
    )
    feed_rows = nullify_non_finite(feed).filter("ex_date IS NOT NULL")

    def build_amount_expr(side: str, kind: str) -> str:
        value = f"if(side = '{side}', {kind}_per_10, NULL)"
        return f"{first_non_null_by_rank(value, LATER_FIRST)} AS {side}_{kind}"

    amounts = [
        build_amount_expr(side, kind)
        for kind in ("cash", "shares")
        for side in ("old", "new")
    ]
    return (
        feed_rows.withColumnRenamed("fetch_id", "download")
        .join(comparisons, "download")
        .groupBy("fetch_id", "ex_date", "ticker", "prev_fetch_id")
        .agg(
            *exprs(
                "bool_or(side = 'old') AS in_old",
                "bool_or(side = 'new') AS in_new",
                *amounts,
            )
        )
        .filter(
            "NOT (in_old AND in_new AND old_cash <=> new_cash AND old_shares <=> new_shares)"
        )
        .selectExpr(
            "fetch_id",
            "ex_date",
            "ticker",
            "prev_fetch_id",
            """CASE WHEN NOT in_old THEN 'added'
                    WHEN NOT in_new THEN 'withdrawn'
                    ELSE 'changed'
               END AS change_kind""",
            "old_cash",
            "new_cash",
            "old_shares",
            "new_shares",
        )
    )


def refetch_worklist(
    lists: DataFrame,
    fetches: DataFrame,
    audit_log: DataFrame,
    stale_after_days: int = 90,
) -> DataFrame:
    """Return the tickers in ``lists`` to refetch, as of the latest fetch date of any ticker."""
    fetch_status = fetches.groupBy("ticker").agg(
        *exprs(
            "max(struct(fetched_at, fetch_id, fetch_ok)) AS latest",
            "max(struct(fetched_at, fetch_id)) FILTER (WHERE fetch_ok) AS success",
        )
    )
    failure_counts = (
        salted_join(
            fetches.filter("NOT fetch_ok"),
            fetch_status,
            ["ticker"],
            hash_salt("fetch_id"),
        )
        .filter("success IS NULL OR struct(fetched_at, fetch_id) > success")
        .groupBy("ticker")
        .agg(*exprs("count(*) AS n_failures"))
    )
    as_of_date = fetches.selectExpr("CAST(max(fetched_at) AS DATE)").scalar()
    return (
        lists.groupBy("ticker")
        .agg(*exprs("count(DISTINCT list_id) AS n_lists"))
        .join(fetch_status, "ticker", "left")
        .join(failure_counts, "ticker", "left")
        .join(audit_log, "ticker", "left")
        .withColumn("today", as_of_date)
        .selectExpr(
            "ticker",
            f"""CASE WHEN latest IS NULL THEN 'never_fetched'
                     WHEN NOT latest.fetch_ok THEN 'last_failed'
                     WHEN datediff(today, latest.fetched_at) > {int(stale_after_days)} THEN 'stale'
                     WHEN last_missing_date != '' THEN 'open_gap'
                END AS reason""",
            "CAST(success.fetched_at AS DATE) AS last_success_date",
            "coalesce(n_failures, 0) AS n_failures_since",
            "n_lists",
        )
        .filter("reason IS NOT NULL")
    )


def retry_sessions(
    fetches: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Sessionize fetches by inactivity gap, merging them into any ``existing_sessions``.

    Fetches in the same ``SESSION_GAP_MINUTES`` time bucket always share a session, so they are
    pre-aggregated. This bounds the per-ticker sort by the number of buckets. A late-arriving
    fetch can merge two sessions.
    """
    aggregations = exprs(
        "min(first_at) AS first_at",
        "max(last_fetch) AS last_fetch",
        "sum(n_attempts) AS n_attempts",
        "sum(n_failed) AS n_failed",
    )
    intervals = (
        fetches.selectExpr(
            "ticker",
            f"{time_slot('fetched_at', SESSION_GAP_MINUTES)} AS slot",
            "fetched_at AS first_at",
            "struct(fetched_at, fetch_id, fetch_ok) AS last_fetch",
            "1 AS n_attempts",
            "int(NOT fetch_ok) AS n_failed",
        )
        .groupBy("ticker", "slot")
        .agg(*aggregations)
        .drop("slot")
    )
    if existing_sessions is not None:
        intervals = intervals.unionByName(existing_sessions)
    time_window = "PARTITION BY ticker ORDER BY first_at, last_fetch"
    max_prior_end = f"max(last_fetch.fetched_at) OVER ({time_window} {PRECEDING_FRAME})"
    return (
        intervals.selectExpr(
            "*",
            f"first_at > {max_prior_end} + INTERVAL {SESSION_GAP_MINUTES} MINUTES AS after_pause",
        )
        .selectExpr(
            "*",
            f"count_if(after_pause) OVER ({time_window} {CUMULATIVE_FRAME}) AS session_no",
        )
        .groupBy("ticker", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )
