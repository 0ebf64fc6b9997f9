"""Batch handlers for the stream of download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.operators.bars import nullify_non_finite
from exdate.operators.feed_reports import SESSION_KEY, retry_sessions
from exdate.operators.refresh import HISTORY_KEY, apply_all_downloads
from exdate.operators.selection import build_ticker_request
from exdate.operators.skew import join_aggregates
from exdate.session import checkpoint
from exdate.sources.store import StoredTable
from exdate.streaming.runner import BatchHandler


def make_history_handler(
    history: StoredTable,
    fetch_log: StoredTable,
    initial_history: DataFrame,
    feed: DataFrame,
) -> BatchHandler:
    """Create a handler that merges the ``feed`` rows of each successful fetch into ``history``.

    The table is seeded from ``initial_history``. Each batch is merged incrementally, reading only
    its ``fetch_id`` range of the feed. Earlier downloads take precedence even when they arrive out
    of order, so a ticker with a late-arriving fetch is rebuilt from all its fetches in ``fetch_log``.
    """

    def handle_batch(fetches: DataFrame, tag: str) -> None:
        if not history.exists():
            history.replace(nullify_non_finite(initial_history))
        new_fetches = fetch_log.append(
            fetches.filter("fetch_ok").drop("error_text"), tag
        )
        tickers = checkpoint(_get_affected_tickers(new_fetches, fetch_log.read()))

        def filter_affected(rows: DataFrame, condition: str = "true") -> DataFrame:
            return join_aggregates(
                rows, tickers.filter(condition).select("ticker"), ["ticker"]
            )

        base_history = filter_affected(initial_history, "is_late").unionByName(
            filter_affected(history.read(), "NOT is_late"), True
        )
        pending_fetches = checkpoint(
            filter_affected(fetch_log.read(), "is_late").unionByName(
                filter_affected(new_fetches, "NOT is_late")
            )
        )
        min_id, max_id = pending_fetches.selectExpr(
            "nvl(min(fetch_id), 1)", "nvl(max(fetch_id), 0)"
        ).first()
        merged = apply_all_downloads(
            base_history,
            pending_fetches,
            feed.filter(f"fetch_id BETWEEN {min_id} AND {max_id}"),
        )
        history.exchange(filter_affected, merged, HISTORY_KEY, tag)

    return handle_batch


def _get_affected_tickers(new_fetches: DataFrame, all_fetches: DataFrame) -> DataFrame:
    """Return the batch's tickers, flagging those with out-of-order fetches as ``is_late``.

    A ticker is late if a previous batch had a fetch at least as recent as its oldest new fetch.
    """
    sort_key = "struct(fetched_at, fetch_id)"
    batch_stats = new_fetches.groupBy("ticker").agg(
        *exprs(f"min({sort_key}) AS oldest", "count(*) AS n_new")
    )
    return (
        join_aggregates(all_fetches, batch_stats, ["ticker"])
        .groupBy("ticker")
        .agg(*exprs(f"count_if({sort_key} >= oldest) > max(n_new) AS is_late"))
    )


def make_retry_session_handler(sessions: StoredTable) -> BatchHandler:
    """Create a handler that starts, extends and merges retry sessions."""

    def handle_batch(fetches: DataFrame, tag: str) -> None:
        filter_affected = build_ticker_request(sessions.spark, fetches).select
        existing_sessions = (
            filter_affected(sessions.read()) if sessions.exists() else None
        )
        sessions.exchange(
            filter_affected,
            retry_sessions(fetches, existing_sessions),
            SESSION_KEY,
            tag,
        )

    return handle_batch
