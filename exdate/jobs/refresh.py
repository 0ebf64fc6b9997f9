"""Keep the stored action history up to date."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from exdate.operators.refresh import (
    Side,
    fetch_outcomes,
    latest_downloads,
    latest_fetches,
    refresh_actions,
    refresh_status,
)
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market

logger = logging.getLogger(__name__)


def store_refreshed(
    history: StoredTable,
    initial: DataFrame,
    fetches: DataFrame,
    feed: DataFrame,
    prefer: Side = "local",
    tag: str | None = None,
) -> DataFrame:
    """Merge the latest downloads into the stored history, or into ``initial`` on the first run.

    Return the new history. If the write fails, the previous version remains current.
    """
    refreshed = refresh_actions(
        history.read(initial), latest_downloads(fetches, feed), prefer
    )
    return history.replace(refreshed, tag)


def merge_new_fetches(
    history: StoredTable, ledger: StoredTable, market: Market
) -> DataFrame:
    """Merge each ticker's latest download unless it is already merged; return the history.

    ``ledger`` acts as a write-ahead log: fetches are recorded there first, then the history is
    written and tagged with the ledger version. If a run stops between the two writes, the next run
    detects the stale tag and applies the pending fetches.
    """

    def apply_pending_fetches() -> DataFrame:
        tag = f"fetches/{ledger.version()}"
        if history.tag() == tag:
            return history.read()
        new_fetches = ledger.read().filter("is_new")
        return store_refreshed(
            history, market.actions, new_fetches, market.feed, tag=tag
        )

    entries = latest_fetches(market.fetches).selectExpr("*", "true AS is_new")
    if ledger.exists():
        current = apply_pending_fetches()
        existing = ledger.read().drop("is_new")
        join_keys = ["ticker", "fetch_id"]
        entries = (
            latest_fetches(existing.union(market.fetches.select(*existing.columns)))
            .join(existing.selectExpr(*join_keys, "false AS is_new"), join_keys, "left")
            .fillna({"is_new": True})
        )
        if entries.filter("is_new").isEmpty():
            return current
    ledger.replace(entries)
    return apply_pending_fetches()


def refresh_and_report(
    history: StoredTable,
    initial: DataFrame,
    fetches: DataFrame,
    feed: DataFrame,
    prefer: Side = "local",
) -> DataFrame:
    """Run ``store_refreshed`` and return each fetched ticker's status, even if the write fails."""
    before = history.read(initial)
    try:
        after, saved = store_refreshed(history, initial, fetches, feed, prefer), True
    except (OSError, Py4JJavaError, PySparkException):
        logger.exception("could not store the refreshed history at %s", history.path)
        after, saved = before, False
    return refresh_status(fetch_outcomes(fetches, feed, saved), before, after)
