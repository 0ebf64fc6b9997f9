"""Incrementally sync stored adjusted bars with their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.jobs.adjust import upsert_deliveries, store_adjusted
from exdate.operators.actions import default_amounts
from exdate.operators.selection import TickerRequest, build_ticker_request
from exdate.session import checkpoint
from exdate.sources.drift import list_parquet
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market


def catch_up(
    adjusted: StoredTable,
    ledger: StoredTable,
    market: Market,
    history: DataFrame,
    request: TickerRequest,
) -> DataFrame:
    """Update the requested tickers' stored bars to match a full recompute, and return them.

    ``ledger`` tracks the delivery files and ticker histories processed by the last run. Tickers
    that are new or whose history changed are fully recomputed. For the rest, only new files and
    the quarters they affect are read.

    All requested tickers are recomputed if a tracked file was modified or deleted, or if the ledger
    does not match the table version, e.g. after an interruption between the two writes or a write
    by another job.
    """
    inputs = _snapshot_inputs(market, history, request)
    new_inputs = (
        _find_new_inputs(inputs, ledger)
        if (ledger.tag() or "").startswith(_ledger_owner_prefix(adjusted))
        else None
    )
    if new_inputs is None:
        store_adjusted(adjusted, market.deliveries, history, request)
    else:
        stale = build_ticker_request(market.spark, new_inputs)
        if stale.count:
            store_adjusted(adjusted, market.deliveries, history, stale)
        if new_files := [
            path for (path,) in new_inputs.select("path").dropna().collect()
        ]:
            new_deliveries = market.part("daily_bars", new_files)
            upsert_deliveries(
                adjusted, stale.exclude(request.select(new_deliveries)), history
            )
    ledger.replace(inputs, f"{_ledger_owner_prefix(adjusted)}{ledger.version()}")
    return request.settle(adjusted.read(prune=request.prune))


def _ledger_owner_prefix(adjusted: StoredTable) -> str:
    return f"adjusted-{adjusted.version()}/"


def _snapshot_inputs(
    market: Market, history: DataFrame, request: TickerRequest
) -> DataFrame:
    """Return a row per delivery file ``path`` and per ``ticker``, fingerprinted in ``mark``."""
    file_fingerprints = list_parquet(
        market.spark, [market.path("daily_bars")]
    ).selectExpr("path", "xxhash64(path, length, modificationTime) AS mark")
    action_hashes = (
        default_amounts(request.prune(history).filter("ex_date IS NOT NULL"))
        .groupBy("ticker")
        .agg(
            *exprs(
                "bit_xor(xxhash64(seq, ex_date, cash_per_10, shares_per_10)) AS terms"
            )
        )
    )
    tickers = request.tickers.join(action_hashes, "ticker", "left")
    ticker_fingerprints = tickers.selectExpr(
        "ticker", "xxhash64(ticker, terms) AS mark"
    )
    return file_fingerprints.unionByName(ticker_fingerprints, allowMissingColumns=True)


def _find_new_inputs(inputs: DataFrame, ledger: StoredTable) -> DataFrame | None:
    """Return inputs not in the ledger, or ``None`` if a tracked file was modified or deleted."""
    processed = ledger.read()
    if (
        not processed.filter("path IS NOT NULL")
        .join(inputs, "mark", "left_anti")
        .isEmpty()
    ):
        return None
    return checkpoint(inputs.join(processed, "mark", "left_anti"))
