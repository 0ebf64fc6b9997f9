"""Keep the stored audit log up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.operators.alignment import align_series
from exdate.operators.audit import TOLERANCE, Matching, audit_actions, upsert_audit_log
from exdate.operators.selection import Tickers, build_ticker_request
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market


def audit_tickers(
    market: Market,
    actions: DataFrame,
    tickers: Tickers = None,
    tolerance: float = TOLERANCE,
    match: Matching = "exact",
) -> DataFrame:
    """Return audit findings for the requested tickers that have all three price series.

    The series and actions are pruned to the requested tickers before the first shuffle, regardless
    of how many are requested.
    """
    series = market.price_series
    request = build_ticker_request(market.spark, tickers)
    if request is not None:
        series = map(request.prune, series)
        actions = request.prune(actions)
    aligned = align_series(*series)
    selected = aligned if request is None else request.settle(aligned)
    return audit_actions(selected, actions, tolerance, match)


def store_findings(
    log: StoredTable, findings: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert audit findings into the log and return the updated log.

    If given, ``initial`` seeds the first run, for example with a log imported from another system.
    """
    existing = log.read(default=findings.limit(0) if initial is None else initial)
    return log.replace(upsert_audit_log(existing, findings))
