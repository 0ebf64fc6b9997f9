"""Nightly pipeline: refresh the action history, adjust prices, run the audit and build a report."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from exdate.functions.dates import split_list_entries
from exdate.functions.expressions import exprs
from exdate.jobs.audit import audit_tickers, store_findings
from exdate.jobs.catch_up import catch_up
from exdate.jobs.refresh import merge_new_fetches
from exdate.operators.refresh import fetch_outcomes
from exdate.operators.selection import build_ticker_request
from exdate.session import run_concurrently
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market


def run_nightly(
    market: Market, tickers: DataFrame | Collection[str], out_dir: str
) -> DataFrame:
    """Run all three jobs, writing tables under ``out_dir``; return one row per requested ticker.

    Progress is tracked in the tables, so an interrupted run can be resumed by rerunning at any time.
    No download is merged twice. Adjusted bars are updated incrementally for any changes to the
    deliveries, the action history or the request, and the audit is always recomputed. Both depend
    only on the stored history, so they run concurrently and can fail independently.
    """

    def get_table(name: str) -> StoredTable:
        return StoredTable(market.spark, f"{out_dir}/{name}")

    def run_refresh() -> DataFrame:
        return merge_new_fetches(
            get_table("action_history"), get_table("merged_fetches"), market
        )

    def run_adjust() -> DataFrame:
        return catch_up(
            get_table("adjusted_bars"),
            get_table("adjusted_from"),
            market,
            history,
            request,
        )

    def run_audit() -> tuple[DataFrame, DataFrame]:
        new_findings = get_table("audit_findings").replace(
            audit_tickers(market, history, request)
        )
        return new_findings, store_findings(
            get_table("audit_log"), new_findings, market.audit_log
        )

    history, request = run_concurrently(
        market.spark, run_refresh, lambda: build_ticker_request(market.spark, tickers)
    )
    adjusted, (findings, audit_log) = run_concurrently(
        market.spark, run_adjust, run_audit
    )

    n_missing_expr = f"bigint(size({split_list_entries('missing_dates')})) AS n_missing"
    summaries = [
        fetch_outcomes(request.prune(market.fetches), market.feed).select(
            "ticker", "status"
        ),
        request.prune(history).groupBy("ticker").agg(*exprs("count(*) AS n_history")),
        _summarize_bars(adjusted),
        findings.selectExpr("ticker", n_missing_expr),
        audit_log.select("ticker", "last_missing_date"),
    ]
    report = request.tickers
    for summary in summaries:
        report = report.join(summary, "ticker", "left")
    return report.fillna(
        {"status": "not_fetched", "n_history": 0, "n_bars": 0, "n_action_bars": 0}
    )


def _summarize_bars(adjusted: DataFrame) -> DataFrame:
    return adjusted.groupBy("ticker").agg(
        *exprs(
            "count(*) AS n_bars",
            "count_if(n_actions > 0) AS n_action_bars",
            "min(adj_factor) AS min_factor",
            "max(adj_factor) AS max_factor",
        )
    )
