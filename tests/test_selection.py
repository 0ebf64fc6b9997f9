"""Test that ticker requests of any size filter before the first shuffle and keep all matches."""

import pytest

from exdate.jobs.adjust import store_adjusted
from exdate.jobs.audit import audit_tickers
from exdate.operators import selection
from exdate.operators.audit import upsert_audit_log
from exdate.operators.bars import BAR_KEY
from exdate.operators.selection import build_ticker_request
from exdate.plans import steps
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market
from tests.builders import history, series, write_market
from tests.comparing import assert_rows, assert_same_table, run_named_statement

TRADED_TICKERS = [f"{n:06d}" for n in range(0, 1_000_000, 500)]
SELECTED_TICKERS = TRADED_TICKERS[::399]


@pytest.fixture(scope="module", params=[6, 60_000, 500_000])
def market(request, spark, tmp_path_factory):
    """Build a market of 2,000 tickers and a list of six, padded to size with unknown tickers."""

    def make_bars(second_close):
        return [
            bar
            for t in TRADED_TICKERS
            for bar in series(t, {"01-02": 10, "01-03": second_close})
        ]

    requested_tickers = [
        *SELECTED_TICKERS,
        *(f"{2 * n + 1:06d}" for n in range(request.param - len(SELECTED_TICKERS))),
    ]
    data_dir = write_market(
        tmp_path_factory.mktemp("market"),
        daily_bars=make_bars(5),
        hfq_bars=make_bars(10),
        qfq_bars=make_bars(10),
        local_actions=[
            row
            for t in TRADED_TICKERS[::2]
            for row in history([("01-03", 0, 10)], ticker=t)
        ],
        ticker_lists=[
            {"ticker": ticker} for ticker in requested_tickers + SELECTED_TICKERS
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return Market(session, data_dir)


def count_scan_shuffle_rows(df):
    """Execute ``df`` and count the shuffle records written by stages that scan Parquet files."""
    df.collect()

    def visit(node):
        children = node.children()
        child_results = [visit(children.apply(n)) for n in range(children.size())]
        in_scan_stage = node.nodeName().startswith("Scan parquet") or any(
            has_scan for has_scan, _ in child_results
        )
        n_rows = sum(count for _, count in child_results)
        if node.nodeName() == "Exchange" and in_scan_stage:
            return False, n_rows + node.metrics().apply("shuffleRecordsWritten").value()
        return in_scan_stage, n_rows

    plan = df._jdf.queryExecution().executedPlan()
    assert len(plan.toString()) < 30_000, "the request itself is not part of the plan"
    return visit(plan)[1]


def test_bars_are_filtered_by_ticker_before_shuffle(market):
    selected_bars = steps.select_tickers(market.spark, market.folder)
    assert (
        2 * len(SELECTED_TICKERS)
        <= count_scan_shuffle_rows(selected_bars)
        < 2 * len(TRADED_TICKERS) / 50
    )
    assert_same_table(
        selected_bars.toArrow(), run_named_statement(market.folder, "select_tickers")
    )


def test_audit_filters_series_and_actions_before_shuffle(market):
    findings = audit_tickers(market, market.actions, market.lists)
    assert (
        6 * len(SELECTED_TICKERS)
        <= count_scan_shuffle_rows(findings)
        < 6.5 * len(TRADED_TICKERS) / 50
    )
    audit_log = upsert_audit_log(market.audit_log, findings)
    assert_same_table(
        audit_log.toArrow(), run_named_statement(market.folder, "audit_actions")
    )


def test_stored_bars_are_replaced_and_read_only_for_selected_tickers(market, tmp_path):
    table = StoredTable(market.spark, str(tmp_path))
    store_adjusted(table, market.deliveries, market.actions.limit(0))
    store_adjusted(table, market.deliveries, market.actions, market.lists)
    assert table.read().count() == 2 * len(TRADED_TICKERS)
    assert_rows(
        table.read().filter("n_actions > 0").select("ticker"),
        [(t,) for t in SELECTED_TICKERS[::2]],
    )

    table.upsert(table.read(), BAR_KEY)
    ticker_request = build_ticker_request(market.spark, market.lists)
    selected_bars = ticker_request.settle(table.read(prune=ticker_request.prune))
    assert count_scan_shuffle_rows(selected_bars) < 6 * len(TRADED_TICKERS) / 50
    assert selected_bars.count() == 2 * len(SELECTED_TICKERS)


@pytest.mark.parametrize(
    ("n_names", "broadcast_bytes"), [(0, 0), (5, 0), (200, 10**6), (200, 16)]
)
def test_tickers_match_exactly_even_with_saturated_filter(
    spark, monkeypatch, n_names, broadcast_bytes
):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", broadcast_bytes)
    tickers = ["", "o'\\${x}", "茅台", " 1", *map(str, range(0, 400, 2))][:n_names]
    other_tickers = [None, "1 ", "01", "茅", *map(str, range(1, 99, 2))]
    df = spark.createDataFrame(
        [(7, t) for t in 2 * tickers + other_tickers], "rows INT, ticker STRING"
    )
    tickers_df = spark.createDataFrame(
        [(t,) for t in [*tickers, *tickers, None]], "ticker STRING"
    )
    for ticker_request in (
        build_ticker_request(spark, [*tickers, *tickers, None]),
        build_ticker_request(spark, tickers_df),
    ):
        assert ticker_request.count == ticker_request.tickers.count() == n_names
        assert_rows(ticker_request.select(df), [(7, t) for t in 2 * tickers])
        assert_rows(ticker_request.exclude(df), [(7, t) for t in other_tickers])
