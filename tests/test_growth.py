"""Scaling tests: shuffle volume scales with batch size, and task count with input size."""

import re
from datetime import datetime, timedelta

import pytest

from exdate.jobs.adjust import (
    compute_delivery_changes,
    upsert_deliveries,
    store_adjusted,
)
from exdate.jobs.ingest import upsert_bars
from exdate.operators import incremental
from exdate.operators.adjust import adjust_prices
from exdate.operators.alignment import series_deliveries
from exdate.operators.bars import current_bars
from exdate.operators.factors import qfq_close
from exdate.operators.market import list_indices
from exdate.operators.versions import bar_updates
from exdate.plans import catalog
from exdate.session import checkpoint
from exdate.sources.store import StoredTable
from exdate.streaming import bars as streams
from tests.builders import bar, day, make_df, history
from tests.comparing import assert_rows

TICKERS = [f"{n:06d}" for n in range(40)]
*DAYS, NEXT_DAY = (day("01-01") + timedelta(n) for n in range(201))
HISTORICAL_BARS = [
    bar(ticker, trade_date, 10) for ticker in TICKERS for trade_date in DAYS
]
LATEST_BARS = [
    bar(TICKERS[0], DAYS[3], 5),
    *(bar(ticker, NEXT_DAY, 10) for ticker in TICKERS),
]


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with auto-broadcast and AQE disabled and a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def table(session, tmp_path):
    return lambda name: StoredTable(session, str(tmp_path / name))


@pytest.fixture(scope="module")
def actions(session):
    return make_df(
        session, "local_actions", history([("01-05", 10, 0)], ticker=TICKERS[0])
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()

    def visit(node):
        children = node.children()
        child_total = sum(visit(children.apply(n)) for n in range(children.size()))
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    return visit(df._jdf.queryExecution().executedPlan())


def test_late_bar_does_not_shuffle_history_of_other_tickers(session, table, actions):
    store_adjusted(
        table("adjusted"), make_df(session, "daily_bars", HISTORICAL_BARS), actions
    )
    changes = compute_delivery_changes(
        table("adjusted"), make_df(session, "daily_bars", LATEST_BARS), actions
    )
    assert count_shuffled_rows(changes) < len(HISTORICAL_BARS) / 10
    assert changes.count() == len(LATEST_BARS) + 1


def test_latest_of_many_versions_in_batch_replaces_stored_bar(
    session, table, actions, monkeypatch
):
    monkeypatch.setattr(incremental, "BUSY_DELIVERIES", 1000)
    n_versions = {TICKERS[0]: 1001, TICKERS[1]: 3}
    polled = [
        bar(ticker, DAYS[3], 11 + n)
        for ticker in n_versions
        for n in range(n_versions[ticker])
    ]
    store_adjusted(
        table("adjusted"), make_df(session, "daily_bars", HISTORICAL_BARS), actions
    )
    changes = upsert_deliveries(
        table("adjusted"), make_df(session, "daily_bars", polled), actions
    )
    closes = changes.select("close_price", "was.close_price")
    assert_rows(closes, [(1011, 10), (10, 10), (13, 10), (10, 10)])
    expected = adjust_prices(
        current_bars(make_df(session, "daily_bars", HISTORICAL_BARS + polled)), actions
    )
    assert_rows(table("adjusted").read().select(*expected.columns), expected)


def test_alerts_are_recomputed_only_from_first_changed_date_per_ticker(
    session, table, actions
):
    alerts, shuffle_counts = table("alerts"), []
    handler = streams.make_alert_handler(alerts, table("closes"), actions)
    handler(
        series_deliveries(*[make_df(session, "hfq_bars", HISTORICAL_BARS)] * 3), "0"
    )

    def spy_exchange(scope, df, key, tag):
        shuffle_counts.append(count_shuffled_rows(df))
        table("alerts").exchange(scope, df, key, tag)

    alerts.exchange = spy_exchange
    batch = (
        make_df(session, "hfq_bars", rows)
        for rows in (LATEST_BARS, LATEST_BARS[1:], LATEST_BARS[1:])
    )
    handler(series_deliveries(*batch), "1")
    assert shuffle_counts[0] < len(HISTORICAL_BARS) / 5
    active_alerts = alerts.read().select("trade_date", "raw_ret", "recorded")
    assert_rows(active_alerts, [(DAYS[3], -0.5, False), (DAYS[4], 1, True)])


def test_batch_with_new_column_shuffles_only_stored_bars_on_matching_dates(session):
    historical = make_df(session, "daily_bars", HISTORICAL_BARS).selectExpr(
        "'raw' AS series", "*"
    )
    latest = make_df(session, "daily_bars", LATEST_BARS).selectExpr(
        "'raw' AS series", "*", "7 AS lots"
    )
    updates = bar_updates(latest, checkpoint(bar_updates(historical)))
    assert count_shuffled_rows(updates) == len(LATEST_BARS) + len(TICKERS)
    assert_rows(
        updates.select("bar_id", "lots"), [(row["bar_id"], 7) for row in LATEST_BARS]
    )


def test_bars_are_aggregated_by_month_before_joining_ticker_lists(session):
    bars = make_df(session, "daily_bars", HISTORICAL_BARS)
    adjusted = bars.selectExpr(
        "*", "dayofyear(trade_date) AS ordinal", "2D AS adj_factor"
    )
    entries = [{"list_id": n, "ticker": TICKERS[n % len(TICKERS)]} for n in range(400)]
    indices = list_indices(adjusted, make_df(session, "ticker_lists", entries))
    assert count_shuffled_rows(indices) < len(entries) * len(DAYS) / 10
    january = indices.filter("month(month_start) = 1").select(
        "n_days", "n_members", "month_growth"
    )
    assert_rows(january, [(31, 1, 2**31)] * len(entries))


def test_read_does_not_shuffle_dates_without_updates(session, table):
    for rows in (HISTORICAL_BARS, LATEST_BARS):
        batch = make_df(session, "hfq_bars", rows).selectExpr("'hfq' AS series", "*")
        upsert_bars(table("current"), table("undated"), batch)
    stored = table("current").read()
    updated_days = {row["trade_date"] for row in LATEST_BARS}
    assert count_shuffled_rows(stored) == len(LATEST_BARS) + len(updated_days) + len(
        TICKERS
    )
    latest_ids = {
        (row["ticker"], row["trade_date"]): (row["bar_id"],)
        for row in HISTORICAL_BARS + LATEST_BARS
    }
    assert_rows(stored.select("bar_id"), list(latest_ids.values()))


def test_read_does_not_shuffle_rows_with_latest_schema(session, table, actions):
    handler = streams.make_adjustment_handler(table("adjusted"), actions)
    for trade_date, turnover in zip(DAYS, ["1L", "2.5D", "3L"], strict=False):
        batch = make_df(
            session, "daily_bars", [bar(ticker, trade_date, 10) for ticker in TICKERS]
        )
        handler(batch.selectExpr("*", f"{turnover} AS turnover"), str(trade_date))
    stored = table("adjusted").read()
    older_rows = newer_keys = 2 * len(TICKERS)
    assert count_shuffled_rows(stored) <= older_rows + newer_keys
    assert_rows(stored.select("turnover"), [(1,), (2.5,), (3,)] * len(TICKERS))


def max_shuffle_partitions(df, first_key):
    """Return the largest partition count among shuffles whose leading key is `first_key`."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(
        map(
            int,
            re.findall(rf"Exchange hashpartitioning\({first_key}#.*, (\d+)\)", plan),
        )
    )


def test_hourly_stats_parallelism_scales_with_receipt_count(session, table):
    hourly, upserted_dfs = table("hourly"), []
    hourly.upsert = lambda df, key, tag: upserted_dfs.append(df)
    deliveries = session.range(900_000).selectExpr(
        "id % 1000 AS bar_id",
        "string(id % 100) AS ticker",
        "DATE'2024-01-02' AS trade_date",
        "1D AS close_price",
        "TIMESTAMP_NTZ'2024-01-03 09:30:00' AS loaded_at",
    )
    streams.make_hourly_stats_handler(hourly, table("receipts"))(deliveries, "0")
    assert max_shuffle_partitions(upserted_dfs[0], "hour_start") == 3
    assert_rows(upserted_dfs[0], [(datetime(2024, 1, 3, 9), 1000, 100, 1000, 0, 0, 1)])


@pytest.fixture(scope="module")
def markets(session, actions, tmp_path_factory):
    """Create two data directories, the second with four times as many tickers as the first."""
    folders = [str(tmp_path_factory.mktemp("market")) for _ in range(2)]
    for folder, n_tickers in zip(folders, (500, 2000), strict=True):
        session.range(n_tickers * 250).selectExpr(
            "id AS bar_id",
            "string(id DIV 250) AS ticker",
            "DATE'2024-01-01' + int(id % 250) AS trade_date",
            *(
                f"rand({n}) AS {p}_price"
                for n, p in enumerate(["open", "high", "low", "close"])
            ),
        ).write.parquet(f"{folder}/daily_bars.parquet")
        actions.write.parquet(f"{folder}/local_actions.parquet")
    return folders


def test_top_movers_parallelism_scales_with_bar_count(session, markets):
    n_small, n_large = (
        max_shuffle_partitions(catalog()["daily_top_movers"](session, m), "ticker")
        for m in markets
    )
    assert n_large >= 3 * n_small


def test_forward_adjustment_parallelism_scales_with_bar_count(session, markets):
    query = catalog()["forward_adjusted_close"]
    n_small, n_large = (
        max_shuffle_partitions(query(session, market), "ticker") for market in markets
    )
    assert n_large >= 3 * n_small


def test_qfq_close_preserves_adjustment_partitioning(session, actions):
    closes = qfq_close(
        adjust_prices(make_df(session, "daily_bars", HISTORICAL_BARS), actions, tasks=5)
    )
    by_partition = closes.selectExpr(
        "spark_partition_id() AS task", "qfq_close"
    ).groupBy("task")
    counts = [count for _, count in by_partition.agg({"qfq_close": "count"}).collect()]
    assert (
        len(counts) == 5
        and sum(counts) == len(HISTORICAL_BARS)
        and max(counts) < len(HISTORICAL_BARS) / 2
    )
