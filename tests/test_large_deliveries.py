"""Test that multi-task inputs are shuffled once, without sorting, and match single-task results."""

import pytest

from exdate.operators import bars, sizing
from exdate.operators.adjust import adjust_prices
from exdate.operators.factors import qfq_close
from exdate.plans import catalog
from exdate.sources.tables import Market
from tests.builders import bar, make_df, history, write_market
from tests.comparing import assert_rows
from tests.test_growth import DAYS, TICKERS, count_shuffled_rows

DAILY_BARS = [
    bar(t, trade_date, 10 + (int(t) + n) % 7)
    for t in TICKERS
    for n, trade_date in enumerate(DAYS)
]
POLLED_BARS = [bar(TICKERS[0], DAYS[n % 3], 20 + n % 5) for n in range(6000)]
CORRECTED_BARS = [bar(ticker, DAYS[9], 30) for ticker in TICKERS]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_market(
        tmp_path_factory.mktemp("market"),
        daily_bars=DAILY_BARS + 2 * (POLLED_BARS + CORRECTED_BARS),
        local_actions=history([("01-05", 10, 0)], ticker=TICKERS[0]),
    )


@pytest.fixture
def assert_shuffled_once(spark, market, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def check_query(query_name, extra_rows=0):
        single_task_df = catalog()[query_name](session, market)
        monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 32 << 10)
        multi_task_df = catalog()[query_name](session, market)
        assert count_shuffled_rows(multi_task_df) < 1.1 * len(DAILY_BARS) + extra_rows
        assert_rows(multi_task_df, single_task_df)

    return check_query


def test_top_movers_shuffle_bars_only_for_adjustment_and_ranking(assert_shuffled_once):
    assert_shuffled_once("daily_top_movers", extra_rows=len(DAILY_BARS))


def test_forward_adjusted_closes_shuffle_each_bar_once(assert_shuffled_once):
    assert_shuffled_once("forward_adjusted_close")


N_LONG, LONG_DAYS = 12, 10_500


@pytest.fixture(scope="module")
def long_histories(spark, tmp_path_factory):
    """Create decades of bars with no duplicates; one ticker doubles its shares on the last day."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    market = Market(session, str(tmp_path_factory.mktemp("market")))
    session.range(N_LONG * LONG_DAYS).selectExpr(
        "id AS bar_id",
        f"string(id DIV {LONG_DAYS}) AS ticker",
        f"DATE'2024-12-31' - int(id % {LONG_DAYS}) AS trade_date",
        "if(id = 0, 5D, 10D) AS close_price",
        "TIMESTAMP_NTZ'2024-12-31 17:00:00' AS loaded_at",
    ).write.parquet(market.path("daily_bars"))
    actions = make_df(session, "local_actions", history([("12-31", 0, 10)], ticker="0"))
    actions.write.parquet(market.path("local_actions"))
    return market


def test_long_histories_are_shuffled_once(long_histories, monkeypatch):
    monkeypatch.setattr(bars, "tasks_for_files", lambda deliveries: 2)
    closes = catalog()["forward_adjusted_close"](
        long_histories.spark, long_histories.folder
    )
    close_counts = closes.groupBy("ticker", "qfq_close").count()
    assert count_shuffled_rows(close_counts) < 1.1 * N_LONG * LONG_DAYS
    assert_rows(
        close_counts, [(str(n), 10 if n else 5, LONG_DAYS) for n in range(N_LONG)]
    )


def test_only_polled_ticker_is_preaggregated_among_long_histories(long_histories):
    polled_bars = long_histories.spark.range(60_000).selectExpr(
        f"{N_LONG * LONG_DAYS} + id AS bar_id",
        "'polled' AS ticker",
        "DATE'2024-12-31' AS trade_date",
        "double(id + 1) AS close_price",
        "TIMESTAMP_NTZ'2024-12-31 15:00:00' AS loaded_at",
    )
    deliveries = long_histories.deliveries.unionByName(
        polled_bars, allowMissingColumns=True
    )
    adjusted = adjust_prices(
        bars.current_bars(deliveries, 2), long_histories.actions, tasks=2
    )
    close_counts = qfq_close(adjusted).groupBy("ticker", "qfq_close").count()
    assert count_shuffled_rows(close_counts) < 1.1 * N_LONG * LONG_DAYS
    expected_daily = [(str(n), 10 if n else 5, LONG_DAYS) for n in range(N_LONG)]
    assert_rows(close_counts, [*expected_daily, ("polled", 60_000, 1)])
