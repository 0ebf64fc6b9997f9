"""Test price adjustment against hand-calculated results."""

import math
from itertools import pairwise

import pytest

from exdate.operators.adjust import adjust_prices
from exdate.operators.bars import current_bars
from exdate.operators.factors import hfq_close, qfq_close
from exdate.operators.ledger import (
    order_conflicts,
    pending_reference_prices,
    price_ledger,
)
from exdate.operators.selection import select_tickers
from tests.builders import bar, day, make_df, history, series
from tests.comparing import assert_rows

TWO_BARS = {"01-05": 20, "01-08": 9}

CASES = {
    "basic": (
        {"01-02": 10, "01-03": 11, "01-04": 5.5, "01-08": 4.5, "01-09": 4.95},
        [
            ("01-01", 9, 9),
            ("01-04", 10, 10),
            ("01-06", 5, None),
            ("02-01", 9, 9),
            (None, 9, 9),
        ],
    ),
    "cash_first": (TWO_BARS, [("01-06", 20, None), ("01-08", None, 10)]),
    "shares_first": (TWO_BARS, [("01-08", None, 10), ("01-06", 20, None)]),
    "repeated": (TWO_BARS, [("01-08", 20, math.nan)] * 2),
    "on_first_bar": (TWO_BARS, [("01-05", 1, None)]),
    "overpaid": (TWO_BARS, [("01-08", 300, None)]),
    "no_shares_left": (TWO_BARS, [("01-08", 0, -10), ("01-08", 1, 0)]),
    "plain": ({**TWO_BARS, "01-09": 12}, []),
    "null_close": ({"01-02": 10, "01-03": None, "01-04": 12}, []),
    "nan_close": ({"01-02": 10, "01-03": math.nan, "01-04": 12}, []),
    "after_null_close": ({"01-02": 10, "01-03": None, "01-04": 12}, [("01-04", 1, 0)]),
    "zero_close": ({"01-02": 10, "01-03": 0, "01-04": 12}, []),
    "no_bars": ({}, [("01-05", 1, 1)]),
}


@pytest.fixture(scope="module")
def column(spark):
    """Return a function that looks up a ticker's result column, ordered by trade date."""
    bars = [
        row
        for t, (closes, _) in CASES.items()
        for row in series(t, closes, vendor_pct=2)
    ]
    actions = [
        row for t, (_, terms) in CASES.items() for row in history(terms, ticker=t)
    ]
    adjusted = adjust_prices(
        current_bars(make_df(spark, "daily_bars", bars[::-1])),
        make_df(spark, "local_actions", actions[::-1]),
    )
    rows = sorted(
        qfq_close(hfq_close(adjusted)).collect(), key=lambda row: row.trade_date
    )
    return lambda ticker, name: pytest.approx(
        [r[name] for r in rows if r.ticker == ticker]
    )


def test_actions_roll_forward_to_next_bar_within_trading_range(column):
    assert column("basic", "ordinal") == [0, 1, 2, 3, 4]
    assert column("basic", "n_actions") == [0, 0, 1, 1, 0]
    assert column("basic", "prev_close") == [None, 10, 5, 5, 4.5]
    assert column("basic", "true_pct") == [2, 10, 10, -10, 10]
    assert column("basic", "adj_factor") == [1.02, 1.1, 1.1, 0.9, 1.1]


def test_hfq_is_anchored_to_first_close_and_qfq_to_last(column):
    assert column("basic", "hfq_close") == [10, 11, 12.1, 10.89, 11.979]
    assert column("basic", "qfq_close") == [4.1322314050, 4.5454545455, 5, 4.5, 4.95]


def test_adjusted_closes_equal_raw_closes_without_actions(column):
    assert column("plain", "hfq_close") == [20, 9, 12]
    assert column("plain", "qfq_close") == [20, 9, 12]


def test_actions_on_same_bar_compound_in_stored_order(column):
    assert column("cash_first", "prev_close") == [None, 9]
    assert column("shares_first", "prev_close") == [None, 8]
    assert column("repeated", "prev_close") == [None, 16]


def test_action_on_first_bar_yields_null_return(column):
    assert column("on_first_bar", "true_pct") == [None, -55]
    assert column("on_first_bar", "hfq_close") == [20, 9]


def test_negative_price_is_preserved_and_division_by_zero_yields_null(column):
    assert column("overpaid", "prev_close") == [None, -10]
    assert column("overpaid", "adj_factor") == [1.02, -0.9]
    assert column("no_shares_left", "adj_factor") == [1.02, None]


@pytest.mark.parametrize("ticker", ["null_close", "nan_close"])
def test_returns_use_forward_filled_close(column, ticker):
    assert column(ticker, "prev_close") == [None, 10, None]
    assert column(ticker, "true_pct") == [2, 0, 20]


def test_action_after_missing_close_yields_null_return(column):
    assert column("after_null_close", "true_pct") == [2, 0, None]


def test_zero_close_propagates_nulls_to_adjusted_closes(column):
    assert column("zero_close", "true_pct") == [2, -100, None]
    assert column("zero_close", "hfq_close") == [10, 0, None]
    assert column("zero_close", "qfq_close") == [None, None, 12]


def test_actions_without_bars_produce_no_rows(column):
    assert column("no_bars", "ordinal") == []


def test_current_bars_deduplicates_by_latest_load_then_highest_id(spark):
    earlier_bar = bar("a", day("01-02"), 1, bar_id=9)
    later_time = bar("a", day("01-03"), 0)["loaded_at"]
    tied_bars = [
        {**earlier_bar, "bar_id": n, "close_price": n, "loaded_at": later_time}
        for n in (3, 4, 4, 2)
    ]
    bars = make_df(spark, "daily_bars", [*tied_bars, earlier_bar, bar("a", None, 7)])
    assert [row.close_price for row in current_bars(bars).collect()] == [4]


def test_select_tickers_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        select_tickers(make_df(spark, "daily_bars", []), "000001")


@pytest.mark.parametrize("first_seq", [0, 4000, -50])
def test_long_action_lists_match_python_loop_regardless_of_other_tickers(
    spark, first_seq
):
    terms = {"tenths": (0, -9, 17), "tiny": (1, 10000, 300), "overflow": (0, -9, 320)}
    price_paths = {}
    rows = [{"ticker": "other", "seq": 4096}]
    for ticker, (cash, shares, count) in terms.items():
        prices = [10.0]
        for _ in range(count):
            prices.append((prices[-1] - cash / 10) / (1 + shares / 10))
        price_paths[ticker] = [
            price if math.isfinite(price) else None for price in prices
        ]
        for row in history([("01-08", cash, shares)] * count, ticker=ticker):
            rows.append(row | {"seq": row["seq"] + first_seq})
    actions = make_df(spark, "local_actions", rows)
    closes = {"01-05": 10, "01-08": 9}
    bars = make_df(
        spark, "daily_bars", [row for ticker in terms for row in series(ticker, closes)]
    )
    final_prices = [(ticker, path[-1]) for ticker, path in price_paths.items()]

    assert_rows(
        adjust_prices(bars, actions).filter("ordinal = 1")["ticker", "prev_close"],
        final_prices,
    )
    assert_rows(
        order_conflicts(bars, actions)["ticker", "stored_order_price"], final_prices
    )
    pending = pending_reference_prices(bars.filter("close_price = 10"), actions)
    assert_rows(pending["ticker", "reference_price"], final_prices)
    assert_rows(
        price_ledger(bars, actions)["ticker", "step_no", "price_before", "price_after"],
        [
            (t, n, *step)
            for t, path in price_paths.items()
            for n, step in enumerate(pairwise(path), 1)
        ],
    )


def test_select_tickers_handles_special_characters(spark):
    tickers = ["it's", "a\\u0041\\", "${spark.master}", "%_"]
    bars = make_df(
        spark, "daily_bars", [bar(ticker, None, 1) for ticker in [*tickers, "other"]]
    )
    assert_rows(select_tickers(bars, tickers).select("ticker"), zip(tickers))
