"""Tests for recovering the vendor's adjustment multipliers and cash offsets from its prices."""

from datetime import date, timedelta
from random import Random

import pytest

from exdate.operators.vendor_terms import recover_terms
from tests.comparing import assert_same_table, parametrize_queries, run_named_statement

FLAGGED_BARS_SCHEMA = "ticker STRING, trade_date DATE, close_price DOUBLE, hfq_close DOUBLE, detected BOOLEAN"


def get_periods_by_ticker(spark, **closes_by_ticker):
    rows = [
        (
            ticker,
            date(1990, 1, 1) + timedelta(day),
            raw_close,
            hfq_close,
            day % 100 == 0,
        )
        for ticker, closes in closes_by_ticker.items()
        for day, (raw_close, hfq_close) in enumerate(closes)
    ]
    periods = sorted(
        recover_terms(spark.createDataFrame(rows[::-1], FLAGGED_BARS_SCHEMA)).collect()
    )
    return {
        ticker: [row[3:] for row in periods if row.ticker == ticker]
        for ticker in closes_by_ticker
    }


@parametrize_queries("recover_vendor_adjustments", on=("sample", "messy", "empty"))
def test_periods_match_reference_sql_and_terms_fit_every_bar(result, data_dir):
    assert_same_table(
        result.select(range(5)), run_named_statement(data_dir, "vendor_periods")
    )
    bars = (
        run_named_statement(data_dir, "return_divergence")
        .join(result, "ticker")
        .to_pandas()
    )
    bars = bars.query(
        "raw_close > 0 and hfq_close > 0 and first_date <= trade_date <= last_date"
    )
    assert len(bars) == sum(result["n_bars"].to_pylist())
    assert bars.eval(
        "abs(multiplier * raw_close + cash_offset - hfq_close) < 0.0051"
    ).all()


def test_recovers_known_terms_over_long_history_including_two_cent_offset(spark):
    rng = Random(5)
    expected_terms = [
        (6000, 3.217, 0),
        (300, 3.217, 0.02),
        (49, 6.434, 1.5),
        (96, 1, 4),
    ]
    raw_closes = [
        round(rng.uniform(5, 60), 2)
        for _ in range(sum(n_bars for n_bars, _, _ in expected_terms))
    ]
    bar_terms = [
        (multiplier, offset)
        for n_bars, multiplier, offset in expected_terms
        for _ in range(n_bars)
    ]
    closes = [
        (x, round(multiplier * x + offset, 2))
        for x, (multiplier, offset) in zip(raw_closes, bar_terms, strict=True)
    ]
    periods = get_periods_by_ticker(spark, a=closes)["a"]
    assert [row[:2] for row in periods] == [(6000, 59), (300, 2), (49, 0), (96, 1)]
    assert [row[2:] for row in periods] == [
        pytest.approx(terms[1:], abs=0.005) for terms in expected_terms
    ]
    assert periods[0][3] == 0


def test_handles_flat_prices_outliers_extreme_values_and_invalid_bars(spark):
    periods_by_ticker = get_periods_by_ticker(
        spark,
        flat=[(10.0, 20.0), (10.0, 20.01)] * 60 + [(10.0, 20.02)],
        glitch=[(1.0, 2.0), (2.0, 4.0), (3.0, 60.0), (4.0, 8.0), (5.0, 10.0)],
        extreme=[(1e-300, 1e300)],
        unusable=[(None, 1.0), (1.0, None), (0.0, 1.0), (1.0, -1.0)],
    )
    period_lengths = {
        ticker: [row[0] for row in rows] for ticker, rows in periods_by_ticker.items()
    }
    assert period_lengths == {
        "flat": [120, 1],
        "glitch": [2, 2, 1],
        "extreme": [1],
        "unusable": [],
    }
    assert periods_by_ticker["extreme"][0][2:] == (0, 1e300)
