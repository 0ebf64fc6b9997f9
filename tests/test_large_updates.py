"""Test that reading a date-partitioned table shuffles only dates that overlap across folders."""

import pytest

from exdate.operators import sizing
from exdate.operators.bars import BAR_KEY
from exdate.sources import store
from tests.builders import bar, make_df
from tests.comparing import assert_rows
from tests.test_growth import DAYS, TICKERS, count_shuffled_rows


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 8 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return store.StoredTable(session, str(tmp_path / "bars")).by_quarter("trade_date")


def load_three_periods(table):
    """Upsert three 60-day batches and return the latest (ticker, trade_date, bar_id) rows.

    The second and third batches also correct an earlier bar of the first ticker.
    """
    latest_ids = {}
    for start in (0, 60, 120):
        rows = [
            bar(ticker, trade_date, 10)
            for ticker in TICKERS
            for trade_date in DAYS[start : start + 60]
        ]
        rows += [bar(TICKERS[0], DAYS[58], start)] if start else []
        table.upsert(make_df(table.spark, "daily_bars", rows), BAR_KEY)
        latest_ids |= {
            (row["ticker"], row["trade_date"]): row["bar_id"] for row in rows
        }
    return [(*key, bar_id) for key, bar_id in latest_ids.items()]


def test_only_overlapping_dates_are_shuffled(table):
    latest_rows = load_three_periods(table)
    stored = table.read()
    older_bars = len(DAYS[58:120])
    older_corrections = 1
    newer_keys = 2
    assert count_shuffled_rows(stored) == older_bars + older_corrections + newer_keys
    assert_rows(stored.select(*BAR_KEY, "bar_id"), latest_rows)


@pytest.mark.parametrize("broadcast_tickers", [1, len(TICKERS)])
def test_read_excludes_deleted_rows(table, monkeypatch, broadcast_tickers):
    monkeypatch.setattr(store, "BROADCAST_TICKERS", broadcast_tickers)
    latest_rows = load_three_periods(table)
    empty_df = make_df(table.spark, "daily_bars", [])
    table.exchange(lambda df: df.filter(f"ticker = '{TICKERS[1]}'"), empty_df, BAR_KEY)
    remaining_rows = [row for row in latest_rows if row[0] != TICKERS[1]]
    assert_rows(table.read().select(*BAR_KEY, "bar_id"), remaining_rows)
