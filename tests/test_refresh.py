"""Tests for merging downloads into corporate action histories, with hand-computed results."""

import pytest

from exdate.jobs.refresh import refresh_and_report, store_refreshed
from exdate.operators.refresh import latest_downloads, refresh_actions
from exdate.sources.store import StoredTable
from tests.builders import make_fetch, make_df, history
from tests.comparing import assert_rows

LOCAL_ACTIONS = [("03-01", 1.0, None), ("01-01", 4.0, 4.0)]
FEED_ACTIONS = [
    ("03-01", 2.0, 3.0),
    ("06-01", 5.0, None),
    ("06-01", None, 6.0),
    (None, 7.0, 7.0),
]
ACTION_COLUMNS = ["ticker", "seq", "ex_date", "cash_per_10", "shares_per_10"]


@pytest.fixture(scope="module")
def inputs(spark):
    local_tickers = ("both", "empty", "failed", "never_fetched")
    fetches = [
        make_fetch(1, "both"),
        make_fetch(2, "first"),
        make_fetch(3, "empty"),
        make_fetch(5, "failed", "06-30 08:00"),
        make_fetch(4, "failed", ok=False),
    ]
    feed = [
        row
        for fetch_id in (1, 2, 4, 5)
        for row in history(FEED_ACTIONS, fetch_id=fetch_id)
    ]
    return (
        make_df(
            spark,
            "local_actions",
            [row for t in local_tickers for row in history(LOCAL_ACTIONS, ticker=t)],
        ),
        make_df(spark, "feed_fetches", fetches),
        make_df(spark, "feed_actions", feed),
    )


@pytest.mark.parametrize(("prefer", "cash"), [("local", 1.0), ("feed", 2.0)])
def test_refresh_merges_inserts_or_preserves_each_history(inputs, prefer, cash):
    local, fetches, feed = inputs
    expected = {
        "both": [("01-01", 4.0, 4.0), ("03-01", cash, 3.0), ("06-01", 5.0, 6.0)],
        "first": FEED_ACTIONS,
        **dict.fromkeys(["empty", "failed", "never_fetched"], LOCAL_ACTIONS),
    }
    assert_rows(
        refresh_actions(local, latest_downloads(fetches, feed), prefer).select(
            *ACTION_COLUMNS
        ),
        [
            list(row.values())
            for t, terms in expected.items()
            for row in history(terms, ticker=t)
        ],
    )


def test_refresh_preserves_columns_from_both_sources(inputs):
    local, fetches, feed = inputs
    downloads = latest_downloads(
        fetches, feed.selectExpr("*", "'vendor' AS `record date`")
    )
    merged = refresh_actions(local.selectExpr("*", "'ours' AS note"), downloads)
    assert_rows(
        merged.filter("ticker = 'both'").select("seq", "note", "record date"),
        [(0, "ours", None), (1, "ours", "vendor"), (2, None, "vendor")],
    )


def test_second_refresh_changes_only_newly_inserted_tickers(spark, inputs, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    first_run, second_run = (
        set(store_refreshed(table, *inputs).collect()) for _ in range(2)
    )
    assert {row.ticker for row in first_run ^ second_run} == {"first"}


def test_failed_save_is_reported_and_preserves_existing_history(
    spark, inputs, tmp_path
):
    (tmp_path / "blocked").write_text("a file where the table's folder should be")
    table = StoredTable(spark, str(tmp_path / "blocked"))
    assert_rows(
        refresh_and_report(table, *inputs),
        [
            ("both", 1, "save_failed", 4, 2, 2),
            ("first", 2, "save_failed", 4, 0, 0),
            ("empty", 3, "no_records", 0, 2, 2),
            ("failed", 4, "fetch_failed", 0, 2, 2),
        ],
    )
    assert not table.exists()
