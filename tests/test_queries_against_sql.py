"""Test every named query that has a SQL equivalent against its reference statement."""

from exdate.plans import catalog
from exdate.plans.sql import has_statement
from tests.comparing import assert_same_table, parametrize_queries, run_named_statement


@parametrize_queries(*filter(has_statement, catalog()))
def test_query_matches_sql(result, query, data_dir):
    expected = run_named_statement(data_dir, query)
    assert expected.num_rows > 0
    assert_same_table(result, expected)


@parametrize_queries(
    "adjust_prices",
    "adjusted_ohlcv",
    "action_order_conflicts",
    "ex_reference_price_ledger",
    "pending_reference_prices",
    "trailing_dividend_yield",
    "number_rows",
    on=["sparse"],
)
def test_query_matches_sql_on_histories_spanning_many_blocks(result, query, data_dir):
    assert_same_table(result, run_named_statement(data_dir, query))


@parametrize_queries(
    "nightly_run",
    "audit_tolerance_sweep",
    "copied_series_groups",
    "stream_delivery_monitor",
    on=["empty"],
)
def test_query_matches_sql_on_empty_tables(result, query, data_dir):
    assert_same_table(result, run_named_statement(data_dir, query))
