"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest

from exdate.jobs.audit import audit_tickers
from exdate.operators.adjust import adjust_prices
from exdate.operators.selection import select_tickers
from exdate.operators.skew import join_aggregates
from exdate.plans import catalog
from exdate.plans.common import read_bars_and_actions
from exdate.sources.tables import Market


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\w+", "", key) for key in keys]


@pytest.mark.parametrize(
    "name",
    [
        "true_return",
        "adjusted_weekly_bars",
        "period_total_returns",
        "max_drawdown",
        "holding_irr",
        "event_date_lists",
        "vendor_return_reconciliation",
    ],
)
def test_bars_are_shuffled_twice_and_actions_once(at_scale, data_dirs, plan_of, name):
    plan = plan_of(catalog()[name](at_scale, data_dirs["sample"]))
    assert sorted(shuffle_keys(plan)) == ["ticker", "ticker", "ticker, trade_date"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_superseded_deliveries_are_dropped_before_the_shuffle(
    at_scale, data_dirs, plan_of
):
    plan = plan_of(catalog()["true_return"](at_scale, data_dirs["sample"]))
    assert re.search(
        r"Exchange hashpartitioning\(ticker#\d+, trade_date.*\n.*Limit.*Partial", plan
    )
    assert not re.search("open_price|plan_text", plan)


def test_ticker_filter_is_pushed_down(at_scale, data_dirs, plan_of):
    bars, actions = read_bars_and_actions(at_scale, data_dirs["sample"])
    plan = plan_of(adjust_prices(select_tickers(bars, ["000001", "000002"]), actions))
    assert "In(ticker, [000001,000002])" in plan


def test_small_ticker_table_is_pushed_down_to_every_scan(at_scale, data_dirs, plan_of):
    market = Market(at_scale, data_dirs["messy"])
    plan = plan_of(audit_tickers(market, market.actions, market.lists))
    scans = re.findall(r"PushedFilters: .*", plan)
    assert len(scans) == 4 and all("In(ticker" in scan for scan in scans)


def test_join_aggregates_uses_adaptive_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20000, numPartitions=4).selectExpr(
        "id", "if(id < 100, id, 0) AS key"
    )
    joined = join_aggregates(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 20000
    assert "SortMergeJoin(skew=true)" in plan_of(joined)
