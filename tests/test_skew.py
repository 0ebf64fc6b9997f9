"""Test that skew mitigation strategies give the same results as the baseline implementations."""

from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from exdate.models.correlations import list_pair_correlations
from exdate.models.peers import similar_tickers
from exdate.models.vectors import ReturnVectors, build_unit_vectors
from exdate.operators import landing
from exdate.operators.actions import BLOCK_SIZE
from exdate.operators.adjust import adjust_prices
from exdate.operators.copies import copied_series_groups
from exdate.operators.graph import find_component_roots
from exdate.operators.ledger import price_ledger
from exdate.operators.market import list_indices
from exdate.operators.refresh import latest_downloads
from exdate.operators.skew import matching_pairs
from exdate.operators.versions import close_versions
from exdate.plans import catalog
from exdate.plans.common import adjusted_bars
from exdate.session import checkpoint
from exdate.sources.tables import Market
from tests.builders import bar, day, make_df, history, series, write_market
from tests.comparing import assert_rows, assert_same_table, run_named_statement


@pytest.fixture(scope="module")
def messy(spark, data_dirs):
    return Market(spark, data_dirs["messy"])


@pytest.fixture(scope="module")
def adjusted(spark, messy):
    return checkpoint(adjusted_bars(spark, messy.folder))


def test_actions_spanning_multiple_blocks_are_applied_in_order(spark):
    rng = Random(1)
    terms = [
        (rng.choice(["01-06", "01-08"]), rng.uniform(0, 0.01), rng.uniform(0, 0.001))
        for _ in range(2 * BLOCK_SIZE + 5)
    ]
    prices = [20.0]
    for _, cash, shares in terms:
        prices.append((prices[-1] - cash / 10) / (1 + shares / 10))
    bars = make_df(spark, "daily_bars", series("hot", {"01-05": 20, "01-08": 9}))
    actions = make_df(spark, "local_actions", history(terms, ticker="hot"))

    result = adjust_prices(bars, actions).select("n_actions", "prev_close")
    assert_rows(result, [(0, None), (len(terms), prices[-1])])
    ledger = price_ledger(bars, actions).select(
        "step_no", "price_before", "price_after"
    )
    assert_rows(ledger, [(n, *step) for n, step in enumerate(pairwise(prices), 1)])


def test_skewed_ticker_actions_are_distributed_across_partitions(spark):
    session, rng = spark.newSession(), Random(6)
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    days = [f"{day('01-01') + timedelta(n):%m-%d}" for n in range(300)]
    closes = {
        trade_date: rng.uniform(5, 50)
        for trade_date in days[5:-5]
        if rng.random() < 0.7
    }
    terms = {
        ticker: [
            (rng.choice([*days, None]), rng.random(), rng.random() / 9)
            for _ in range(count)
        ]
        for ticker, count in {
            "hot": 9000,
            **dict.fromkeys(map(str, range(30)), 600),
        }.items()
    }
    effective_dates = {
        ex_date: min((d for d in closes if d >= ex_date), default=None)
        for ex_date in days
    }
    expected = []
    for ticker, actions in terms.items():
        prev_closes = {
            trade_date: closes[prev_date] for prev_date, trade_date in pairwise(closes)
        }
        for ex_date, cash, shares in actions:
            if (effective_date := effective_dates.get(ex_date)) in prev_closes:
                prev_closes[effective_date] = (
                    prev_closes[effective_date] - cash / 10
                ) / (1 + shares / 10)
        expected += [
            (ticker, day(trade_date), prev_closes.get(trade_date))
            for trade_date in closes
        ]

    bars = make_df(
        session, "daily_bars", [row for t in terms for row in series(t, closes)]
    )
    actions = [
        row
        for ticker, ticker_terms in terms.items()
        for row in history(ticker_terms, ticker=ticker)
    ]
    adjusted = adjust_prices(bars, make_df(session, "local_actions", actions))
    rows = adjusted.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert_rows(pa.table(rows[["ticker", "trade_date", "prev_close"]]), expected)
    partition_counts = rows.query("ticker == 'hot'").groupby("task").n_actions.sum()
    assert (
        len(partition_counts) == 12
        and partition_counts.max() < partition_counts.sum() / 6
    )


@pytest.mark.parametrize(
    "name", ["attach_actions", "adjust_with_rights_issues", "gaps_closed_by_refresh"]
)
def test_per_bar_action_aggregation_matches_reference(messy, monkeypatch, name):
    monkeypatch.setattr(landing, "LONG_HISTORY", 1)
    result = catalog()[name](messy.spark, messy.folder)
    assert_same_table(result.toArrow(), run_named_statement(messy.folder, name))


def test_skewed_download_is_distributed_without_adaptive_execution(spark):
    session = spark.newSession()
    count = 90 * BLOCK_SIZE
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fetches = session.range(50).selectExpr(
        "id AS fetch_id",
        "string(id) AS ticker",
        "id AS fetched_at",
        "id != 7 AS fetch_ok",
    )
    feed = session.range(count).selectExpr(
        f"if(id < {count // 3}, 0, 1 + id % 40) AS fetch_id",
        "id AS seq",
        "-id AS _salt",
    )
    rows = (
        latest_downloads(fetches, feed)
        .selectExpr("*", "spark_partition_id() task")
        .toPandas()
    )
    assert sorted(rows.seq) == [
        n for n in range(count) if n < count // 3 or n % 40 != 6
    ]
    assert rows["_salt"].equals(-rows.seq) and rows.fetch_id.equals(
        rows.ticker.astype("int64")
    )
    partition_counts = rows.query("ticker == '0'").groupby("task").size()
    assert partition_counts.max() < partition_counts.sum() / 3


def test_close_versions_are_merged_across_minute_buckets(messy):
    versions = close_versions(messy.deliveries)
    assert_same_table(
        versions.toArrow(), run_named_statement(messy.folder, "bar_close_versions")
    )


def test_tiled_self_join_emits_each_pair_once(spark):
    df = spark.range(45).selectExpr("id", "id < 40 AS hot")
    pairs = matching_pairs(df, ["hot"], "id", tile_size=7).select("a.id", "b.id")
    assert_rows(pairs, [*combinations(range(40), 2), *combinations(range(40, 45), 2)])


def test_list_indices_match_reference_when_hot_tickers_are_split(messy, adjusted):
    indices = list_indices(adjusted, messy.lists, lists_per_task=2)
    assert_same_table(
        indices.toArrow(), run_named_statement(messy.folder, "list_total_return_index")
    )


def test_tiled_correlations_match_reference(messy, adjusted):
    pairs = list_pair_correlations(adjusted, messy.lists, tile_size=4)
    assert_same_table(
        pairs.toArrow(), run_named_statement(messy.folder, "list_pair_correlations")
    )


def test_tiled_similarity_search_matches_untiled(adjusted):
    vectors = build_unit_vectors(adjusted)
    untiled, tiled = (
        similar_tickers(vectors, tile_size=n).drop("peer") for n in (1000, 2)
    )
    assert_same_table(tiled.toArrow(), untiled.toArrow())


def test_peers_approximate_exact_nearest_neighbors_at_scale(spark):
    rng, count = np.random.default_rng(4), 3000
    returns = rng.standard_normal((20, 60))[rng.integers(20, size=count)]
    returns += 1.5 * rng.standard_normal(returns.shape)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    arrow_table = pa.table(
        {"ticker": list(map(str, range(count))), "vector": list(returns)}
    )
    vectors = ReturnVectors(spark.createDataFrame(arrow_table), np.arange(60), count)
    similarities = similar_tickers(vectors).toArrow()["similarity"].to_numpy()
    assert len(similarities) == 5 * count
    assert 0.9 < similarities.sum() / np.sort(returns @ returns.T)[:, -6:-1].sum() < 1


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [*map(sorted, pairwise(chain)), *([leaf, 200] for leaf in range(100, 130))]
    roots = find_component_roots(spark.createDataFrame(edges, "low INT, high INT"))
    star_roots = [(node, 100) for node in [*range(101, 130), 200]]
    assert_rows(roots, [(node, 0) for node in range(1, 40)] + star_roots)


def test_duplicate_series_and_shared_placeholders_avoid_pair_explosion(spark):
    days = [day("01-01") + timedelta(n) for n in range(12)]
    duplicate_bars = [
        bar(f"copy{n:04d}", trade_date, 5, volume_lots=1)
        for n in range(5000)
        for trade_date in days
    ]
    placeholder_bars = [
        bar(f"other{n}", trade_date, 5, volume_lots=1)
        for n in range(500)
        for trade_date in days[:9]
    ]
    groups = copied_series_groups(
        make_df(spark, "daily_bars", duplicate_bars + placeholder_bars)
    )
    totals = groups.groupBy(*groups.columns[1:]).count()
    assert_rows(totals, [("copy0000", 5000, 4999, 12, 5000)])


def test_large_near_duplicate_groups_match_reference(spark, tmp_path):
    rng, rows = Random(3), []
    for ticker_id in range(150):
        base_close = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6])
        start = rng.randrange(80)
        for offset in range(start, start + rng.randint(8, 24)):
            close = (
                99
                if offset % 9 == 0
                else rng.choice([base_close] * 7 + [rng.randint(1, 40)])
            )
            rows.append(
                bar(
                    f"t{ticker_id}",
                    day("01-01") + timedelta(offset),
                    close,
                    volume_lots=1,
                )
            )
    market = Market(spark, write_market(tmp_path, daily_bars=rows))
    groups = copied_series_groups(market.deliveries, rare=4, tile_size=15)
    expected = run_named_statement(market.folder, "copied_series_groups")
    assert max(expected["group_size"].to_pylist()) > 15
    assert len(expected["group_ticker"].unique()) > 5
    assert_same_table(groups.toArrow(), expected)
