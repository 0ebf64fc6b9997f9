"""Validate approximate queries and models against exact results and held-out data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from exdate.plans.sql import render_statement
from tests.comparing import (
    assert_same_table,
    parametrize_queries,
    run_sql,
    run_named_statement,
)

DATASETS_WITH_LARGE = ["sample", "messy", "large"]


def assert_quantiles(row, values, quantiles):
    values, n = sorted(values), len(values)
    for name, quantile in quantiles.items():
        min_rank = max(math.floor((quantile - 0.001) * n), 1)
        max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
        assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def unit_vectors(data_dir):
    bars = run_named_statement(data_dir, "usable_bars").select(
        ["ticker", "trade_date", "adj_factor"]
    )
    returns = (
        bars.to_pandas().pivot(
            index="ticker", columns="trade_date", values="adj_factor"
        )
        - 1
    )
    returns = returns[(returns.count(axis=1) >= 30) & (returns.abs().sum(axis=1) > 0)]
    vectors = returns.dropna(axis=1, how="all").fillna(0)
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def roc_auc(labels, scores):
    ranks, n_positives = scores.rank(), labels.sum()
    u_statistic = ranks[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / n_positives / (len(labels) - n_positives)


@parametrize_queries("true_return_quantiles", on=DATASETS_WITH_LARGE)
def test_return_quantiles(result, data_dir):
    returns_by_period = defaultdict(list)
    for bar in run_named_statement(data_dir, "true_return").to_pylist():
        if bar["true_pct"] is not None:
            returns_by_period[str(bar["trade_date"])[:7]].append(bar["true_pct"])
            returns_by_period["all"].append(bar["true_pct"])
    assert result.num_rows == len(returns_by_period)
    for row in result.to_pylist():
        values = returns_by_period[row["period_label"]]
        expected = len(values), min(values), max(values)
        assert (row["n_bars"], row["min_pct"], row["max_pct"]) == expected
        assert_quantiles(
            row, values, {f"p{p:02d}": p / 100 for p in (1, 5, 50, 95, 99)}
        )


@parametrize_queries("divergence_noise_quantiles")
def test_noise_quantiles(result, data_dir):
    gaps_by_band = defaultdict(list)
    for bar in run_named_statement(data_dir, "compared_bars").to_pylist():
        is_regular_day = bar["ordinal"] and not bar["n_actions"]
        for series in ("hfq", "qfq"):
            close = bar[f"{series}_close"]
            adjusted_return = bar[f"{series}_ret"]
            if is_regular_day and None not in (close, adjusted_return, bar["raw_ret"]):
                band = (
                    "under_5" if close < 5 else "under_20" if close < 20 else "from_20"
                )
                gaps_by_band[series, band].append(abs(adjusted_return - bar["raw_ret"]))
    assert result.num_rows == len(gaps_by_band)
    for row in result.to_pylist():
        gaps = gaps_by_band[row["series"], row["price_band"]]
        assert (row["n_gaps"], row["n_over"]) == (
            len(gaps),
            sum(gap > 0.003 for gap in gaps),
        )
        assert_quantiles(row, gaps, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


@parametrize_queries("distinct_bars_delivered", on=["messy", "large"])
def test_distinct_counts(result, data_dir):
    exact_counts = run_named_statement(data_dir, "exact_delivery_counts").to_pandas()
    joined = result.to_pandas().merge(
        exact_counts, "outer", ["series", "period_label", "n_rows"]
    )
    assert len(joined) == len(exact_counts) == result.num_rows
    for name in ("bars", "tickers"):
        tolerance = np.maximum(0.05 * joined[f"n_{name}"], 2)
        assert ((joined[f"est_{name}"] - joined[f"n_{name}"]).abs() <= tolerance).all()


@parametrize_queries("similar_return_tickers", on=DATASETS_WITH_LARGE)
def test_peers_approximate_exact_nearest_neighbors(result, data_dir):
    vectors = unit_vectors(data_dir)
    peers = result.to_pandas().sort_values(["ticker", "place"])
    similarities = vectors @ vectors.T
    assert (
        len(peers) == len(peers.drop_duplicates(["ticker", "peer"])) == 5 * len(vectors)
    )
    assert peers["place"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert (peers["ticker"] != peers["peer"]).all()
    assert (peers.groupby("ticker")["similarity"].diff().fillna(0) <= 0).all()
    expected = [similarities.at[row.ticker, row.peer] for row in peers.itertuples()]
    assert peers["similarity"].tolist() == pytest.approx(expected, abs=1e-9)
    exact_top_k_sum = np.sort(similarities.to_numpy() - 9 * np.eye(len(similarities)))[
        :, -5:
    ].sum()
    assert peers["similarity"].sum() >= 0.9 * exact_top_k_sum


@parametrize_queries("return_principal_components")
def test_components_are_the_leading_eigenvectors(result, data_dir):
    vectors = unit_vectors(data_dir)
    components = result.to_pandas()
    gram = (vectors.T @ vectors).to_numpy()
    weights = components.pivot(index="trade_date", columns="component", values="weight")
    eigenvalues = components.groupby("component")["eigenvalue"].first().to_numpy()
    assert weights.index.tolist() == vectors.columns.tolist()
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(gram)[:-4:-1])
    assert np.allclose(
        components["variance_share"], components["eigenvalue"] / len(vectors)
    )
    assert np.allclose(gram @ weights.to_numpy(), weights.to_numpy() * eigenvalues)
    assert np.allclose(weights.T @ weights, np.eye(3))


@parametrize_queries("ticker_return_clusters", on=DATASETS_WITH_LARGE)
def test_clusters_converge_and_reduce_inertia(result, data_dir, dataset):
    vectors = unit_vectors(data_dir)
    members = result.to_pandas().set_index("ticker").loc[vectors.index]
    assert result.num_rows == len(vectors)
    assert members["cluster_id"].between(0, 11).all()
    centroids = vectors.groupby(members["cluster_id"]).mean()
    distances = pd.DataFrame(
        {k: ((vectors - c) ** 2).sum(axis=1) for k, c in centroids.iterrows()}
    )
    assigned_distances = [
        distances.at[ticker, k] for ticker, k in members["cluster_id"].items()
    ]
    assert members["distance_sq"].tolist() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (
        distances.min(axis=1) >= np.array(assigned_distances) - 1e-12
    ).mean() >= 0.95
    assert (
        sum(assigned_distances)
        <= 0.92 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    if dataset == "large":
        assert members["cluster_id"].value_counts().max() < len(members) / 3


@parametrize_queries("ex_day_classifier", on=DATASETS_WITH_LARGE)
def test_ex_day_classifier_meets_min_auc_on_holdout(result, data_dir, dataset):
    holdout_sql = f"""SELECT ticker, trade_date, n_actions > 0 AS has_action
                FROM ({render_statement("adjust_prices")}) WHERE ordinal > 0 AND year(trade_date) > 2023"""
    assert_same_table(result.drop_columns("score"), run_sql(data_dir, holdout_sql))
    scored = result.to_pandas()
    assert scored["score"].between(0, 1).all()
    min_auc = {"sample": 0.75, "large": 0.8, "messy": 0}[dataset]
    assert roc_auc(scored["has_action"], scored["score"]) >= min_auc


@parametrize_queries("next_dividend_forecast", on=DATASETS_WITH_LARGE)
def test_forecast_beats_last_dividend_baseline(result, data_dir, dataset):
    assert_same_table(
        result.drop_columns("predicted_cash"),
        run_named_statement(data_dir, "later_payments"),
    )
    log_cash = np.log(
        result.to_pandas()[["actual_cash", "last_cash", "predicted_cash"]]
    )
    assert np.isfinite(log_cash["predicted_cash"]).all()
    log_mae = log_cash.sub(log_cash["actual_cash"], axis=0).abs().mean()
    if dataset != "messy":
        assert log_mae["predicted_cash"] <= 0.97 * log_mae["last_cash"]


@parametrize_queries("infer_missing_action_terms")
def test_inferred_terms_reproduce_implied_prev_close(result, data_dir):
    events = result.select(["ticker", "ex_date"]).rename_columns(
        ["ticker", "trade_date"]
    )
    assert_same_table(events, run_named_statement(data_dir, "missing_events"))
    drafts = result.to_pandas().query("verdict == 'draft'")
    adjusted_close = drafts.eval(
        "(prior_close - cash_per_10 / 10) / (1 + shares_per_10 / 10)"
    )
    assert len(drafts) > 0
    assert np.allclose(adjusted_close, drafts["implied_prev_close"], rtol=0.01)
    assert (drafts[["cash_per_10", "shares_per_10"]] >= 0).all(axis=None)
    assert drafts["confidence"].between(0, 1).all()


@parametrize_queries("bad_bar_anomaly_scores")
def test_invalid_bars_score_higher_than_action_days(result, data_dir):
    bars = run_named_statement(data_dir, "adjusted_bars").to_pandas()
    scored = bars.merge(
        result.select(["bar_id", "score", "reason"]).to_pandas(), on="bar_id"
    )
    assert len(scored) == len(bars) == result.num_rows
    assert scored["score"].between(0, 1).all()
    is_invalid = scored.eval(
        "~(close_price > 0) | (close_price / 5 > high_price >= low_price > 0)"
    )
    valid_bars = scored.query(
        "0 < low_price <= close_price <= high_price and volume_lots > 0"
    )
    assert is_invalid.any()
    assert scored.loc[is_invalid, "score"].min() > 0.9
    assert valid_bars["score"].quantile(0.95) < 0.1
    assert valid_bars.query("n_actions > 0")["score"].quantile(0.9) < 0.1


@parametrize_queries(
    "similar_return_tickers",
    "return_principal_components",
    "ticker_return_clusters",
    "ex_day_classifier",
    "next_dividend_forecast",
    "infer_missing_action_terms",
    on=["empty"],
)
def test_models_return_no_rows_for_empty_input(result):
    assert result.num_rows == 0
