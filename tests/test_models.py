"""Test the models for data leakage and for accuracy in recovering held-out records."""

import pytest

from exdate.models.action_terms import draft_missing_actions
from exdate.models.dividend_forecast import forecast_dividends
from exdate.models.ex_days import score_ex_days
from exdate.models.structure import cluster_by_returns
from exdate.models.vectors import build_unit_vectors
from exdate.operators.adjust import adjust_prices
from exdate.plans.common import adjusted_bars, read_bars_and_actions
from exdate.sources.tables import Market
from tests.builders import day, make_df, history, series
from tests.comparing import assert_rows, run_named_statement


def test_scores_do_not_depend_on_future_labels_or_bars(spark, data_dirs):
    bars, actions = read_bars_and_actions(spark, data_dirs["messy"])
    first_half = "trade_date < '2024-07-01'"

    def compute_scores(known_bars, known_actions):
        scored = score_ex_days(adjust_prices(known_bars, known_actions), day("01-01"))
        return {
            (r.ticker, r.trade_date): r.score
            for r in scored.where(first_half).collect()
        }

    baseline_scores = compute_scores(
        bars.where(first_half), actions.where("ex_date < '2024-01-01'")
    )
    assert len(set(baseline_scores.values())) > 1
    assert compute_scores(bars, actions) == pytest.approx(baseline_scores)


def test_scores_are_zero_without_positive_training_labels(spark):
    bars = make_df(
        spark,
        "daily_bars",
        series("a", {"01-02": 9, "01-03": 8, "02-01": 1, "02-02": 7}),
    )
    actions = make_df(spark, "local_actions", history([("02-01", 1, 1)], ticker="a"))
    scored = score_ex_days(adjust_prices(bars, actions), day("02-01"))
    assert_rows(scored.select("has_action", "score"), [(True, 0), (False, 0)])


def test_forecast_has_no_target_leakage(spark):
    prior_actions = [
        ("01-05", 2, 0),
        ("02-05", 3, 5),
        ("03-05", 2.5, 0),
        ("04-05", 2, 0),
    ]
    rows = history([*prior_actions, ("06-05", 1, 0)], ticker="a")
    rows += history([*prior_actions, ("06-05", 900, 10), ("07-05", 0, 10)], ticker="b")
    first, second = forecast_dividends(
        make_df(spark, "local_actions", rows), day("05-01")
    ).collect()
    assert first.predicted_cash == second.predicted_cash


def test_forecast_falls_back_to_last_dividend_without_training_data(spark):
    rows = history([("01-05", 2, 0), ("01-05", 3, 0), ("06-05", 4, 0)], ticker="a")
    forecast = forecast_dividends(make_df(spark, "local_actions", rows), day("05-01"))
    assert_rows(forecast, [("a", day("06-05"), 4, 3, 3)])


def test_clustering_raises_if_not_converged(spark, data_dirs):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_by_returns(
            build_unit_vectors(adjusted_bars(spark, data_dirs["messy"])), max_passes=0
        )


def test_any_confirmed_share_ratio_can_be_learned(spark):
    def make_prices(prev_close):
        rows = [
            row
            for ticker in "ab"
            for row in series(ticker, {"01-05": prev_close, "01-08": 10})
        ]
        return make_df(spark, "daily_bars", rows)

    known_actions = make_df(
        spark, "local_actions", history([("01-08", 0, 40)], ticker="a")
    )
    drafts = draft_missing_actions(
        make_prices(50), make_prices(10), make_prices(10), known_actions
    )
    assert_rows(drafts["cash_per_10", "shares_per_10", "verdict"], [(0, 40, "draft")])


def test_held_out_actions_are_recovered_from_vendor_prices(spark, data_dirs):
    market = Market(spark, data_dirs["large"])
    known_actions = market.actions.where("ex_date < '2024-01-01'")
    drafts = (
        draft_missing_actions(*market.price_series, known_actions).toArrow().to_pandas()
    )
    bars = run_named_statement(market.folder, "compared_bars").to_pandas()
    consistent_bars = bars.query(
        "detected and n_actions == 1 and abs(adj_factor - 1 - hfq_ret) < 0.003"
    )
    ground_truth = (
        run_named_statement(market.folder, "roll_to_trading_day")
        .to_pandas()
        .drop(columns="ex_date")
    )
    matched = ground_truth.merge(consistent_bars[["ticker", "trade_date"]]).merge(
        drafts,
        left_on=["ticker", "trade_date"],
        right_on=["ticker", "ex_date"],
        suffixes=("", "_"),
    )
    with_shares = matched.query("shares_per_10 > 0")
    cash_only = matched.query("shares_per_10 == 0")
    assert len(with_shares) > 30
    assert cash_only.eval("shares_per_10_ == 0").mean() > 0.95
    assert with_shares.eval("shares_per_10_ == shares_per_10").mean() > 0.85
    assert cash_only.eval("abs(cash_per_10_ / cash_per_10 - 1)").median() < 0.05
