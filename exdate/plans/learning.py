"""Named queries that fit models to true returns and actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exdate.models import correlations, structure
from exdate.models.action_terms import draft_missing_actions
from exdate.models.anomalies import score_bars
from exdate.models.dividend_forecast import forecast_dividends
from exdate.models.ex_days import score_ex_days
from exdate.models.peers import similar_tickers
from exdate.models.vectors import build_unit_vectors
from exdate.plans.common import adjusted_bars, get_listed_adjusted_bars
from exdate.sources.tables import Market

# Supervised models train on data before this date and score data on or after it.
TRAINING_CUTOFF_DATE = date(2024, 1, 1)


def list_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations to measure the diversification of each user's list.

    One row per pair of tickers that share a list and at least 30 days of returns.
    """
    market = Market(spark, data_dir)
    return correlations.list_pair_correlations(
        get_listed_adjusted_bars(market), market.lists
    )


def similar_return_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbours by daily returns, as substitutes or hedges.

    The search is approximate, but each reported similarity is exact.
    """
    return similar_tickers(build_unit_vectors(adjusted_bars(spark, data_dir)))


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three statistical risk factors from daily returns using PCA.

    One row per factor and day, with the factor's explained variance ratio.
    """
    return structure.principal_components(
        build_unit_vectors(adjusted_bars(spark, data_dir))
    )


def ticker_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers by their returns into at most twelve implied sectors.

    One row per ticker with enough history, with its cluster and distance from the centroid.
    """
    return structure.cluster_by_returns(
        build_unit_vectors(adjusted_bars(spark, data_dir))
    )


def ex_day_classifier(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Predict ex-dates, as a fallback for the audit when vendor series are unavailable.

    One row per bar on or after ``training_cutoff``, with its predicted probability and true label.
    """
    return score_ex_days(adjusted_bars(spark, data_dir), training_cutoff)


def next_dividend_forecast(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Forecast each dividend amount, as a baseline for validating new records.

    One row per payment on or after ``training_cutoff`` that has a previous payment.
    """
    return forecast_dividends(Market(spark, data_dir).actions, training_cutoff)


def infer_missing_action_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft action records for the audit findings to speed up data entry.

    One row per missing date, with the most likely cash and bonus share amounts and a verdict.
    """
    market = Market(spark, data_dir)
    return draft_missing_actions(*market.price_series, market.actions)


def bad_bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores to prioritize suspect bars for review.

    One row per current raw bar, with a score from 0 to 1 and the main reason for it.
    """
    market = Market(spark, data_dir)
    return score_bars(*market.price_series, market.actions)
