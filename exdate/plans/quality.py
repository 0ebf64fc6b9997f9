"""Named queries that ingest deliveries and run data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exdate.jobs import ingest
from exdate.operators import copies, quality, summaries, versions
from exdate.operators.bars import BAR_KEY, current_bars, stack_series
from exdate.operators.ledger import price_ledger
from exdate.plans.common import (
    LATEST_LOAD_DATE,
    adjusted_bars,
    read_bars_and_actions,
    make_table_lookup,
    split_by_load_date,
)
from exdate.sources.tables import Market


def upsert_current_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = LATEST_LOAD_DATE,
) -> DataFrame:
    """Upsert all three series into a table that holds only the latest version of each bar.

    Deliveries loaded before ``since`` form the first batch and the rest form the second.
    """
    get_table = make_table_lookup(spark, out_dir)
    current_table = get_table("current_bars")
    undated_table = get_table("undated_deliveries")
    for batch in split_by_load_date(
        stack_series(*Market(spark, data_dir).price_series), since
    ):
        ingest.upsert_bars(current_table, undated_table, batch)
    return current_table.read().select(
        "series", *BAR_KEY, "bar_id", "close_price", "loaded_at", "first_loaded_at"
    )


def bar_close_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the validity period of each raw close, to explain results that have since changed.

    One row per run of consecutive deliveries of a bar with the same close.
    """
    history = versions.close_versions(Market(spark, data_dir).deliveries)
    return make_table_lookup(spark, out_dir)("close_versions").replace(history)


def validate_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw deliveries and split them into clean and quarantine tables.

    Returns one row per quarantined delivery and violated rule.
    """
    deliveries = Market(spark, data_dir).deliveries
    get_table = make_table_lookup(spark, out_dir)
    invalid = ingest.validate_deliveries(
        get_table("clean_bars"), get_table("faulty_bars"), deliveries
    )
    return invalid.selectExpr("bar_id", "explode(rules) AS rule_name", *BAR_KEY)


def validate_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the action records and store the violations for review.

    One row per record and violated rule. The action history is not modified.
    """
    bars, actions = read_bars_and_actions(spark, data_dir)
    violations = quality.find_action_violations(actions, price_ledger(bars, actions))
    stored_violations = make_table_lookup(spark, out_dir)("faulty_actions").replace(
        violations
    )
    return stored_violations.select("ticker", "seq", "rule_name", "ex_date")


def near_duplicate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate actions, which would adjust a price twice.

    One row per pair of a ticker's records with equal amounts within five days.
    """
    return quality.near_duplicate_actions(Market(spark, data_dir).actions)


def large_moves_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify abnormal price moves by likely cause, without using vendor prices.

    One row per move, attributed to a recorded action, a one-day spike or an unknown cause.
    """
    return quality.explain_large_moves(adjusted_bars(spark, data_dir))


def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that share more identical bars than chance would explain.

    One row per matched ticker, with its group. Some of their bars likely have the wrong ticker.
    """
    return copies.copied_series_groups(current_bars(Market(spark, data_dir).deliveries))


def distinct_bars_delivered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many of each feed's deliveries are distinct bars and how many are repeats.

    One row per series and period. Yearly and total estimates come from stored monthly sketches.
    """
    all_series = stack_series(*Market(spark, data_dir).price_series)
    sketch_table = make_table_lookup(spark, out_dir)("delivery_sketches")
    monthly_sketches = sketch_table.replace(
        summaries.monthly_delivery_sketches(all_series)
    )
    return summaries.delivery_estimates(monthly_sketches)
