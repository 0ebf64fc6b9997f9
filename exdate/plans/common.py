"""Shared inputs and helpers for the named queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.expressions import string_literals
from exdate.operators.adjust import adjust_prices, adjust_requested
from exdate.operators.alignment import align_series
from exdate.operators.audit import flag_divergences
from exdate.operators.audit_reports import compare_with_vendor
from exdate.operators.bars import BAR_KEY, current_bars
from exdate.operators.refresh import latest_downloads, refresh_actions
from exdate.session import resolve_output_folder
from exdate.sources.filesystem import Folder
from exdate.sources.folders import extract_archive
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market

ADJUSTED_COLUMNS = [
    *BAR_KEY,
    "ordinal",
    "close_price",
    "n_actions",
    "prev_close",
    "true_pct",
    "adj_factor",
]

# Incremental queries treat deliveries loaded on or after this date as the new batch.
LATEST_LOAD_DATE = date(2024, 12, 1)


def make_table_lookup(
    spark: SparkSession, out_dir: str | None
) -> Callable[[str], StoredTable]:
    """Return a function that looks up stored tables by name in one output folder."""
    folder = resolve_output_folder(spark, out_dir)
    return lambda name: StoredTable(spark, f"{folder}/{name}")


def open_market_and_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> tuple[Market, StoredTable]:
    """Return the market inputs with all their columns, and the named output table."""
    return Market(spark, data_dir, all_columns=True), make_table_lookup(spark, out_dir)(
        table_name
    )


def read_bars_and_actions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current raw bars and the recorded actions."""
    market = Market(spark, data_dir)
    return current_bars(market.deliveries), market.actions


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current bars, adjusted for the recorded actions."""
    return adjust_prices(*read_bars_and_actions(spark, data_dir))


def get_listed_adjusted_bars(market: Market) -> DataFrame:
    """Return the adjusted bars for tickers that appear on at least one list."""
    return adjust_requested(market.deliveries, market.actions, market.lists)


def read_bars_with_divergence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current raw bars with the vendor's closes, returns and divergence flags."""
    return flag_divergences(align_series(*Market(spark, data_dir).price_series))


def compared_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current bars with both adjustments and vendor divergence flags."""
    market = Market(spark, data_dir)
    return compare_with_vendor(*market.price_series, market.actions)


def get_refreshed_actions(market: Market) -> DataFrame:
    """Return the action history merged with the latest downloads, without storing it."""
    return refresh_actions(
        market.actions, latest_downloads(market.fetches, market.feed)
    )


def split_by_load_date(
    deliveries: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those loaded before ``cutoff`` and those loaded on or after it."""
    before_cutoff = f"loaded_at < TIMESTAMP_NTZ'{cutoff.isoformat()}'"
    return deliveries.filter(before_cutoff), deliveries.filter(f"NOT {before_cutoff}")


def extract_archive_folders(market: Market, out_dir: str | None, *folders: str) -> str:
    """Extract the given archive folders into the output folder and return its path."""
    root = resolve_output_folder(market.spark, out_dir)
    for folder in folders:
        Folder(market.spark, f"{root}/{folder}").create()
    extract_archive(
        market.files.filter(
            f"substring_index(file_path, '/', 1) IN ({string_literals(folders)})"
        ),
        root,
    )
    return root
