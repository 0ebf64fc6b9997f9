"""Named queries over the archive of per-ticker CSV files.

Folder-based jobs run on a copy of the archive extracted into ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.dates import HISTORY_DATE, format_date
from exdate.functions.numbers import parse_decimal
from exdate.jobs import action_files, ingest, migration, price_files
from exdate.operators.bars import BAR_KEY
from exdate.plans.common import (
    ADJUSTED_COLUMNS,
    make_table_lookup,
    extract_archive_folders,
)
from exdate.session import resolve_output_folder
from exdate.sources import csv_reader, csv_writer
from exdate.sources.folders import read_files
from exdate.sources.layout import (
    ACTION_FOLDERS,
    ADJUSTED_HEADERS,
    DOWNLOAD_FOLDER,
    HISTORY_FOLDER,
    PRICE_FOLDERS,
    RAW_FOLDER,
    Dialect,
)
from exdate.sources.tables import Market


def adjust_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adjust the price files of the listed tickers.

    Writes ``adjusted/<ticker>.csv`` and returns one row per bar written.
    """
    market = Market(spark, data_dir)
    root = extract_archive_folders(market, out_dir, RAW_FOLDER, HISTORY_FOLDER)
    adjusted = price_files.adjust_price_files(
        spark,
        market.lists,
        f"{root}/{RAW_FOLDER}",
        f"{root}/{HISTORY_FOLDER}",
        f"{root}/adjusted",
    )
    return adjusted.select(*ADJUSTED_COLUMNS)


def audit_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the listed tickers from CSV files, aligning the series by row label.

    Overwrites the audit log file in the history folder and returns its rows.
    """
    market = Market(spark, data_dir)
    folders = (*PRICE_FOLDERS, HISTORY_FOLDER)
    root = extract_archive_folders(market, out_dir, *folders)
    return price_files.audit_price_files(
        spark, market.lists, *(f"{root}/{f}" for f in folders)
    )


def refresh_action_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the downloaded files into the action history files.

    One row per refreshed history record, read back from disk, with the ticker's ``route``.
    """
    root = extract_archive_folders(Market(spark, data_dir), out_dir, *ACTION_FOLDERS)
    history_dir = f"{root}/{HISTORY_FOLDER}"
    refresh_results = action_files.refresh_action_files(
        spark, None, f"{root}/{DOWNLOAD_FOLDER}", history_dir, f"{root}/reports"
    )
    stored_actions = price_files.read_actions(spark, history_dir).drop("folder")
    return stored_actions.join(refresh_results.select("ticker", "route"), "ticker")


def load_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the price files to Parquet so they are parsed only once.

    One row per series, ticker and date. Malformed lines go to a quarantine table.
    """
    files = Market(spark, data_dir).files
    get_table = make_table_lookup(spark, out_dir)
    bars = ingest.load_price_files(
        get_table("file_bars"), get_table("rejected_price_lines"), files
    )
    return bars.drop("other_columns")


def load_action_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the action files to Parquet.

    One row per record. ``seq`` preserves the line order, which is the order actions are applied in.
    """
    files = Market(spark, data_dir).files
    get_table = make_table_lookup(spark, out_dir)
    quarantine = get_table("rejected_action_lines")
    return ingest.load_action_files(get_table("file_actions"), quarantine, files).drop(
        "other_columns"
    )


def migrate_file_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the whole archive to one table, regardless of file names, columns and line breaks.

    One row per file and column, with counts from the stored table to verify completeness.
    """
    root = extract_archive_folders(
        Market(spark, data_dir), out_dir, *PRICE_FOLDERS, *ACTION_FOLDERS
    )
    return migration.migrate_folders(spark, root, f"{root}/migrated")


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the archive's data quality, so nothing is skipped silently.

    One row per file, with its status and counts of loaded, superseded and rejected records.
    """
    return csv_reader.check_files(Market(spark, data_dir).files)


def export_action_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the action histories as per-ticker CSV files for downstream tools.

    One row per record, with the write status of its ticker's file.
    """
    write_results = csv_writer.write_actions(
        Market(spark, data_dir).actions, resolve_output_folder(spark, out_dir)
    )
    return write_results.selectExpr(
        "ticker",
        "seq",
        "row_label",
        f"{format_date('ex_date', HISTORY_DATE)} AS ex_date_text",
        "if(saved, 'saved', 'save_failed') AS status",
    )


def read_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw price files, including each record's original fields as JSON."""
    root = extract_archive_folders(Market(spark, data_dir), out_dir, RAW_FOLDER)
    bars = price_files.read_bars(spark, f"{root}/{RAW_FOLDER}")
    return bars.selectExpr(
        "* EXCEPT (series, header, cells)",
        f"to_json({csv_reader.other_columns([])}) AS record",
    )


def read_vendor_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read and union the series in the three price folders, keeping their row labels."""
    root = extract_archive_folders(Market(spark, data_dir), out_dir, *PRICE_FOLDERS)
    all_series = price_files.read_vendor_series(
        spark, *(f"{root}/{f}" for f in PRICE_FOLDERS)
    )
    return all_series.select("series", *BAR_KEY, "row_no", "close_price")


def read_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the action history folder, skipping the audit log and backup files."""
    root = extract_archive_folders(Market(spark, data_dir), out_dir, HISTORY_FOLDER)
    return price_files.read_actions(spark, f"{root}/{HISTORY_FOLDER}").drop("folder")


def read_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the audit log file from the history folder, with tickers as strings."""
    root = extract_archive_folders(Market(spark, data_dir), out_dir, HISTORY_FOLDER)
    return csv_reader.read_audit_log(spark, f"{root}/{HISTORY_FOLDER}")


def write_adjusted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an adjusted price file for every ticker in the archive and read the files back."""
    root = extract_archive_folders(
        Market(spark, data_dir), out_dir, RAW_FOLDER, HISTORY_FOLDER
    )
    adjusted_dir = f"{root}/adjusted"
    price_files.adjust_price_files(
        spark, None, f"{root}/{RAW_FOLDER}", f"{root}/{HISTORY_FOLDER}", adjusted_dir
    )
    exprs = [
        f"{parse_decimal(csv_reader.cell(h))} AS {c}"
        for c, h in ADJUSTED_HEADERS.items()
    ]
    bars = price_files.read_bars(spark, adjusted_dir)
    return bars.selectExpr(*BAR_KEY, "row_no AS ordinal", "close_price", *exprs)


def write_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the audit log table to a file and read it back."""
    folder = resolve_output_folder(spark, out_dir)
    csv_writer.write_audit_log(Market(spark, data_dir).audit_log, folder)
    return csv_reader.read_audit_log(spark, folder)


def write_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the action histories to files and read back those saved successfully."""
    root = resolve_output_folder(spark, out_dir)
    results = csv_writer.write_actions(
        Market(spark, data_dir).actions, f"{root}/{HISTORY_FOLDER}"
    )
    saved_paths = results.filter("saved").selectExpr(
        f"'{HISTORY_FOLDER}/' || file_path AS file_path"
    )
    files = read_files(saved_paths.distinct(), root)
    records = csv_reader.parse_action_records(files, Dialect(names="*", multiline=True))
    return csv_reader.read_actions(records).selectExpr(
        "url_decode(ticker) AS ticker", "* EXCEPT (folder, ticker, header, cells)"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for every line in the usable price files."""
    records = csv_reader.price_records(Market(spark, data_dir).files)
    lines = records.filter("usable AND line IS NOT NULL")
    return lines.select("file_path", "line_no", "date_text", "trade_date")
