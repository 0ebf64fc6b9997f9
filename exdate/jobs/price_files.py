"""Adjust and audit prices directly from folders of per-ticker CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.expressions import named_exprs
from exdate.operators.adjust import adjust_prices
from exdate.operators.alignment import Pairing, align_days, unstack_series
from exdate.operators.audit import TOLERANCE, Matching, audit_actions, upsert_audit_log
from exdate.operators.selection import Tickers, build_ticker_request
from exdate.session import checkpoint
from exdate.sources import csv_reader, csv_writer
from exdate.sources.filesystem import Folder
from exdate.sources.folders import read_files, read_folder
from exdate.sources.layout import (
    HISTORY_FOLDER,
    PRICE_FOLDERS,
    RAW_FOLDER,
    VENDOR_DIALECT,
    Dialect,
)


def read_requested_files(
    spark: SparkSession,
    path: str,
    kind: str,
    tickers: Tickers = None,
    dialect: Dialect = VENDOR_DIALECT,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the requested tickers' files from a folder of the given ``kind``.

    Requested files are read by name in parallel, which avoids listing the folder. If ``tickers`` is
    None, the folder is scanned and zero-byte files are skipped unless ``keep_empty`` is set.
    """
    if tickers is None:
        files = read_folder(spark, path, kind, f"{dialect.names}.csv", keep_empty)
    else:
        file_names = (
            build_ticker_request(spark, tickers)
            .tickers.selectExpr(
                "ticker || '.csv' AS name", f"'{kind}/' || name AS file_path"
            )
            .filter(csv_reader.is_ticker_file([kind], dialect))
            .selectExpr("name AS file_path")
        )
        existing_files = read_files(file_names, path, skip_absent=True)
        files = existing_files.withColumns(
            named_exprs(file_path=f"'{kind}/' || file_path")
        )
    return csv_reader.filter_ticker_files(files, [kind], dialect)


def read_bars(
    spark: SparkSession,
    price_dir: str,
    tickers: Tickers = None,
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Read bars from a folder of price files."""
    files = read_requested_files(spark, price_dir, RAW_FOLDER, tickers, dialect)
    return csv_reader.read_bars(csv_reader.price_records(files, dialect))


def read_vendor_series(
    spark: SparkSession,
    raw_dir: str,
    hfq_dir: str,
    qfq_dir: str,
    tickers: Tickers = None,
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Read and union the bars from all three price folders as series ``raw``, ``hfq`` and ``qfq``."""
    tickers = build_ticker_request(spark, tickers)
    raw, hfq, qfq = (
        read_requested_files(spark, path, kind, tickers, dialect)
        for path, kind in zip((raw_dir, hfq_dir, qfq_dir), PRICE_FOLDERS, strict=True)
    )
    bars = csv_reader.read_bars(
        csv_reader.price_records(raw.union(hfq).union(qfq), dialect)
    )
    return bars.withColumns(
        named_exprs(series=f"if(series = '{RAW_FOLDER}', 'raw', series)")
    )


def read_actions(
    spark: SparkSession,
    action_dir: str,
    tickers: Tickers = None,
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Read corporate actions from a folder of history files."""
    files = read_requested_files(spark, action_dir, HISTORY_FOLDER, tickers, dialect)
    records = csv_reader.parse_action_records(files, dialect)
    return csv_reader.read_actions(records).drop("header", "cells")


def adjust_price_files(
    spark: SparkSession,
    tickers: Tickers,
    price_dir: str,
    action_dir: str,
    out_dir: str,
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Write an adjusted ``<ticker>.csv`` for each requested ticker with bars; return those bars.

    A ticker without a history file is treated as having no actions. Both input folders must exist,
    so that a mistyped path cannot overwrite valid output with unadjusted prices.
    """
    for path in (price_dir, action_dir):
        Folder(spark, path).require()
    tickers = build_ticker_request(spark, tickers)
    actions = read_actions(spark, action_dir, tickers, dialect)
    actions = checkpoint(actions.drop("notice_date", "plan_text"))
    adjusted = checkpoint(
        adjust_prices(read_bars(spark, price_dir, tickers, dialect), actions)
    )
    csv_writer.write_adjusted(adjusted, out_dir)
    return adjusted.drop("series", "header", "cells")


def audit_price_files(
    spark: SparkSession,
    tickers: Tickers,
    raw_dir: str,
    hfq_dir: str,
    qfq_dir: str,
    action_dir: str,
    on: Pairing = "row_no",
    tolerance: float = TOLERANCE,
    match: Matching = "exact",
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Audit the requested tickers, update the log file in ``action_dir`` and return the new log.

    Series are joined on row label unless ``on`` is ``trade_date``, which is the safer join key
    when a vendor series may start late.
    """
    for path in (raw_dir, hfq_dir, qfq_dir):
        Folder(spark, path).require()
    tickers = build_ticker_request(spark, tickers)
    vendor_bars = read_vendor_series(spark, raw_dir, hfq_dir, qfq_dir, tickers, dialect)
    actions = read_actions(spark, action_dir, tickers, dialect)
    aligned = align_days(unstack_series(vendor_bars), on)
    findings = audit_actions(aligned, actions, tolerance, match)
    audit_log = checkpoint(
        upsert_audit_log(csv_reader.read_audit_log(spark, action_dir), findings)
    )
    csv_writer.write_audit_log(audit_log, action_dir)
    return audit_log
