"""Merge a folder of downloaded action files into a folder of stored histories.

The merge operates on raw cells rather than typed columns, so extra columns in the vendor or
local files are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.dates import HISTORY_DATE, format_date
from exdate.functions.expressions import exprs, named_exprs
from exdate.jobs.price_files import read_requested_files
from exdate.operators.refresh import (
    Side,
    first_non_null_by_rank,
    assign_action_seq,
    outcome,
    precedence_rank,
)
from exdate.operators.selection import Tickers, build_ticker_request
from exdate.session import checkpoint
from exdate.sources import csv_reader
from exdate.sources.csv_writer import write_ticker_files
from exdate.sources.filesystem import Folder
from exdate.sources.layout import (
    ACTION_HEADERS,
    DOWNLOAD_FOLDER,
    HISTORY_FOLDER,
    VENDOR_DIALECT,
    Dialect,
)
from exdate.sources.store import StoredTable

_IS_DOWNLOAD = f"folder = '{DOWNLOAD_FOLDER}'"
_EX_DATE = ACTION_HEADERS["ex_date"]


def refresh_action_files(
    spark: SparkSession,
    tickers: Tickers,
    download_dir: str,
    action_dir: str,
    report_dir: str,
    prefer: Side = "local",
    dialect: Dialect = VENDOR_DIALECT,
) -> DataFrame:
    """Rewrite the histories that have a download; return each ticker's ``route`` and ``status``.

    Outcomes and rejected lines are stored under ``report_dir``. Rejected lines are saved before
    their source files are overwritten.
    """
    Folder(spark, download_dir).require()
    request = build_ticker_request(spark, tickers)
    downloads, histories = (
        read_requested_files(spark, path, kind, request, dialect, keep_empty=True)
        for path, kind in (
            (download_dir, DOWNLOAD_FOLDER),
            (action_dir, HISTORY_FOLDER),
        )
    )
    # Checkpoint so that retried tasks see the original histories, not this run's rewritten files.
    records = checkpoint(
        csv_reader.parse_action_records(downloads.union(histories), dialect)
    )
    StoredTable(spark, f"{report_dir}/rejected_lines").append(
        csv_reader.filter_rejected(records)
    )

    routes = _plan_history_updates(records)
    actions = csv_reader.read_actions(records)
    initial_rows = actions.join(
        routes.filter("route = 'first'"), "ticker", "left_semi"
    ).selectExpr(
        "ticker",
        "seq",
        "array_remove(header, '') AS header",
        "filter(cells, (cell, i) -> header[i] != '') AS cells",
    )
    merged_rows = _merge_action_rows(actions, routes.filter("route = 'merged'"), prefer)
    rows = initial_rows.unionByName(merged_rows).withColumnRenamed("seq", "row_label")
    write_results = write_ticker_files(rows, action_dir)

    if tickers is not None:
        no_file_defaults = {"has_download": False, "route": "kept"}
        routes = request.tickers.join(routes, "ticker", "left").fillna(no_file_defaults)
    status = outcome("has_download", "route != 'kept'", "error IS NULL")
    outcomes = routes.join(write_results, "ticker", "left").selectExpr(
        "ticker", "route", f"{status} AS status", "error"
    )
    return StoredTable(spark, f"{report_dir}/refresh_outcomes").replace(outcomes)


def _plan_history_updates(records: DataFrame) -> DataFrame:
    """Determine each ticker's update route and the union of its download and history headers."""
    is_valid_download = f"{_IS_DOWNLOAD} AND line IS NOT NULL AND rejected_for IS NULL"

    def header_expr(condition: str) -> str:
        return f"coalesce(first(header) FILTER (WHERE usable AND {condition}), array())"

    return records.groupBy("ticker").agg(
        *exprs(
            f"bool_or({_IS_DOWNLOAD}) AS has_download",
            f"""CASE WHEN NOT bool_or({is_valid_download}) THEN 'kept'
                     WHEN bool_and({_IS_DOWNLOAD}) THEN 'first'
                     ELSE 'merged'
                END AS route""",
            f"array_union({header_expr(_IS_DOWNLOAD)}, {header_expr('NOT ' + _IS_DOWNLOAD)}) AS names",
        )
    )


def _merge_action_rows(
    actions: DataFrame, routes: DataFrame, prefer: Side
) -> DataFrame:
    """Merge rows by ticker and ex-date, taking each column's highest-precedence valid value."""
    validity_cases = " ".join(
        f"WHEN '{ACTION_HEADERS[column]}' THEN {parse('cell')} IS NOT NULL"
        for column, parse in csv_reader.ACTION_PARSERS.items()
    )
    by_ex_date = (
        actions.filter("ex_date IS NOT NULL")
        .selectExpr(
            "*",
            f"if({_IS_DOWNLOAD}, 'feed', 'local') AS source",
            "explode(array_distinct(header)) AS name",
        )
        .selectExpr("*", "element_at(cells, int(array_position(header, name))) AS cell")
        .selectExpr(
            "*",
            f"if(CASE name {validity_cases} ELSE cell != '' END, cell, NULL) AS value",
        )
        .groupBy("ticker", "ex_date", "name")
        .agg(
            *exprs(
                f"{first_non_null_by_rank('value', precedence_rank(prefer))} AS value"
            )
        )
        .groupBy("ticker", "ex_date")
        .agg(*exprs("map_from_entries(collect_list(struct(name, value))) AS record"))
    )
    cells = "transform(names, name -> record[name])"
    return (
        assign_action_seq(by_ex_date)
        .join(routes, "ticker")
        .withColumns(named_exprs(names=f"array_except(names, array('', '{_EX_DATE}'))"))
        .selectExpr(
            "ticker",
            "seq",
            f"array_append(names, '{_EX_DATE}') AS header",
            f"array_append({cells}, {format_date('ex_date', HISTORY_DATE)}) AS cells",
        )
    )
