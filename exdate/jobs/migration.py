"""Migrate folders of CSV files into one table as raw text, and profile it to check completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.expressions import exprs
from exdate.session import checkpoint, register_module_by_value
from exdate.sources import csv_reader
from exdate.sources.folders import list_files, read_files
from exdate.sources.layout import ACTION_FOLDERS, GENERIC_DIALECT, PRICE_FOLDERS
from exdate.sources.store import StoredTable

register_module_by_value(__name__)

_FOLDERS = PRICE_FOLDERS + ACTION_FOLDERS
_COUNT_COLUMNS = ["n_records", "n_rejected", "n_filled", "n_distinct", "n_chars"]


def migrate_folders(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load the files under ``root`` into tables in ``out_dir`` and profile each file's columns.

    ``records`` holds every accepted record with its file, position and header.
    ``rejected_records`` holds the rest, and ``headers`` also lists files with no records.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{out_dir}/{name}").replace(
            df.withColumnRenamed("line_no", "position")
        )

    paths = list_files(spark, root, _FOLDERS).filter(
        csv_reader.is_ticker_file(_FOLDERS, GENERIC_DIALECT)
    )
    parsed = checkpoint(
        csv_reader.parse_all_records(
            read_files(paths, root, _sanitize_gbk), GENERIC_DIALECT
        )
    )
    file_columns = ["file_path", "folder", "ticker", "header"]
    return profile_columns(
        write_table(
            "headers", parsed.filter("line IS NULL AND usable").select(*file_columns)
        ),
        write_table(
            "records",
            csv_reader.filter_accepted(parsed).select(
                *file_columns, "line_no", "cells"
            ),
        ),
        write_table("rejected_records", csv_reader.filter_rejected(parsed)),
    )


def _sanitize_gbk(content: bytes) -> bytes:
    """Replace undecodable bytes with 0xFF; the JVM would decode some as private-use characters."""
    segments = content.decode("gbk", "replace").split("\N{REPLACEMENT CHARACTER}")
    return b"\xff".join(segment.encode("gbk") for segment in segments)


def profile_columns(
    headers: DataFrame, records: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count records, non-empty cells, distinct values and characters per file and column."""
    column_stats = (
        records.selectExpr("file_path", "posexplode(cells) AS (column_no, cell)")
        .groupBy("file_path", "column_no", "cell")
        .count()
        .groupBy("file_path", "column_no")
        .agg(
            *exprs(
                "sum(count) AS n_records",
                "sum(count) FILTER (WHERE cell != '') AS n_filled",
                "count_if(cell != '') AS n_distinct",
                "sum(count * length(cell)) AS n_chars",
            )
        )
    )
    rejected_counts = rejected.groupBy("file_path").agg(
        *exprs("count(*) AS n_rejected")
    )
    return (
        headers.selectExpr("*", "posexplode(header) AS (column_no, column_name)")
        .join(rejected_counts, "file_path", "left")
        .join(column_stats, ["file_path", "column_no"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .select("folder", "ticker", "column_no", "column_name", *_COUNT_COLUMNS)
    )
