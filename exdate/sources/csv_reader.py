"""Parse the vendor's GBK-encoded CSV files into typed DataFrames.

Per-ticker files are passed as a DataFrame of ``file_path`` and ``file_bytes``, from an archive
table or a folder scan. Columns are resolved from each file's own header. Each non-empty line is a
record, unless the ``Dialect`` allows line breaks in quoted cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.csv_text import (
    enable_gbk,
    decode_text,
    has_unclosed_quote,
    split_cells,
    split_lines,
    split_records,
)
from exdate.functions.dates import parse_date
from exdate.functions.expressions import exprs, named_exprs, string_literals
from exdate.functions.numbers import parse_decimal, parse_integer
from exdate.sources.filesystem import Folder
from exdate.sources.layout import (
    ACTION_FOLDERS,
    ACTION_HEADERS,
    HISTORY_FOLDER,
    LOG_FILE,
    LOG_HEADERS,
    PRICE_FOLDERS,
    PRICE_HEADERS,
    VENDOR_DIALECT,
    Dialect,
)

# Maps each action column to a function that builds its SQL parsing expression.
ACTION_PARSERS = {
    "ex_date": parse_date,
    "cash_per_10": parse_decimal,
    "shares_per_10": parse_decimal,
    "notice_date": parse_date,
    "plan_text": lambda text: f"nullif({text}, '')",
}

BAR_COLUMNS = ["series", "ticker", "trade_date", "row_no", "close_price", "vendor_pct"]
ACTION_COLUMNS = ["folder", "ticker", "seq", *ACTION_PARSERS]
REJECT_COLUMNS = ["file_path", "line_no", "rejected_for", "line"]

# If a file is missing a required header, all of its records are rejected.
_REQUIRED_PRICE_HEADERS = f"array({string_literals([PRICE_HEADERS['trade_date'], PRICE_HEADERS['close_price']])})"
_REQUIRED_ACTION_HEADERS = f"array({string_literals([ACTION_HEADERS['ex_date']])})"


def is_ticker_file(folders: Iterable[str], dialect: Dialect = VENDOR_DIALECT) -> str:
    """Build a ``file_path`` predicate for ticker files in ``folders``, excluding logs and backups."""
    name_regex = (
        dialect.names.replace(".", r"\.").replace("*", "[^/]*").replace("?", "[^/]")
    )
    path_regex = string_literals([rf"^({'|'.join(folders)})/{name_regex}\.csv\z"])
    return (
        f"(file_path RLIKE {path_regex} AND file_path != '{HISTORY_FOLDER}/{LOG_FILE}')"
    )


def filter_ticker_files(
    files_df: DataFrame, folders: Iterable[str], dialect: Dialect = VENDOR_DIALECT
) -> DataFrame:
    """Filter to the ticker files in ``folders`` and add ``folder`` and ``ticker`` columns."""
    return files_df.filter(is_ticker_file(folders, dialect)).withColumns(
        named_exprs(
            folder="substring_index(file_path, '/', 1)",
            ticker=r"regexp_extract(file_path, r'([^/]*)\.csv\z')",
        )
    )


def cell(header: str) -> str:
    """Build a SQL expression for the cell under ``header``; null if the file lacks that column."""
    return f"get(cells, int(array_position(header, {string_literals([header])})) - 1)"


def _parse_file_records(
    files_df: DataFrame, required_headers: str, dialect: Dialect = VENDOR_DIALECT
) -> DataFrame:
    """Parse files into records with ``header``, ``line_no``, ``line``, ``cells`` and ``rejected_for``.

    ``required_headers`` is a SQL array of the headers a file needs to be ``usable``. Every file
    also emits one row with a null ``line``, so that files without records can still be reported.
    """
    enable_gbk(files_df.sparkSession)
    split_fn = split_records if dialect.multiline else split_lines
    header_has_open_quote, line_has_open_quote = (
        has_unclosed_quote(column) if dialect.multiline else "false"
        for column in ("header_line", "line")
    )
    is_usable = f"size(array_except({required_headers}, header)) = 0 AND NOT {header_has_open_quote}"
    header_no = "int(array_position(lines, header_line))"
    return (
        files_df.selectExpr(
            "* EXCEPT (file_bytes)", f"{split_fn('file_bytes')} AS lines"
        )
        .selectExpr("*", "get(array_remove(lines, ''), 0) AS header_line")
        .selectExpr(
            "*", f"{split_cells('header_line')} AS header", f"{header_no} AS header_no"
        )
        .selectExpr("*", f"coalesce({is_usable}, false) AS usable")
        .selectExpr(
            "* EXCEPT (lines, header_line)", "posexplode_outer(lines) AS (place, text)"
        )
        .selectExpr("*", "if(place >= header_no AND text != '', text, NULL) AS line")
        .filter("line IS NOT NULL OR coalesce(place, 0) = 0")
        # The generator blocks predicate pushdown, which would split the line again in each filter.
        .selectExpr("*", f"explode(array({split_cells('line')})) AS cells")
        .selectExpr(
            "* EXCEPT (place, text, header_no)",
            "place + 1L AS line_no",
            f"""CASE WHEN line IS NULL THEN NULL
                     WHEN NOT usable THEN 'bad_header'
                     WHEN {line_has_open_quote} THEN 'open_quote'
                     WHEN size(cells) != size(header) THEN 'cell_count'
                END AS rejected_for""",
        )
    )


def _with_trade_dates(records_df: DataFrame, is_price: str = "true") -> DataFrame:
    """Add ``trade_date`` and reject price records with a missing or invalid date."""
    reject_reason = (
        f"if({is_price} AND line IS NOT NULL AND trade_date IS NULL, 'bad_date', NULL)"
    )
    return (
        records_df.selectExpr("*", f"{cell(PRICE_HEADERS['trade_date'])} AS date_text")
        .selectExpr("*", f"explode(array({parse_date('date_text')})) AS trade_date")
        .withColumns(
            named_exprs(rejected_for=f"coalesce(rejected_for, {reject_reason})")
        )
    )


def _repartition_files(files_df: DataFrame, key: str) -> DataFrame:
    """Repartition files before parsing, while the data to shuffle is still small.

    The partition count is explicit so that AQE does not coalesce partitions based on that size.
    """
    return files_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def price_records(files_df: DataFrame, dialect: Dialect = VENDOR_DIALECT) -> DataFrame:
    """Parse price files into records, partitioned by ticker to avoid downstream shuffles."""
    partitioned_df = _repartition_files(
        filter_ticker_files(files_df, PRICE_FOLDERS, dialect), "ticker"
    )
    return _with_trade_dates(
        _parse_file_records(partitioned_df, _REQUIRED_PRICE_HEADERS, dialect)
    )


def parse_action_records(
    files_df: DataFrame, dialect: Dialect = VENDOR_DIALECT
) -> DataFrame:
    """Parse stored and downloaded action files into records, partitioned by ticker."""
    partitioned_df = filter_ticker_files(files_df, ACTION_FOLDERS, dialect).repartition(
        "ticker"
    )
    return _parse_file_records(partitioned_df, _REQUIRED_ACTION_HEADERS, dialect)


def parse_all_records(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse price and action files into records without checking for required headers."""
    ticker_files_df = filter_ticker_files(
        files_df, PRICE_FOLDERS + ACTION_FOLDERS, dialect
    )
    return _parse_file_records(ticker_files_df, "array()", dialect)


def filter_accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter("line IS NOT NULL AND rejected_for IS NULL")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    """Return the rejected records with their file, line and rejection reason."""
    return records_df.filter("rejected_for IS NOT NULL").select(*REJECT_COLUMNS)


def other_columns(known_headers: Iterable[str]) -> str:
    """Build a SQL map of header to cell value for the named columns not in ``known_headers``."""
    is_extra = f"name NOT IN ({string_literals(['', *known_headers])}) AND array_position(header, name) = i + 1"
    entries = (
        f"transform(header, (name, i) -> if({is_extra}, struct(name, cells[i]), NULL))"
    )
    return f"map_from_entries(array_compact({entries}))"


def with_bar_columns(records_df: DataFrame) -> DataFrame:
    """Add ``BAR_COLUMNS`` and deduplicate accepted records by file and date, keeping the last."""
    dedup_window = (
        "PARTITION BY ticker, folder, trade_date, rejected_for ORDER BY line_no DESC"
    )
    return (
        records_df.filter("line IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({dedup_window}) AS recency")
        .filter("recency = 1 OR rejected_for IS NOT NULL")
        .selectExpr(
            "*",
            "folder AS series",
            f"{parse_integer('cells[0]')} AS row_no",
            f"{parse_decimal(cell(PRICE_HEADERS['close_price']))} AS close_price",
            f"{parse_decimal(cell(PRICE_HEADERS['vendor_pct']))} AS vendor_pct",
        )
    )


def with_action_columns(records_df: DataFrame) -> DataFrame:
    """Add ``ACTION_COLUMNS``; ``seq`` numbers a file's accepted records in line order."""
    parsed_cols = [
        f"{parse(cell(ACTION_HEADERS[c]))} AS {c}"
        for c, parse in ACTION_PARSERS.items()
    ]
    row_number = (
        "row_number() OVER (PARTITION BY ticker, folder, rejected_for ORDER BY line_no)"
    )
    return records_df.filter("line IS NOT NULL").selectExpr(
        "*", f"{row_number} - 1L AS seq", *parsed_cols
    )


def read_bars(records_df: DataFrame) -> DataFrame:
    """Return the last accepted bar per series, ticker and date, with ``header`` and ``cells``."""
    return with_bar_columns(filter_accepted(records_df)).select(
        *BAR_COLUMNS, "header", "cells"
    )


def read_actions(records_df: DataFrame) -> DataFrame:
    """Return one action per accepted record, numbered in line order, with ``header`` and ``cells``."""
    return with_action_columns(filter_accepted(records_df)).select(
        *ACTION_COLUMNS, "header", "cells"
    )


def read_audit_log(spark: SparkSession, action_dir: str) -> DataFrame:
    """Read the last audit log record per ticker; empty if the log is absent or lacks a column.

    The log is a single file that grows with the number of tickers, so it is read in input splits.
    """
    empty_df = spark.range(0).selectExpr(*(f"'' AS {name}" for name in LOG_HEADERS))
    if not Folder(spark, action_dir).holds(LOG_FILE):
        return empty_df
    enable_gbk(spark)
    records_df = (
        spark.read.text(f"{action_dir}/{LOG_FILE}", lineSep="\n")
        .selectExpr(
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS id) AS place",
            f"{decode_text('binary(value)')} AS line",
        )
        .filter("line != ''")
        .selectExpr("place", f"{split_cells('line')} AS cells")
    )
    (header,) = records_df.selectExpr("min(struct(place, cells))").first()
    if header is None or not set(LOG_HEADERS.values()) <= set(header.cells):
        return empty_df
    cell_exprs = {
        name: f"cells[{header.cells.index(csv_name)}]"
        for name, csv_name in LOG_HEADERS.items()
    }
    ticker_expr = cell_exprs.pop("ticker")
    return (
        records_df.filter(
            f"place.id != {header.place.id} AND size(cells) = {len(header.cells)}"
        )
        .groupBy(*exprs(f"{ticker_expr} AS ticker"))
        .agg(
            *exprs(
                *(
                    f"max_by({expr}, place) AS {name}"
                    for name, expr in cell_exprs.items()
                )
            )
        )
    )


def check_files(files_df: DataFrame) -> DataFrame:
    """Return each file's validation status and counts of loaded, superseded and rejected records."""
    classified_df = files_df.selectExpr(
        "file_path",
        "bigint(length(file_bytes)) AS n_bytes",
        f"{is_ticker_file(PRICE_FOLDERS)} AS is_price",
        f"{is_ticker_file(PRICE_FOLDERS + ACTION_FOLDERS)} AS is_known",
        "if(is_known, file_bytes, NULL) AS file_bytes",
    )
    required_headers = (
        f"if(is_price, {_REQUIRED_PRICE_HEADERS}, {_REQUIRED_ACTION_HEADERS})"
    )
    return (
        _with_trade_dates(
            _parse_file_records(
                _repartition_files(classified_df, "file_path"), required_headers
            ),
            "is_price",
        )
        .groupBy("file_path", "n_bytes", "is_price", "is_known", "usable")
        .agg(
            *exprs(
                "bool_or(header IS NULL) AS is_empty",
                "count(line) FILTER (WHERE usable) AS n_records",
                "count(rejected_for) FILTER (WHERE usable) AS n_rejected",
                "size(collect_set(trade_date) FILTER (WHERE rejected_for IS NULL)) AS n_dates",
            )
        )
        .selectExpr("*", "if(is_price, n_dates, n_records - n_rejected) AS n_loaded")
        .selectExpr(
            "file_path",
            """CASE WHEN NOT is_known THEN 'ignored'
                    WHEN is_empty THEN 'empty'
                    WHEN NOT usable THEN 'bad_header'
                    WHEN n_records = 0 THEN 'no_records'
                    WHEN n_rejected > 0 THEN 'has_rejects'
                    ELSE 'ok'
               END AS status""",
            "n_bytes",
            "n_records",
            "n_rejected",
            "n_records - n_rejected - n_loaded AS n_superseded",
            "n_loaded",
        )
    )
