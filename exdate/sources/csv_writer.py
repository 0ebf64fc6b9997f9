"""Write DataFrames as the GBK-encoded CSV files that desktop tools and the vendor's users expect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.csv_text import enable_gbk, encode_line, is_encodable, join_cells
from exdate.functions.dates import HISTORY_DATE, PRICE_DATE, format_date
from exdate.functions.expressions import named_exprs, string_literals
from exdate.operators.actions import BLOCK, number_rows
from exdate.operators.bars import nullify_non_finite
from exdate.operators.skew import salted_join
from exdate.session import checkpoint
from exdate.sources.folders import (
    concat_pieces_by_chunk,
    raise_on_write_errors,
    write_files,
)
from exdate.sources.layout import (
    ACTION_HEADERS,
    ADJUSTED_HEADERS,
    LOG_FILE,
    LOG_HEADERS,
    PRICE_HEADERS,
)

# Lines per chunk when a potentially large file is sorted and encoded in parallel.
CHUNK_LINES = 4096


def write_ticker_files(
    rows_df: DataFrame, path: str, in_chunks: bool = False
) -> DataFrame:
    """Write one file per ticker from ``row_label``, ``header`` and ``cells``, starting at label 0.

    The label is written as an unnamed index column. Returns each ``ticker`` and its ``error``, if any.
    """
    enable_gbk(rows_df.sparkSession)
    header_expr = rf"if(row_label = 0, concat(',', {join_cells('header')}, '\n'), '')"
    pieces_df = rows_df.selectExpr(
        "concat(ticker, '.csv') AS file_path",
        "row_label AS position",
        f"concat({header_expr}, row_label, ',', {join_cells('cells')}) AS line",
    ).selectExpr("file_path", "position", f"{encode_line('line')} AS content")
    if in_chunks:
        pieces_df = concat_pieces_by_chunk(pieces_df, f"position DIV {CHUNK_LINES}")
    ticker_expr = "left(file_path, length(file_path) - length('.csv'))"
    return write_files(pieces_df, path).selectExpr(f"{ticker_expr} AS ticker", "*")


def write_adjusted(adjusted_df: DataFrame, path: str) -> None:
    """Write adjusted bars read from CSV: the input columns, then the results, then the date.

    Unnamed input columns become ``Unnamed: <position>`` to distinguish them from the new index.
    """
    added_headers = [*ADJUSTED_HEADERS.values(), PRICE_HEADERS["trade_date"]]

    def filter_passthrough(array_expr: str) -> str:
        return f"filter({array_expr}, (value, i) -> header[i] NOT IN ({string_literals(added_headers)}))"

    input_headers = (
        "transform(header, (name, i) -> if(name = '', concat('Unnamed: ', i), name))"
    )
    result_exprs = ", ".join(f"string({name})" for name in ADJUSTED_HEADERS)
    date_expr = format_date("trade_date", PRICE_DATE)
    rows_df = adjusted_df.withColumns(
        named_exprs(
            row_label="ordinal",
            header=f"concat({filter_passthrough(input_headers)}, array({string_literals(added_headers)}))",
            cells=f"concat({filter_passthrough('cells')}, array({result_exprs}, {date_expr}))",
        )
    )
    raise_on_write_errors(write_ticker_files(rows_df, path))


def write_actions(actions: DataFrame, path: str) -> DataFrame:
    """Write each action history and return its rows with ``row_label``, ``file_path`` and ``saved``.

    Histories with text that cannot be encoded as GBK are skipped, since replacing characters would
    silently alter the data.
    """
    enable_gbk(actions.sparkSession)
    unencodable_df = actions.filter(f"NOT {is_encodable('plan_text')}").selectExpr(
        "ticker", "true AS unfit"
    )
    rows_df = salted_join(
        number_rows(actions), unencodable_df.distinct(), ["ticker"], BLOCK, "left"
    )
    rows_df = checkpoint(nullify_non_finite(rows_df))
    cell_exprs = [
        format_date(name, HISTORY_DATE) if name == "ex_date" else f"string({name})"
        for name in ACTION_HEADERS
    ]
    writable_df = rows_df.filter("unfit IS NULL").selectExpr(
        # URL-encode the ticker to prevent path traversal, e.g. if it contains a slash.
        "url_encode(ticker) AS ticker",
        "row_label",
        f"array({string_literals(ACTION_HEADERS.values())}) AS header",
        f"array({', '.join(cell_exprs)}) AS cells",
    )
    write_status_df = write_ticker_files(writable_df, path, in_chunks=True).selectExpr(
        "url_decode(ticker) AS ticker", "file_path", "error IS NULL AS saved"
    )
    result_df = salted_join(
        rows_df.drop("unfit"), write_status_df, ["ticker"], BLOCK, "left"
    )
    return result_df.fillna({"saved": False})


def write_audit_log(log_df: DataFrame, path: str) -> None:
    """Write the audit log, sorted by ticker, as the single file that its consumers expect.

    Ticker ranges are sorted and encoded in parallel; the final task only concatenates their bytes.
    """
    spark = log_df.sparkSession
    enable_gbk(spark)

    def encode_rows(df: DataFrame, position_expr: str, cell_exprs: str) -> DataFrame:
        line_expr = join_cells(f"array({cell_exprs})")
        return df.selectExpr(
            f"{position_expr} AS position", f"{line_expr} AS line"
        ).selectExpr(
            f"'{LOG_FILE}' AS file_path",
            "position",
            f"{encode_line('line')} AS content",
        )

    header_df = encode_rows(
        spark.range(1), "-1L", string_literals(LOG_HEADERS.values())
    )
    lines_df = encode_rows(
        log_df.orderBy("ticker"),
        "monotonically_increasing_id()",
        ", ".join(LOG_HEADERS),
    )
    # Checkpoint first: the line IDs are nondeterministic and could change on a task retry.
    chunks_df = concat_pieces_by_chunk(
        checkpoint(lines_df), f"position DIV {CHUNK_LINES}"
    )
    raise_on_write_errors(write_files(chunks_df.unionByName(header_df), path))
