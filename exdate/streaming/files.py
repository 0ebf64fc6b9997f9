"""Batch handler for the stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.jobs.ingest import parse_price_records
from exdate.operators.selection import select_tickers
from exdate.sources.csv_reader import price_records, filter_ticker_files
from exdate.sources.layout import PRICE_FOLDERS, RAW_FOLDER
from exdate.sources.store import StoredTable
from exdate.streaming.runner import BatchHandler

_COUNT_COLUMNS = [f"n_{folder}" for folder in PRICE_FOLDERS]


def make_file_arrival_handler(arrivals: StoredTable, bars: StoredTable) -> BatchHandler:
    """Create a handler that appends parsed bars and tracks when a ticker has all three series."""

    def handle_batch(files: DataFrame, tag: str) -> None:
        bar_counts = bars.append(
            parse_price_records(price_records(files)), tag
        ).selectExpr(
            "ticker",
            *(f"bigint(series = '{folder}') AS n_{folder}" for folder in PRICE_FOLDERS),
            f"if(series = '{RAW_FOLDER}', trade_date, NULL) AS last_date",
        )
        new_arrivals = filter_ticker_files(files, PRICE_FOLDERS).selectExpr(
            "ticker", "modified_at AS landed_at"
        )
        progress = bar_counts.unionByName(new_arrivals, allowMissingColumns=True)
        if arrivals.exists():
            previous_totals = select_tickers(arrivals.read(), new_arrivals).drop(
                "ready_at"
            )
            progress = progress.unionByName(previous_totals)
        totals = progress.groupBy("ticker").agg(
            *exprs(
                *(
                    f"coalesce(sum({column}), 0) AS {column}"
                    for column in _COUNT_COLUMNS
                ),
                "max(last_date) AS last_date",
                "max(landed_at) AS landed_at",
            )
        )
        ready_at = (
            f"if(least({', '.join(_COUNT_COLUMNS)}) > 0, landed_at, NULL) AS ready_at"
        )
        arrivals.upsert(totals.selectExpr("*", ready_at), ["ticker"], tag)

    return handle_batch
