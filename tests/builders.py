"""Helpers for building small input tables from inline test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from exdate.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_bar_ids = count(1)


def day(month_day: str | None) -> date | None:
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{month_day}") if month_day else None


def bar(
    ticker: str, bar_date: date | None, close: float | None, **other: object
) -> dict:
    """Build a bar delivery with a unique ID; ``loaded_at`` defaults to 17:00 on its trade date."""
    loaded_at = datetime.combine(bar_date or day("01-01"), time(17))
    row = {
        "ticker": ticker,
        "trade_date": bar_date,
        "close_price": close,
        "loaded_at": loaded_at,
    }
    return {"bar_id": next(_bar_ids), **row, **other}


def series(
    ticker: str, closes: Mapping[str, float | None], **other: object
) -> list[dict]:
    """Build a ticker's deliveries from closes keyed by ``MM-DD``, with ``row_no`` starting at 0."""
    return [
        bar(ticker, day(month_day), close, row_no=row_no, **other)
        for row_no, (month_day, close) in enumerate(closes.items())
    ]


def history(actions: Iterable[Sequence], **key_fields: object) -> list[dict]:
    """Build actions in ``seq`` order from (ex-date, cash, shares), keyed by ticker or fetch ID."""
    return [
        {
            **key_fields,
            "seq": seq,
            "ex_date": day(month_day),
            "cash_per_10": cash,
            "shares_per_10": shares,
        }
        for seq, (month_day, cash, shares) in enumerate(actions)
    ]


def make_fetch(
    fetch_id: int, ticker: str, timestamp: str = "07-01 08:00", ok: bool = True
) -> dict:
    """Build a download attempt in 2024."""
    fetched_at = datetime.fromisoformat(f"2024-{timestamp}")
    return {
        "fetch_id": fetch_id,
        "ticker": ticker,
        "fetched_at": fetched_at,
        "fetch_ok": ok,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Like ``make_arrow_table``, but return a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_market(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder``; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
