"""Load deliveries and landed files into stored tables, quarantining invalid records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from exdate.operators.quality import split_deliveries
from exdate.operators.versions import SERIES_DAY_KEY, SERIES_KEY, bar_updates
from exdate.session import checkpoint
from exdate.sources import csv_reader
from exdate.sources.layout import ACTION_HEADERS, PRICE_HEADERS
from exdate.sources.store import StoredTable


def upsert_bars(current: StoredTable, undated: StoredTable, batch: DataFrame) -> None:
    """Upsert a batch of stacked deliveries into the current bars; quarantine undated rows."""
    delivery_key = ["series", "bar_id"]
    undated.upsert(
        batch.filter("trade_date IS NULL").dropDuplicates(delivery_key), delivery_key
    )
    existing = current.read() if current.exists() else None
    current.upsert(bar_updates(batch, existing), SERIES_KEY, zones=SERIES_DAY_KEY)


def validate_deliveries(
    clean: StoredTable, quarantine: StoredTable, deliveries: DataFrame
) -> DataFrame:
    """Split deliveries between the clean and quarantine tables; return the quarantined rows."""
    valid, invalid = split_deliveries(deliveries)
    clean.replace(valid)
    return quarantine.replace(invalid)


def parse_price_records(records: DataFrame) -> DataFrame:
    """Parse price records into bars with the stored table's schema."""
    extra_columns = csv_reader.other_columns(PRICE_HEADERS.values())
    bars = csv_reader.read_bars(records)
    return bars.selectExpr(*csv_reader.BAR_COLUMNS, f"{extra_columns} AS other_columns")


def load_price_files(
    bars: StoredTable, quarantine: StoredTable, files: DataFrame
) -> DataFrame:
    """Store and return the bars from the price files, quarantining rejected lines."""
    records = csv_reader.with_bar_columns(csv_reader.price_records(files))
    return _load_with_quarantine(
        bars, quarantine, records, csv_reader.BAR_COLUMNS, PRICE_HEADERS.values()
    )


def load_action_files(
    actions: StoredTable, quarantine: StoredTable, files: DataFrame
) -> DataFrame:
    """Store and return the actions from the action files, quarantining rejected lines."""
    records = csv_reader.with_action_columns(csv_reader.parse_action_records(files))
    return _load_with_quarantine(
        actions, quarantine, records, csv_reader.ACTION_COLUMNS, ACTION_HEADERS.values()
    )


def _load_with_quarantine(
    table: StoredTable,
    quarantine: StoredTable,
    records: DataFrame,
    columns: Iterable[str],
    known_headers: Iterable[str],
) -> DataFrame:
    """Parse the records once, then split them between the target and quarantine tables."""
    extra_columns = csv_reader.other_columns(known_headers)
    parsed = checkpoint(
        records.selectExpr(
            *columns,
            f"nvl2(rejected_for, NULL, {extra_columns}) AS other_columns",
            f"nvl2(rejected_for, struct({', '.join(csv_reader.REJECT_COLUMNS)}), NULL) AS fault",
        )
    )
    quarantine.replace(parsed.filter("fault IS NOT NULL").select("fault.*"))
    return table.replace(parsed.filter("fault IS NULL").drop("fault"))
