"""Ingest bars and downloads into stored tables, preserving any extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.jobs.ingest import upsert_bars
from exdate.operators.actions import AMOUNTS
from exdate.operators.adjust import adjust_prices
from exdate.operators.columns import (
    restore_prefixed_columns,
    prefix_conflicting_columns,
)
from exdate.sources.store import StoredTable


def ingest_raw_bars(
    bars: StoredTable, undated: StoredTable, deliveries: DataFrame
) -> None:
    """Upsert raw deliveries into the current bars. Columns missing from a delivery are null."""
    upsert_bars(
        bars,
        undated,
        prefix_conflicting_columns(deliveries, "series").selectExpr(
            "'raw' AS series", "*"
        ),
    )


def store_annotated_bars(
    target: StoredTable, bars: StoredTable, history: DataFrame
) -> DataFrame:
    """Adjust the stored bars and write each with its full ``last_action`` record."""
    actions = history.selectExpr(
        "ticker", "seq", "ex_date", *AMOUNTS, "seq AS last_seq"
    )
    action_records = history.selectExpr(
        "ticker", "seq AS last_seq", "struct(*) AS last_action"
    )
    raw = prefix_conflicting_columns(
        restore_prefixed_columns(bars.read(), "series"), "last_seq", "last_action"
    )
    adjusted = adjust_prices(raw, actions, {"last_seq": F.max})
    annotated = adjusted.join(action_records, ["ticker", "last_seq"], "left")
    return target.replace(restore_prefixed_columns(annotated, "last_seq"))
