"""Align the raw series with the vendor's two adjusted series without a join.

The shared format is a *days* DataFrame: one row per ticker and date, with a struct column for each
of ``raw``, ``hfq`` and ``qfq`` that is null where the series has no bar.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs, quoted
from exdate.functions.windows import BY_DATE, UNBOUNDED_FRAME
from exdate.operators.bars import (
    BAR_KEY,
    SERIES,
    VENDOR_SERIES,
    nullify_non_finite,
    stack_series,
)

Pairing = Literal["trade_date", "row_no"]


def _series_struct_column(series: str, fields: Sequence[str]) -> str:
    bar = f"struct({', '.join(map(quoted, fields))})"
    return f"CASE WHEN series = '{series}' THEN {bar} END AS {series}"


def series_deliveries(
    raw: DataFrame, hfq: DataFrame, qfq: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union all deliveries with a non-null date, each as a struct column named after its series.

    The structs sort by recency and include any ``extra_columns`` present in that series.
    """
    fields = ["loaded_at", "bar_id", "close_price", *extra_columns]
    structs = [
        _series_struct_column(
            series, [name for name in fields if name in table.columns]
        )
        for series, table in zip(SERIES, (raw, hfq, qfq), strict=True)
    ]
    dated_bars = stack_series(raw, hfq, qfq).filter("trade_date IS NOT NULL")
    return nullify_non_finite(dated_bars).selectExpr(*BAR_KEY, *structs)


def latest_by_day(deliveries: DataFrame) -> DataFrame:
    """Reduce ``series_deliveries`` to each series' latest delivery per ticker and date.

    A single partial aggregation both deduplicates deliveries and aligns the series by date. The
    result has the same schema as the input, so it can be aggregated again.
    """
    return deliveries.groupBy(*BAR_KEY).agg(
        *exprs(*(f"max({s}) AS {s}" for s in SERIES))
    )


def unstack_series(stacked: DataFrame) -> DataFrame:
    """Pivot stacked bars into days. Bars must be unique by series, ticker and date, as in files."""
    structs = [
        _series_struct_column(series, ["close_price", "row_no"]) for series in SERIES
    ]
    return latest_by_day(stacked.selectExpr(*BAR_KEY, *structs))


def with_label_partners(days: DataFrame) -> DataFrame:
    """Add ``hfq_partner`` and ``qfq_partner``: the vendor bars matching the raw bar's ``row_no``.

    Duplicate labels resolve to the latest date, and null labels never match. Each day is exploded
    to one row per distinct label among its bars, which is one row unless the series are offset.
    """
    labels = ", ".join(f"{series}.row_no" for series in SERIES)

    def build_match_expr(series: str) -> str:
        bar = f"if({series}.row_no = label, struct(trade_date, {series}.close_price), NULL)"
        return f"max({bar}) OVER (PARTITION BY ticker, label) AS {series}_partner"

    return (
        days.selectExpr("*", f"explode(array_distinct(array({labels}))) AS label")
        .selectExpr("*", *map(build_match_expr, VENDOR_SERIES))
        .filter("label <=> raw.row_no")
        .drop("label")
    )


def align_days(days: DataFrame, on: Pairing = "trade_date") -> DataFrame:
    """Flatten days into raw bars with ``hfq_close`` and ``qfq_close`` matched by date or row label.

    ``complete`` is true if the ticker has bars in both vendor series, on any dates.
    """
    if on == "trade_date":
        closes = [f"{s}.close_price AS {s}_close" for s in VENDOR_SERIES]
    elif on == "row_no":
        closes = [f"{s}_partner.close_price AS {s}_close" for s in VENDOR_SERIES]
        days = with_label_partners(days)
    else:
        raise ValueError(f"series pair on 'trade_date' or 'row_no', not {on!r}")
    is_complete = " AND ".join(
        f"bool_or(in_{s}) OVER ({BY_DATE} {UNBOUNDED_FRAME})" for s in VENDOR_SERIES
    )
    return (
        days.selectExpr(
            "*", "raw.*", *closes, *(f"{s} IS NOT NULL AS in_{s}" for s in SERIES)
        )
        .selectExpr("*", f"{is_complete} AS complete")
        .filter("in_raw")
        .drop(*SERIES, *(f"in_{series}" for series in SERIES))
    )


def align_series(
    raw: DataFrame, hfq: DataFrame, qfq: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current raw bars with the vendor's current closes for the same date."""
    return align_days(latest_by_day(series_deliveries(raw, hfq, qfq, extra_columns)))
