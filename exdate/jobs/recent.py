"""Read only the rows of a stored daily table that an incremental batch depends on."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.operators.selection import broadcast_if_small, build_ticker_request
from exdate.session import checkpoint
from exdate.sources.store import Filter

# Long enough to span any market holiday.
LOOKBACK = timedelta(days=14)


def read_with_lookback(
    read_dates: Callable[[date, date, Filter], DataFrame],
    bounds: DataFrame,
    find_anchors: Filter,
) -> DataFrame:
    """Read stored rows back to an anchor row before each ticker's ``first_date`` in ``bounds``.

    ``read_dates`` is the table's date-range reader, and ``find_anchors`` selects anchor rows from
    complete days of data. Most tickers have an anchor within their own lookback window, so a
    late-arriving bar for one ticker does not pull in older rows for the others. Full history is
    read only for tickers without one, such as those resuming after a suspension.
    """
    start_dates = checkpoint(bounds.select("ticker", "first_date"))
    n_tickers, earliest_date = start_dates.selectExpr(
        "count(*)", "min(first_date)"
    ).first()
    cutoff = max(earliest_date or date.max, date.min + LOOKBACK) - LOOKBACK
    days_before = "datediff(starts.first_date, rows.trade_date)"

    def read_recent(tickers: DataFrame, condition: str) -> DataFrame:
        join_condition = F.expr(f"rows.ticker = starts.ticker AND ({condition})")
        lookup = broadcast_if_small(tickers, n_tickers).alias("starts")
        since = cutoff + timedelta(days=1)
        return read_dates(
            since,
            date.max,
            lambda df: df.alias("rows").join(lookup, join_condition, "left_semi"),
        )

    lookback_rows = read_recent(
        start_dates, f"{days_before} > 0 AND {days_before} < {LOOKBACK.days}"
    )
    anchored = (
        find_anchors(lookback_rows).selectExpr("ticker", "true AS anchored").distinct()
    )
    anchor_status = checkpoint(start_dates.join(anchored, "ticker", "left"))
    recent = read_recent(
        anchor_status, f"starts.anchored IS NULL OR {days_before} < {LOOKBACK.days}"
    )
    unanchored = build_ticker_request(
        bounds.sparkSession, anchor_status.filter("anchored IS NULL")
    )
    return (
        recent.unionByName(read_dates(date.min, cutoff, unanchored.select))
        if unanchored.count
        else recent
    )
