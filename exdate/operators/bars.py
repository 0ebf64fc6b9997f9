"""Deduplicate vendor deliveries to one bar per ticker and date, and summarize those bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, named_exprs, quoted
from exdate.functions.numbers import finite
from exdate.functions.windows import BY_DATE
from exdate.operators.columns import (
    prefix_conflicting_columns,
    union_frames,
    reserve_columns,
)
from exdate.operators.sizing import (
    ROWS_PER_TASK,
    repartition_if_needed,
    tasks_for_files,
)

BAR_KEY = ["ticker", "trade_date"]
VENDOR_SERIES = ("hfq", "qfq")
SERIES = ("raw", *VENDOR_SERIES)

# Window spec that orders each bar's deliveries from newest to oldest.
LATEST_FIRST = "PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, bar_id DESC"

# Skew threshold: only tickers with more deliveries than this in one load are pre-deduplicated
# by ticker and date, which spreads their rows across the cluster.
BUSY_DELIVERIES = 10_000


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        named_exprs(**{name: finite(quoted(name)) for name in double_cols})
    )


def current_bars(deliveries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest delivery of each bar, dropping rows with a null trade date.

    ``tasks`` defaults to an estimate from the input files. With more than one task, rows are
    repartitioned by ticker before sorting, so no task sorts its entire scan and a downstream
    adjustment needs no further shuffle. Only hot tickers are deduplicated before repartitioning.
    """
    tasks = tasks_for_files(deliveries) if tasks is None else tasks
    if tasks <= 1:
        return latest_deliveries(deliveries)
    hot_tickers = F.broadcast(_find_hot_tickers(deliveries, tasks))
    hot_deduped = latest_deliveries(deliveries.join(hot_tickers, "ticker", "left_semi"))
    combined = deliveries.join(hot_tickers, "ticker", "left_anti").union(hot_deduped)
    return latest_deliveries(
        repartition_if_needed(
            combined.select(*map(quoted, deliveries.columns)), tasks, "ticker"
        )
    )


def _find_hot_tickers(deliveries: DataFrame, tasks: int) -> DataFrame:
    """Return tickers whose row count exceeds both the skew threshold and a quarter of a task.

    Decades of daily bars add up to many rows, but fit in one task and have no duplicates to drop.
    Pre-deduplicating them would sort the whole table with a task count that does not scale with
    its size.
    """
    rows_per_task = f"least(count(*) / {tasks}, {ROWS_PER_TASK})"
    threshold = deliveries.selectExpr(
        f"greatest({rows_per_task} / 4, {BUSY_DELIVERIES})"
    ).scalar()
    return (
        deliveries.groupBy("ticker")
        .count()
        .filter(F.col("count") > threshold)
        .select("ticker")
    )


@reserve_columns("recency")
def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate like ``current_bars``, for small, pre-partitioned or mostly superseded input.

    Spark also applies the rank limit before the shuffle, so each task emits one row per bar
    however often that bar was polled or replayed. Unused columns are still pruned at the scan.
    """
    return nullify_non_finite(
        deliveries.filter("trade_date IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({LATEST_FIRST}) AS recency")
        .filter("recency = 1")
    )


def stack_series(raw: DataFrame, hfq: DataFrame, qfq: DataFrame) -> DataFrame:
    """Union the three price series, adding a ``series`` column to identify each row's source."""
    tagged_dfs = [
        prefix_conflicting_columns(df, "series").selectExpr(
            f"'{series}' AS series", "*"
        )
        for series, df in zip(SERIES, (raw, hfq, qfq), strict=True)
    ]
    return union_frames(*tagged_dfs)


def trading_days(deliveries: DataFrame) -> DataFrame:
    """Return each ticker's distinct trading dates, regardless of the close price."""
    return deliveries.filter("trade_date IS NOT NULL").select(*BAR_KEY).distinct()


def trading_bounds(bars: DataFrame) -> DataFrame:
    """Return each ticker's first and last trading date."""
    return (
        bars.filter("trade_date IS NOT NULL")
        .groupBy("ticker")
        .agg(*exprs("min(trade_date) AS first_date", "max(trade_date) AS last_date"))
    )


def prior_close(window: str) -> str:
    """Build the SQL for ``prior_close``, the unadjusted close of the ticker's previous bar."""
    return f"lag(close_price) OVER ({window}) AS prior_close"


def with_prior_close(bars: DataFrame) -> DataFrame:
    """Add each bar's ``prior_close``."""
    return bars.selectExpr("*", prior_close(BY_DATE))


def market_days(bars: DataFrame) -> DataFrame:
    """Assign a sequential ``day_no`` to each date on which any ticker traded.

    There is one row per date, about 250 a year regardless of data volume, so the result is
    numbered in a single partition and marked for broadcast.
    """
    days = bars.filter("trade_date IS NOT NULL").select("trade_date").distinct()
    return F.broadcast(
        days.selectExpr("*", "row_number() OVER (ORDER BY trade_date) AS day_no")
    )


def series_coverage(raw: DataFrame, hfq: DataFrame, qfq: DataFrame) -> DataFrame:
    """Count each ticker's dates in the three series and the coverage gaps between them."""
    return (
        stack_series(raw, hfq, qfq)
        .filter("trade_date IS NOT NULL")
        .groupBy(*BAR_KEY)
        .agg(
            *exprs(
                *(f"bool_or(series = '{series}') AS in_{series}" for series in SERIES)
            )
        )
        .groupBy("ticker")
        .agg(
            *exprs(
                "min(trade_date) FILTER (WHERE in_raw) AS first_date",
                "max(trade_date) FILTER (WHERE in_raw) AS last_date",
                *(f"count_if(in_{series}) AS n_{series}" for series in SERIES),
                "count_if(in_raw AND NOT in_hfq) AS n_without_hfq",
                "count_if(in_raw AND NOT in_qfq) AS n_without_qfq",
                "count_if(NOT in_raw) AS n_vendor_only",
            )
        )
        .selectExpr("*", "least(n_raw, n_hfq, n_qfq) > 0 AS auditable")
    )
