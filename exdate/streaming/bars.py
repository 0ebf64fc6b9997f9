"""Batch handlers for streams of bar deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.dates import time_slot
from exdate.functions.expressions import exprs
from exdate.functions.numbers import finite
from exdate.jobs.adjust import compute_delivery_changes
from exdate.jobs.recent import read_with_lookback
from exdate.operators.adjust import adjust_requested
from exdate.operators.alignment import align_days, latest_by_day
from exdate.operators.audit import detected_events, flag_divergences, mark_recorded
from exdate.operators.bars import BAR_KEY, SERIES, trading_bounds
from exdate.operators.columns import restore_prefixed_columns
from exdate.operators.sizing import repartition_if_needed, tasks_for_rows
from exdate.session import checkpoint
from exdate.sources.store import StoredTable
from exdate.streaming.runner import (
    BatchHandler,
    run_stream,
    watch_files,
    with_all_columns,
)


def make_adjustment_handler(adjusted: StoredTable, actions: DataFrame) -> BatchHandler:
    """Create a handler that upserts adjusted bars from raw deliveries.

    A late-arriving bar restates subsequent bars. Each bar retains the extra columns of its latest
    delivery, which may differ between batches.
    """
    adjusted = adjusted.by_quarter("trade_date")

    def handle_batch(deliveries: DataFrame, tag: str) -> None:
        if adjusted.exists():
            changes = restore_prefixed_columns(
                compute_delivery_changes(adjusted, deliveries, actions), "was"
            )
        else:
            changes = adjust_requested(deliveries, actions, None)
        adjusted.upsert(changes, BAR_KEY, tag)

    return handle_batch


def run_adjustment_stream(
    adjusted: StoredTable,
    landing_dir: str,
    actions: DataFrame,
    interval: str | None = None,
    batch_files: int = 1000,
) -> DataFrame:
    """Stream landed Parquet files through ``make_adjustment_handler`` and return the table.

    Schema drift (added, dropped or retyped columns) is handled without a restart.
    """
    files = watch_files(adjusted.spark, landing_dir, batch_files)
    handler = with_all_columns("daily_bars", make_adjustment_handler(adjusted, actions))
    run_stream(files, handler, f"{adjusted.path}/progress", interval)
    return adjusted.read()


def make_alert_handler(
    alerts: StoredTable, closes: StoredTable, actions: DataFrame
) -> BatchHandler:
    """Create a handler that upserts and deletes alerts for actions implied by ``series_deliveries``.

    ``closes`` accumulates the received prices, so one series can lag the others indefinitely. A
    batch only affects a ticker's alerts from its earliest date onward, so the lookback stops at the
    last prior day with all three closes.
    """
    closes = closes.by_quarter("trade_date")
    has_all_closes = " AND ".join(
        f"{series}.close_price IS NOT NULL" for series in SERIES
    )

    def filter_complete_days(rows: DataFrame) -> DataFrame:
        return latest_by_day(rows).filter(has_all_closes)

    def handle_batch(deliveries: DataFrame, tag: str) -> None:
        bounds = checkpoint(
            trading_bounds(closes.append(latest_by_day(deliveries), tag))
        )

        def filter_affected(rows: DataFrame) -> DataFrame:
            affected = rows.join(bounds, "ticker").filter("trade_date >= first_date")
            return affected.select(*rows.columns)

        recent_closes = read_with_lookback(
            closes.read_dates, bounds, filter_complete_days
        )
        # Each batch was deduplicated to one row per ticker and day, which removes ticker skew.
        daily_closes = latest_by_day(
            repartition_if_needed(
                recent_closes, tasks_for_rows(recent_closes.count()), "ticker"
            )
        )
        events = mark_recorded(
            detected_events(flag_divergences(align_days(daily_closes))), actions
        )
        active_alerts = events.select(
            *BAR_KEY, "raw_ret", "hfq_ret", "qfq_ret", "recorded"
        )
        alerts.exchange(filter_affected, filter_affected(active_alerts), BAR_KEY, tag)

    return handle_batch


def make_hourly_stats_handler(
    hourly_stats: StoredTable, delivery_log: StoredTable
) -> BatchHandler:
    """Create a handler that counts raw deliveries per load hour, deduplicated by ``bar_id``.

    A replay keeps its original load time, so recomputing the batch's hours from ``delivery_log``
    deduplicates it no matter how late it arrives. The scan is pruned to the range of those hours.
    """

    def handle_batch(deliveries: DataFrame, tag: str) -> None:
        new_deliveries = delivery_log.append(
            deliveries.selectExpr(
                f"{time_slot('loaded_at', 60)} AS hour_start",
                "bar_id",
                "ticker",
                "datediff(CAST(loaded_at AS DATE), trade_date) AS delay_days",
                f"{finite('close_price')} IS NULL AS no_close",
            ),
            tag,
        )
        min_hour, max_hour = new_deliveries.selectExpr(
            "min(hour_start)", "max(hour_start)"
        ).first()
        hour_filter = f"hour_start BETWEEN TIMESTAMP_NTZ'{min_hour}' AND TIMESTAMP_NTZ'{max_hour}'"
        candidates = (
            delivery_log.read().filter(hour_filter) if min_hour else new_deliveries
        )
        # Safe to broadcast: at most 8,784 rows per year of loads, regardless of data volume.
        hours = F.broadcast(new_deliveries.select("hour_start").distinct())
        hourly_stats.upsert(
            _compute_hourly_stats(candidates.join(hours, "hour_start")),
            ["hour_start"],
            tag,
        )

    return handle_batch


def _compute_hourly_stats(deliveries: DataFrame) -> DataFrame:
    """Aggregate by ticker first, so deduplication and the distinct ticker count share a shuffle."""
    return (
        repartition_if_needed(
            deliveries, tasks_for_rows(deliveries.count()), "hour_start", "ticker"
        )
        .distinct()
        .groupBy("hour_start", "ticker")
        .agg(
            *exprs(
                "count(*) AS n_deliveries",
                "count_if(delay_days > 0) AS n_late",
                "count_if(delay_days IS NULL) AS n_undated",
                "count_if(no_close) AS n_no_close",
                "max(delay_days) AS max_delay_days",
            )
        )
        .groupBy("hour_start")
        .agg(
            *exprs(
                "sum(n_deliveries) AS n_deliveries",
                "count(ticker) AS n_tickers",
                *(
                    f"sum({name}) AS {name}"
                    for name in ("n_late", "n_undated", "n_no_close")
                ),
                "max(max_delay_days) AS max_delay_days",
            )
        )
    )
