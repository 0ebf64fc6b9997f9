"""Derive each bar's current version and version history from its deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.dates import time_slot
from exdate.functions.expressions import exprs, quoted
from exdate.functions.windows import CUMULATIVE_FRAME, UNBOUNDED_FRAME
from exdate.operators.bars import BAR_KEY, nullify_non_finite
from exdate.operators.columns import align_schemas, prefix_conflicting_columns
from exdate.operators.sizing import repartition_if_needed, tasks_for_rows
from exdate.session import checkpoint

SERIES_KEY = ["series", *BAR_KEY]
# The cardinality of these key columns is bounded by the calendar, regardless of ticker count.
SERIES_DAY_KEY = ["series", "trade_date"]


def bar_updates(deliveries: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the new or changed bars to upsert into ``stored`` from multi-series ``deliveries``.

    Each row also tracks ``first_loaded_at``. The merge takes only a maximum and a minimum, so it is
    idempotent and independent of batch order. Stored bars are shuffled only for the series and
    trade dates present in the batch.
    """
    deliveries = prefix_conflicting_columns(deliveries, "first_loaded_at")
    if stored is not None:
        stored, deliveries = align_schemas(stored, deliveries)
        deliveries = deliveries.drop("first_loaded_at")
    order_cols = ["loaded_at", "bar_id"]
    value_cols = [
        quoted(name)
        for name in deliveries.columns
        if name not in SERIES_KEY + order_cols
    ]
    bar_struct = f"struct({', '.join(order_cols + value_cols)})"
    incoming = nullify_non_finite(deliveries.filter("trade_date IS NOT NULL"))
    candidates = incoming.selectExpr(*SERIES_KEY, f"{bar_struct} AS bar")
    agg_exprs = [
        "max_by(bar, struct(bar.loaded_at, bar.bar_id)) FILTER (WHERE bar IS NOT NULL) AS bar",
        "min(bar.loaded_at) AS first_loaded_at",
    ]
    if stored is not None:
        batch_days = F.broadcast(
            checkpoint(
                incoming.select(*SERIES_DAY_KEY).distinct().toDF(*SERIES_DAY_KEY)
            )
        )
        existing = stored.join(batch_days, SERIES_DAY_KEY, "left_semi").selectExpr(
            *SERIES_KEY, f"{bar_struct} AS known", "first_loaded_at AS known_since"
        )
        candidates = candidates.unionByName(existing, allowMissingColumns=True)
        agg_exprs += [
            "any_value(known, true) AS known",
            "min(known_since) AS known_since",
        ]
    # Most bars are delivered once, so map-side aggregation would sort whole files for no benefit.
    grouped = repartition_if_needed(
        candidates, tasks_for_rows(candidates.count()), *BAR_KEY
    ).groupBy(*SERIES_KEY)
    updates = grouped.agg(*exprs(*agg_exprs))
    if stored is not None:
        is_newer = "known IS NULL OR (bar.loaded_at, bar.bar_id) > (known.loaded_at, known.bar_id)"
        updates = (
            updates.filter("bar IS NOT NULL")
            .filter(f"{is_newer} OR first_loaded_at < known_since")
            .selectExpr(
                *SERIES_KEY,
                f"if({is_newer}, bar, known) AS bar",
                "least(first_loaded_at, known_since) AS first_loaded_at",
            )
        )
    return updates.select(*SERIES_KEY, "bar.*", "first_loaded_at")


def close_versions(deliveries: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history, with one row per run of consecutive equal closes.

    Runs are found per minute and then merged, to avoid a full sort of a bar that is polled all day.
    """
    closes = (
        nullify_non_finite(deliveries.filter("trade_date IS NOT NULL"))
        .select(*BAR_KEY, "loaded_at", "bar_id", "close_price")
        .distinct()
    )
    return _find_close_runs_by_minute(closes)


def _find_close_runs(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    load_window = f"PARTITION BY {', '.join(keys)} ORDER BY loaded_at, bar_id"
    return (
        closes.selectExpr(
            "*",
            f"row_number() OVER ({load_window}) AS place",
            f"count(*) OVER ({load_window} {UNBOUNDED_FRAME}) AS n_places",
            f"lag(close_price) OVER ({load_window}) AS superseded",
        )
        .filter("place = 1 OR close_price IS DISTINCT FROM superseded")
        .selectExpr(
            *keys,
            f"bigint(row_number() OVER ({load_window})) AS version_no",
            "close_price",
            f"coalesce(lead(place) OVER ({load_window}), n_places + 1) - place AS n_deliveries",
            "loaded_at AS valid_from",
            f"lead(loaded_at) OVER ({load_window}) AS valid_to",
        )
    )


def _find_close_runs_by_minute(closes: DataFrame) -> DataFrame:
    minute_key = [*BAR_KEY, "minute"]
    runs = _find_close_runs(
        closes.selectExpr("*", f"{time_slot('loaded_at', 1)} AS minute"), minute_key
    )
    minute_window = "PARTITION BY ticker, trade_date ORDER BY minute"
    minute_offsets = (
        runs.groupBy(*minute_key)
        .agg(
            *exprs(
                "count(*) AS n_runs",
                "min(valid_from) AS opens_at",
                "min_by(struct(close_price), version_no) AS opening",
                "max_by(struct(close_price), version_no) AS closing",
            )
        )
        .selectExpr(
            "*",
            f"n_runs - int(opening <=> lag(closing) OVER ({minute_window})) AS n_new",
        )
        .selectExpr(
            *minute_key,
            f"sum(n_new) OVER ({minute_window} {CUMULATIVE_FRAME}) - n_runs AS versions_before",
            f"lead(opens_at) OVER ({minute_window}) AS next_opens_at",
        )
    )
    return (
        runs.join(minute_offsets, minute_key)
        .groupBy(
            *BAR_KEY,
            *exprs("versions_before + version_no AS version_no"),
            "close_price",
        )
        .agg(
            *exprs(
                "sum(n_deliveries) AS n_deliveries",
                "min(valid_from) AS valid_from",
                "max_by(coalesce(valid_to, next_opens_at), minute) AS valid_to",
            )
        )
    )
