"""Order-sensitive operations on corporate action histories of any length.

Actions do not commute, and a closed form for several of them rounds and overflows differently, so
they are always applied sequentially in ``seq`` order. Sorting, numbering and joining operate on
blocks of consecutive ``seq`` values, which spreads a skewed ticker's history across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from exdate.functions.expressions import exprs, named_exprs
from exdate.functions.prices import amount_or_zero
from exdate.functions.windows import PRECEDING_FRAME

AMOUNTS = ("cash_per_10", "shares_per_10")
ACTION = "struct(seq, cash_per_10, shares_per_10)"

BLOCK_SIZE = 4096
BLOCK = f"seq div {BLOCK_SIZE}"

# Columns to aggregate alongside the ordered actions, each mapped to an associative function.
Totals = Mapping[str, Callable[[str], Column]]


def default_amounts(actions: DataFrame) -> DataFrame:
    """Replace null or non-finite amounts with 0."""
    return actions.withColumns(
        named_exprs(**{name: amount_or_zero(name) for name in AMOUNTS})
    )


def clamp_negative_amounts(actions: DataFrame) -> DataFrame:
    """Replace null, non-finite or negative amounts with 0; an action never charges the holder."""
    return actions.withColumns(
        named_exprs(
            **{name: f"greatest({amount_or_zero(name)}, 0D)" for name in AMOUNTS}
        )
    )


def collect_ordered_actions(
    actions: DataFrame,
    keys: Sequence[str],
    totals: Totals | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's ``actions`` into an array ordered by ``first_by`` and then ``seq``.

    Blocks are sorted in parallel, so the group's final task only concatenates them in order.
    """
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in (totals or {}).items()]
    sort_keys = ", ".join([*first_by, "block"])
    merged_blocks = (
        f"flatten(sort_array(collect_list(struct({sort_keys}, actions))).actions)"
    )
    return (
        actions.groupBy(*keys, *first_by, *exprs(f"{BLOCK} AS block"))
        .agg(*exprs(f"sort_array(collect_list({ACTION})) AS actions"), *aggregates)
        .groupBy(*keys)
        .agg(*exprs(f"{merged_blocks} AS actions"), *aggregates)
    )


def number_rows(actions: DataFrame) -> DataFrame:
    """Add ``row_label``, a contiguous zero-based row number per ticker in ``seq`` order."""
    with_blocks = actions.selectExpr("*", f"{BLOCK} AS block")
    preceding_count = (
        f"sum(count) OVER (PARTITION BY ticker ORDER BY block {PRECEDING_FRAME})"
    )
    offsets = (
        with_blocks.groupBy("ticker", "block")
        .count()
        .selectExpr("ticker", "block", f"coalesce({preceding_count}, 0) AS rows_before")
    )
    block_row_number = "row_number() OVER (PARTITION BY ticker, block ORDER BY seq)"
    return (
        with_blocks.join(offsets, ["ticker", "block"])
        .selectExpr("*", f"rows_before + {block_row_number} - 1 AS row_label")
        .drop("block", "rows_before")
    )


def ex_dates_by_ticker(actions: DataFrame) -> DataFrame:
    """Collect each ticker's distinct ``ex_dates``; the array is bounded by the calendar length."""
    return actions.groupBy("ticker").agg(*exprs("collect_set(ex_date) AS ex_dates"))
