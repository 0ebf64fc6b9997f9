"""Cross-sectional analytics on adjusted returns: indices, rankings, beta and event studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.functions.numbers import EPSILON, double
from exdate.functions.windows import BY_ORDINAL
from exdate.operators.adjust import adjust_prices, usable_bars
from exdate.operators.sizing import repartition_if_needed, tasks_for_rows
from exdate.operators.skew import split_groups
from exdate.session import checkpoint

INDEX_BASE = 1000

# For partition sizing, a list member counts as one year of bars; a list's members share aggregates.
_ROWS_PER_MEMBER = 250


def _index_level(growth_col: str, order_col: str, *partition_cols: str) -> Column:
    return INDEX_BASE * F.product(growth_col).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )


def market_index(adjusted: DataFrame) -> DataFrame:
    """Compute the daily equal-weight index and market breadth.

    The cumulative product runs in a single partition, but over only one row per date.
    """
    return (
        usable_bars(adjusted)
        .groupBy("trade_date")
        .agg(
            *exprs(
                "count(*) AS n_tickers",
                f"count_if(adj_factor > {double(1 + EPSILON)}) AS n_up",
                f"count_if(adj_factor < {double(1 - EPSILON)}) AS n_down",
                "avg(adj_factor) AS mean_factor",
            )
        )
        .withColumn("index_level", _index_level("mean_factor", "trade_date"))
    )


def list_indices(
    adjusted: DataFrame, lists: DataFrame, lists_per_task: int = 2000
) -> DataFrame:
    """Compute a monthly equal-weight index for each list.

    A ticker's bars are replicated once per ``lists_per_task`` lists it belongs to, which spreads
    the join fan-out across tasks. Bars are shuffled as one row per month and aggregated only after
    repartitioning by list and month, so each task holds aggregation state for only a few lists.
    """
    members = lists.select("list_id", "ticker").distinct()
    tasks = tasks_for_rows(members.count() * _ROWS_PER_MEMBER)
    members = split_groups(members, ["ticker"], "list_id", lists_per_task)
    member_bars = (
        usable_bars(adjusted)
        .groupBy("ticker", *exprs("trunc(trade_date, 'MONTH') AS month_start"))
        .agg(
            *exprs(
                "collect_list(struct(tinyint(day(trade_date)) AS day, adj_factor)) AS bars"
            )
        )
        .selectExpr(
            "ticker", "month_start", "bars.day AS days", "bars.adj_factor AS factors"
        )
        .join(members.select("ticker", "part").distinct(), "ticker")
        .join(members, ["ticker", "part"])
    )
    return (
        repartition_if_needed(member_bars, tasks, "list_id", "month_start")
        .selectExpr(
            "list_id", "month_start", "factors", "posexplode(days) AS (place, day)"
        )
        .groupBy("list_id", "month_start", "day")
        .agg(
            *exprs(
                "avg(factors[place]) AS day_factor", "count_if(place = 0) AS n_joining"
            )
        )
        .groupBy("list_id", "month_start")
        .agg(
            *exprs("count(*) AS n_days", "sum(n_joining) AS n_members"),
            F.product("day_factor").alias("month_growth"),
        )
        .withColumn(
            "index_level", _index_level("month_growth", "month_start", "list_id")
        )
    )


def top_movers(adjusted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task takes a local top N before the shuffle."""
    rank_window = "PARTITION BY trade_date, side ORDER BY abs(true_pct) DESC, ticker"
    return (
        adjusted.filter(f"abs(true_pct) > {double(EPSILON)}")
        .selectExpr("*", "if(true_pct > 0, 'gainer', 'loser') AS side")
        .selectExpr(
            "trade_date",
            "side",
            f"row_number() OVER ({rank_window}) AS place",
            "ticker",
            "true_pct",
            "n_actions > 0 AS has_action",
        )
        .filter(f"place <= {top_n}")
    )


def market_beta(adjusted: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each ticker's daily adjusted return on the mean market return."""
    daily_returns = checkpoint(
        usable_bars(adjusted).selectExpr("ticker", "trade_date", "adj_factor - 1 y")
    )
    # Safe to broadcast: one row per date, regardless of the number of tickers.
    market_returns = F.broadcast(
        daily_returns.groupBy("trade_date").agg(*exprs("avg(y) AS x"))
    )
    slope = "if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)"
    pearson = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return (
        daily_returns.join(market_returns, "trade_date")
        .groupBy("ticker")
        .agg(
            *exprs(
                "count(*) AS n_days",
                f"{slope} AS beta",
                f"avg(y) - {slope} * avg(x) AS alpha",
                f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation",
            )
        )
        .filter(f"n_days >= {min_days}")
    )


def event_study(bars: DataFrame, actions: DataFrame, max_offset: int = 10) -> DataFrame:
    """Compute mean excess returns over the market within ``max_offset`` bars of each action bar.

    Each bar is aggregated once per nearby event, and once with a null event for the market mean.
    One pass therefore yields both, and later steps process only a few dozen rows per date.
    """
    event_kind = "if(shares_per_10 > 0, 'shares', 'cash')"
    event = f"if(n_actions > 0, struct(ordinal, {event_kind} AS kind), NULL)"
    event_window = (
        f"{BY_ORDINAL} ROWS BETWEEN {max_offset} PRECEDING AND {max_offset} FOLLOWING"
    )
    adjusted = adjust_prices(bars, actions, {"shares_per_10": F.max})
    market_return = "max(if(event_kind IS NULL, total / n_obs, NULL)) OVER (PARTITION BY trade_date)"
    cumulative_excess = (
        "sum(mean_excess) OVER (PARTITION BY event_kind ORDER BY bar_offset)"
    )
    return (
        usable_bars(
            adjusted.selectExpr(
                "*", f"collect_list({event}) OVER ({event_window}) AS events"
            )
        )
        .selectExpr("*", "explode(array_append(events, NULL)) AS event")
        .groupBy(
            "trade_date",
            *exprs(
                "event.kind AS event_kind", "int(ordinal - event.ordinal) AS bar_offset"
            ),
        )
        .agg(*exprs("count(*) AS n_obs", "sum(adj_factor - 1) AS total"))
        .selectExpr("*", f"total - n_obs * {market_return} AS excess")
        .filter("event_kind IS NOT NULL")
        .groupBy("event_kind", "bar_offset")
        .agg(*exprs("sum(n_obs) AS n_obs", "sum(excess) / sum(n_obs) AS mean_excess"))
        .selectExpr("*", f"{cumulative_excess} AS cum_excess")
    )
