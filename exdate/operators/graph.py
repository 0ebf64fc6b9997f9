"""Connected components by the large-star and small-star steps of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.operators.skew import join_aggregates
from exdate.session import checkpoint


def find_component_roots(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``low`` and ``high``, with ``low < high``. The number of iterations
    is logarithmic in the path length, and the number of edges never grows. ``materialize``
    persists the edges between iterations.
    """
    edges = edges.select("low", "high")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_aggregates(edges, min_neighbours, ["low"], "left").selectExpr(
        "nvl(lowest, low) AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        join_aggregates(edges, _min_neighbours(edges), ["high"])
        .selectExpr("lowest AS low", "if(low = lowest, high, low) AS high")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        edges.selectExpr("stack(2, low, false, high, true) AS (node, hangs)")
        .groupBy("node")
        .agg(*exprs("bool_or(hangs) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
