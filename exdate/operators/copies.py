"""Detect price series that are duplicated across tickers.

Two tickers are linked when enough of their bars match on date, close and volume. The result is
exact, but avoids generating all pairs of the many tickers that may share a bar:

* Bars unique to one ticker are dropped first, which removes nearly all rows.
* Tickers with identical shared bars form one ``family``, so exact duplicates collapse to one row.
* Only *rare* bars, those shared by few tickers, generate candidate pairs.
* Families connected by *frequent* bars (``popular``) form a candidate group (``crowd``), whose
  links are aggregated by the ``crowds`` module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.operators.crowds import compare_within_groups, label_candidate_groups
from exdate.operators.graph import find_component_roots
from exdate.operators.skew import join_aggregates
from exdate.session import checkpoint

_FINGERPRINT = ["trade_date", "close_price", "volume_lots"]


def copied_series_groups(
    bars: DataFrame, min_days: int = 10, rare: int = 16, tile_size: int = 500
) -> DataFrame:
    """Return one row per linked ticker, labelled with its connected component.

    A bar is rare if at most ``rare`` tickers share it. ``rare`` and ``tile_size`` only affect
    how the work is distributed, not the result.
    """
    members = checkpoint(_shared_bars(bars, min_days))
    families = checkpoint(
        members.groupBy("family")
        .agg(
            *exprs(
                "min(ticker) AS head",
                "count(*) AS n_members",
                "first(shared) AS shared",
            )
        )
        .selectExpr(
            "*", f"filter(shared, bar -> bar.n_holders > {rare}).holders AS popular"
        )
    )
    links = checkpoint(_find_family_links(families, min_days, rare, tile_size))
    edges = links.selectExpr("head", "explode(neighbours) AS other").selectExpr(
        "least(head, other) AS low", "greatest(head, other) AS high"
    )
    linked_families = (
        families.join(_partner_totals(links), "head", "left")
        .join(
            find_component_roots(edges).withColumnRenamed("node", "head"),
            "head",
            "left",
        )
        .selectExpr(
            "family",
            "n_members",
            "coalesce(root, head) AS group_ticker",
            "n_members - 1 + coalesce(n_partners, 0) AS n_links",
            "if(n_members > 1, size(shared), n_days) AS n_shared_days",
        )
        .filter("n_links > 0")
    )
    sizes = linked_families.groupBy("group_ticker").agg(
        *exprs("sum(n_members) AS group_size")
    )
    return members.join(
        join_aggregates(linked_families, sizes, ["group_ticker"]), "family"
    ).select("ticker", "group_ticker", "group_size", "n_links", "n_shared_days")


def _shared_bars(bars: DataFrame, min_days: int) -> DataFrame:
    """Collect the bars each ticker shares with other tickers, least frequent first.

    The array size is bounded by the number of trading days. ``holders`` is a hash of the set of
    tickers sharing a bar, so a duplicated segment is searched once rather than once per day.
    A hash collision only adds a candidate.
    """
    traded = bars.filter("close_price > 0 AND volume_lots > 0").select(
        "ticker", *_FINGERPRINT
    )
    duplicates = (
        traded.groupBy(*_FINGERPRINT)
        .agg(*exprs("count(*) AS n_holders", "bit_xor(xxhash64(ticker)) AS holders"))
        .filter("n_holders > 1")
    )
    bar_struct = f"struct(n_holders, holders, {', '.join(_FINGERPRINT)})"
    return (
        join_aggregates(traded, duplicates, _FINGERPRINT)
        .groupBy("ticker")
        .agg(*exprs(f"sort_array(collect_list({bar_struct})) AS shared"))
        .filter(f"size(shared) >= {min_days}")
        .selectExpr("*", "sha2(string(shared), 256) AS family")
    )


def _find_family_links(
    families: DataFrame, min_days: int, rare: int, tile_size: int
) -> DataFrame:
    """Return partial link aggregates, keyed by each family's representative ticker (``head``).

    Each row holds a count of linked tickers (``n_others``) and the matching ``days``. Each link
    is counted once across a family's rows. ``neighbours`` lists enough representatives to build
    the connected components.
    """
    pairs = _find_candidate_pairs(families, min_days, rare)
    groups = label_candidate_groups(families, min_days)
    if groups is None:
        return _verify_pairs(pairs, families, min_days)
    for side in ("low", "high"):
        pairs = pairs.join(groups.toDF(side, f"{side}_crowd"), side, "left")
    remaining_pairs = pairs.filter("(low_crowd = high_crowd) IS NOT TRUE")
    intra_group_links = compare_within_groups(
        families.join(groups, "head"), min_days, tile_size
    )
    return _verify_pairs(remaining_pairs, families, min_days).unionByName(
        intra_group_links
    )


def _find_candidate_pairs(families: DataFrame, min_days: int, rare: int) -> DataFrame:
    """Return pairs that share rare bars and could reach ``min_days`` if frequent bars match too."""
    segments = (
        families.selectExpr("head", "size(popular) AS n_popular", "inline(shared)")
        .filter(f"n_holders <= {rare}")
        .groupBy("holders", "head", "n_popular")
        .agg(*exprs("count(*) AS n_days"))
    )
    upper_bound = (
        "sum(least(a.n_days, b.n_days)) + min(least(a.n_popular, b.n_popular))"
    )
    return (
        segments.alias("a")
        .join(segments.alias("b"), "holders")
        .filter("a.head < b.head")
        .groupBy(*exprs("a.head AS low", "b.head AS high"))
        .agg(*exprs(f"{upper_bound} AS at_most"))
        .filter(f"at_most >= {min_days}")
    )


def _verify_pairs(pairs: DataFrame, families: DataFrame, min_days: int) -> DataFrame:
    """Keep candidate pairs that match on at least ``min_days`` days, with one row per direction."""
    bars_by_date = "map_from_arrays(shared.trade_date, shared)"
    for side in ("low", "high"):
        cols = (
            f"head AS {side}",
            f"n_members AS {side}_members",
            f"{bars_by_date} AS {side}_bars",
        )
        pairs = pairs.join(families.selectExpr(*cols), side)
    matches = "map_zip_with(low_bars, high_bars, (day, one, other) -> one = other)"
    directed_links = (
        "stack(2, low, high_members, array(high), high, low_members, array(low))"
    )
    return (
        pairs.selectExpr(
            "*", f"map_keys(map_filter({matches}, (day, same) -> same)) AS days"
        )
        .filter(f"size(days) >= {min_days}")
        .selectExpr(f"{directed_links} AS (head, n_others, neighbours)", "days")
    )


def _partner_totals(links: DataFrame) -> DataFrame:
    """Count each family's linked tickers in other families and the distinct matching days."""
    return (
        links.selectExpr("head", "n_others", "posexplode(days) AS (place, day)")
        .groupBy("head")
        .agg(
            *exprs(
                "sum(n_others) FILTER (WHERE place = 0) AS n_partners",
                "bigint(size(collect_set(day))) AS n_days",
            )
        )
    )
