"""Topic clustering of an unlabelled corpus using spherical k-means on hashed terms in Spark SQL.

Each term counts once per document, so licence boilerplate or a secret weighs no more than a few
other words. Vectors are mean-centred per language, or the clusters would just be the languages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.llm.frames import adaptive_join, compacted, unpack_row
from exdate.llm.sql_text import nested_literal, let, string_literal, uniform

DIMENSIONS = 64

# Shorter words are mostly stop words, so they all map to a single term.
_MIN_TERM_LENGTH = 4
_KMEANS_ITERATIONS = 6
# Components are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 24


def split_words_expr(text: str) -> str:
    """Build an expression that splits text on whitespace. Null yields an empty array."""
    return f"array_remove(split(nvl({text}, ''), {string_literal(r'\s')}), '')"


def term_profile_expr(words: str) -> str:
    """Build an expression that feature-hashes the distinct ``words`` to ``DIMENSIONS`` buckets."""
    term_hash = f"if(octet_length(_word) < {_MIN_TERM_LENGTH}, 0, hash(_word))"
    shift = 32 - int(math.log2(DIMENSIONS))
    # Add each bucket's lower bound as a sentinel so every bucket appears in the sorted hashes.
    lower_bounds = nested_literal(
        list(range(-(2**31), 2**31, 1 << shift)), "ARRAY<INT>"
    )
    hashes = f"sort_array(array_union(transform({words}, _word -> {term_hash}), {lower_bounds}))"
    sentinel_indices = (
        f"transform({hashes}, (_h, _i) -> if(_h & {(1 << shift) - 1} = 0, _i, -1))"
    )

    def centred_counts_expr(indices: str) -> str:
        return let(
            f"array_append(array_remove({indices}, -1), size({indices}))",
            lambda offsets: (
                f"transform(slice({offsets}, 2, {DIMENSIONS}), "
                f"(_end, _d) -> _end - {offsets}[_d] - size({indices}) / {DIMENSIONS})"
            ),
        )

    return _normalize_expr(let(sentinel_indices, centred_counts_expr))


def learn_topics(
    profiles_df: DataFrame, group_col: str = "lang", n_topics: int = 8
) -> DataFrame:
    """Cluster rows by ``profile`` and add a ``topic`` ID in ``[0, n_topics)``.

    ``profiles_df`` is scanned several times, so it should be materialized without the text column.
    Initialization and every iteration use all rows, and all sums are exact, so the result does not
    depend on partitioning. Rows with the same profile and ``group_col`` value get the same topic,
    with null treated as its own group. Ties resolve to the lowest topic ID. An existing ``topic``
    column is overwritten.
    """
    keyed_df = profiles_df.selectExpr(
        "struct(*) AS row", "profile", f"xxhash64({group_col}) AS kin"
    )
    centred_expr = _normalize_expr(
        f"zip_with(profile, mean, (_x, _y) -> ({_to_fixed_point('_x')} - _y) / {_FIXED_POINT_SCALE})"
    )
    points_df = compacted(
        adaptive_join(keyed_df, _mean_profiles(keyed_df), "kin", "profile")
        .selectExpr("row", f"{centred_expr} AS point", f"{uniform('profile')} AS draw")
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            "xxhash64(point) AS digest",
            f"{_l2_norm_expr('point')} > 0.5 AS has_direction",
        )
    )
    n_partitions = max(points_df.rdd.getNumPartitions(), 1)
    return unpack_row(
        _assign_topics(
            points_df, _fit_centroids(points_df, n_topics, n_partitions), n_partitions
        ),
        topic="topic",
    )


def _fit_centroids(
    points_df: DataFrame, n_topics: int, n_partitions: int
) -> list[list[float]]:
    """Fit the centroids, repartitioning by ``id`` once to avoid reshuffling in each iteration."""
    partitioned_df = (
        points_df.drop("row")
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
        .persist()
    )
    try:
        centroids = _init_centroids(
            partitioned_df.filter("has_direction"), n_topics, n_partitions
        )
        for _ in range(_KMEANS_ITERATIONS):
            totals_df = _sum_vectors(
                _assign_topics(partitioned_df, centroids, n_partitions),
                "topic",
                "point",
            )
            for topic, pos, total, _ in totals_df.coalesce(1).collect():
                centroids[topic][pos] = total
            centroids = [_normalize_vector(centroid) for centroid in centroids]
        return centroids
    finally:
        partitioned_df.unpersist()


def _to_fixed_point(component: str) -> str:
    return f"bigint({component} * {_FIXED_POINT_SCALE}D)"


def _sum_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the fixed-point ``total`` and row ``count`` for each key and vector ``pos``."""
    return (
        df.selectExpr(key, f"posexplode({vector})")
        .groupBy(key, "pos")
        .agg(*exprs(f"sum({_to_fixed_point('col')}) AS total", "count(*) AS count"))
    )


def _mean_profiles(keyed_df: DataFrame) -> DataFrame:
    """Return the ``mean`` profile for each group key (``kin``), in fixed-point units."""
    mean_expr = (
        "sort_array(collect_list(struct(pos, total / count AS mean))).mean AS mean"
    )
    return compacted(
        _sum_vectors(keyed_df, "kin", "profile").groupBy("kin").agg(*exprs(mean_expr))
    )


def _l2_norm_expr(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 1E-12D, (_sum, _x) -> _sum + _x * _x))"


def _normalize_expr(vector: str) -> str:
    """Build an expression that L2-normalizes a vector. An effectively zero vector stays so."""

    def divide_by_norm(values: str) -> str:
        return let(
            _l2_norm_expr(values),
            lambda norm: f"transform({values}, _x -> float(_x / {norm}))",
        )

    return let(vector, divide_by_norm)


def _normalize_vector(vector: Sequence[float]) -> list[float]:
    norm = math.hypot(*vector) or 1
    return [round(value / norm, 6) for value in vector]


def _compared(
    points_df: DataFrame, centroids: list[list[float]], n_partitions: int
) -> DataFrame:
    """Add ``cosines``, each point's fixed-point cosine similarity to every centroid.

    Dot products are summed over exploded rows. Inlining the terms would make every iteration plan
    and compile thousands of new expressions, costing hundreds of megabytes. Products are aliased
    before aggregation, or the plan would repeat the centroid literal at every reference to its sum.
    """
    weights = (
        nested_literal([int(x * _FIXED_POINT_SCALE) for x in centroid], "ARRAY<BIGINT>")
        for centroid in centroids
    )
    products = (
        f"parts * {weight}[pos] AS product{n}" for n, weight in enumerate(weights)
    )
    sums = ", ".join(f"sum(product{n})" for n in range(len(centroids)))
    cosines_df = (
        points_df.selectExpr("id", "posexplode(point)")
        .selectExpr("*", f"{_to_fixed_point('col')} AS parts")
        .selectExpr("id", *products)
        .groupBy("id")
        .agg(*exprs(f"array({sums}) AS cosines"))
    )
    return points_df.join(cosines_df.hint("merge"), "id").coalesce(n_partitions)


def _assign_topics(
    points_df: DataFrame, centroids: list[list[float]], n_partitions: int
) -> DataFrame:
    """Add ``topic``, the index of each point's nearest centroid."""
    topic_expr = "int(array_position(cosines, array_max(cosines))) - 1 AS topic"
    return _compared(points_df, centroids, n_partitions).selectExpr("*", topic_expr)


def _init_centroids(
    points_df: DataFrame, n_topics: int, n_partitions: int
) -> list[list[float]]:
    """Choose initial centroids by farthest-first traversal, starting at the lowest ``draw``."""
    seeds = [
        row.point
        for row in points_df.select("draw", "point").orderBy("draw", "point").take(1)
    ]
    while 0 < len(seeds) < n_topics:
        scored_df = _compared(points_df, seeds, n_partitions)
        farthest = scored_df.orderBy(
            *exprs("array_max(cosines)", "draw", "digest")
        ).first()
        if farthest.point in seeds:
            break
        seeds.append(farthest.point)
    return seeds or [[0.0] * DIMENSIONS]
