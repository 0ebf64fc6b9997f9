"""Helpers for joining, ranking and pairing rows with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, named_exprs
from exdate.session import checkpoint

TILE = ["low_part", "high_part"]


def hash_salt(column: str, n_buckets: int = 1024) -> str:
    """Build a salt expression that spreads a key's rows by hashing another column."""
    return f"pmod(hash({column}), {n_buckets})"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting the join key with ``salt_expr``.

    Lookup rows are replicated only for the salts their key uses, so small keys add no overhead.
    """
    salted = df.selectExpr("*", f"{salt_expr} AS _salt")
    replicated = lookup.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys so that AQE can split skewed partitions.

    Spark splits a skewed join only if both sides come straight from a shuffle. An aggregate is
    already partitioned by its keys and would skip that shuffle, so it is rebalanced first.
    """
    return df.join(aggregates.hint("rebalance"), list(on), how)


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` to a checkpointed DataFrame.

    Range partitions are numbered in parallel, and only their row counts go through a single task.
    Tied rows get consecutive ranks and may span several partitions.
    """
    sort_keys = [*order_by, "_tie"]
    partitioned = checkpoint(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _offset")
    )
    # Safe to broadcast: there is only one offset row per shuffle partition.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.selectExpr(
        "* EXCEPT (_tie, _range, _id, _offset)", "_id + _offset AS rank"
    )


def split_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, bucket_size: int
) -> DataFrame:
    """Hash each group into ``n_parts`` buckets of about ``bucket_size`` rows, indexed by ``part``."""
    large_groups = (
        df.groupBy(*keys)
        .agg(*exprs(f"int(ceil(count(*) / {bucket_size})) AS n_parts"))
        .filter("n_parts > 1")
    )
    return join_aggregates(df, large_groups, keys, "left").withColumns(
        named_exprs(
            n_parts="coalesce(n_parts, 1)",
            part=f"int(pmod(xxhash64({id_col}, 'part'), coalesce(n_parts, 1)))",
        )
    )


def pair_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, bucket_size: int
) -> DataFrame:
    """Replicate rows into tiles keyed by ``TILE``, one for each pair of buckets in a group.

    Within a tile, compare each row with the rows whose ``part`` equals its ``other_part``.
    """
    return (
        split_groups(df, keys, id_col, bucket_size)
        .selectExpr(
            "* EXCEPT (n_parts)", "explode(sequence(0, n_parts - 1)) AS other_part"
        )
        .selectExpr(
            "*",
            "least(part, other_part) AS low_part",
            "greatest(part, other_part) AS high_part",
        )
    )


def matching_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, tile_size: int = 1000
) -> DataFrame:
    """Self-join on ``keys``, returning structs ``a`` and ``b``; ``a`` has the lower ``id_col``.

    Intended for keys selective enough that equality implies a match. Large groups are split into
    square tiles that are joined in separate tasks; each pair appears exactly once.
    """
    bucketed = split_groups(df, keys, id_col, tile_size)
    row_struct = f"struct({', '.join(df.columns)})"
    all_buckets = "explode(sequence(0, n_parts - 1))"
    left = bucketed.selectExpr(
        *keys, f"{row_struct} AS a", "part AS tile_a", f"{all_buckets} AS tile_b"
    )
    right = bucketed.selectExpr(
        *keys, f"{row_struct} AS b", f"{all_buckets} AS tile_a", "part AS tile_b"
    )
    # Use a sort-merge join: a broadcast would leave all tiles in the few tasks that read the group.
    return (
        left.join(right.hint("merge"), [*keys, "tile_a", "tile_b"])
        .filter(f"a.{id_col} < b.{id_col}")
        .select("a", "b")
    )
