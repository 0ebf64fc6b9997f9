"""DataFrame utilities that keep partitions balanced under key skew."""

from __future__ import annotations

import pickle
import threading
from collections import defaultdict

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exdate.session import checkpoint
from exdate.sources.filesystem import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()

# Keys and groups are split into chunks sized so that about this many fill a shuffle partition.
_PARTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 128
_BYTES_PER_TASK = 4 << 20

BROADCAST_ROWS = 100_000


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory and clean up its upstream shuffle files."""
    conf = frame.sparkSession.conf
    with _setting_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        # A DataFrame captures this setting at creation, so it can be restored immediately.
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            frame = frame.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return checkpoint(frame)


def compacted(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and coalesce it based on checkpoint size and default parallelism.

    A small single-partition result is marked with ``coalesce(1)`` so grouping it avoids a shuffle.
    """
    checkpointed_df = materialize(frame)
    spark = frame.sparkSession
    rdd = checkpointed_df._jdf.logicalPlan().rdd()
    parent, _, name = rdd.getCheckpointFile().get().rpartition("/")
    n_tasks = Folder(spark, parent).size_of(name) // _BYTES_PER_TASK
    if not n_tasks and rdd.getNumPartitions() == 1:
        return checkpointed_df.coalesce(1)
    return checkpointed_df.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_code[T](frame: DataFrame, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size together with its class definitions."""
    return frame.sparkSession.sparkContext.broadcast(
        _PickledValue(cloudpickle.dumps(value))
    )


class _PickledValue(bytes):
    """Unpickles to the wrapped value; a plain broadcast would need this package on the workers."""

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, else use ``salted_join``."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, spread, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting hot keys by the hash of the ``spread`` expression.

    ``counts`` optionally provides the row ``count`` per key; otherwise ``df`` is scanned again.
    Inaccurate counts affect only partition balance, not the result.
    """
    n_salts = _salt_count(
        df.groupBy(join_key).count() if counts is None else counts, join_key
    )
    salted_df = df.withColumn("_salt", F.pmod(F.expr(f"xxhash64({spread})"), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def _salt_count(counts: DataFrame, join_key: str) -> Column:
    """Return the number of salts per key: a power of two for hot keys, otherwise 1.

    A key is hot if it would fill a sizeable fraction of a shuffle partition, so there are at most a
    few per partition. They are matched against literal sets to avoid an extra join.
    """
    n_chunks = _PARTS_PER_PARTITION * shuffle_partitions(counts)
    rows_per_salt = counts.selectExpr(
        f"greatest(sum(count) / {n_chunks}, {_MIN_ROWS_PER_SALT})"
    ).scalar()
    required_salts_df = counts.select(
        join_key, F.ceil(F.col("count") / rows_per_salt).alias("needed")
    )
    keys_by_salt_count = defaultdict(list)
    for key, n in required_salts_df.filter("needed > 1").collect():
        keys_by_salt_count[1 << (n - 1).bit_length()].append(key)
    cases = (
        F.when(F.col(join_key).isin(keys), n)
        for n, keys in sorted(keys_by_salt_count.items())
    )
    return F.coalesce(*cases, F.lit(1)).cast("long")


def number_rows_per_group(
    df: DataFrame, group_expr: str, id_expr: str, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by the hash of ``id_expr``.

    Each group is split into hash ranges that are numbered in parallel. ``group_expr`` must not be
    null. ``df`` is scanned twice, and an existing ``output_col`` is overwritten.
    """
    range_bits = (_PARTS_PER_PARTITION * shuffle_partitions(df)).bit_length()
    bucketed_df = df.selectExpr(
        "struct(*) AS row", f"{group_expr} AS grp", f"xxhash64({id_expr}) AS place"
    ).selectExpr("*", f"shiftright(place, {64 - range_bits}) AS part")
    offsets_df = (
        bucketed_df.groupBy("grp", "part")
        .count()
        .selectExpr(
            "grp",
            "part",
            "sum(count) OVER (PARTITION BY grp ORDER BY part) - count AS n",
        )
    )
    row_number = "n + row_number() OVER (PARTITION BY grp, part ORDER BY place) - 1"
    return unpack_row(
        bucketed_df.join(offsets_df, ["grp", "part"]), **{output_col: row_number}
    )


def unpack_row(frame: DataFrame, **column_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``column_exprs``, replacing fields with the same name.

    Operators nest the caller's columns in this struct to avoid collisions with internal columns.
    """
    fields = frame.schema["row"].dataType.fieldNames()
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in fields
        if name.lower() not in column_exprs
    ]
    return frame.select(
        *passthrough_cols,
        *(F.expr(sql).alias(name) for name, sql in column_exprs.items()),
    )
