"""Shuffle many small records by packing them into blocks and processing them per bucket.

With one row per record, the row overhead would exceed the payload. Bucket size is bounded, so the
bucket count grows with the data; each task processes its buckets sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from exdate.llm.frames import shuffle_partitions


def choose_bucket_count(df: DataFrame, n_records: float, bucket_size: int) -> int:
    """Return the number of buckets needed for ``n_records``, with at least one per core."""
    return max(
        math.ceil(n_records / bucket_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def apply_per_bucket(
    blocks: DataFrame, n_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the blocks of each ``bucket``, assigning buckets to partitions round-robin."""
    n_partitions = min(n_buckets, shuffle_partitions(blocks))
    return (
        blocks.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )
