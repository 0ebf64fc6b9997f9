"""Scale the shuffle partition count with input size to keep the data per task bounded.

Spark coalesces shuffle partitions by compressed size. Bars compress well and are sorted repeatedly
within a task, so a coalesced partition needs many times its compressed size in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000
# Approximate Parquet size of ROWS_PER_TASK bars.
FILE_BYTES_PER_TASK = 6 << 20

_UNKNOWN_SIZE = 2**63 - 1


def tasks_for_rows(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def tasks_for_files(frame: DataFrame) -> int:
    """Estimate the task count from source file sizes (0 if none), without triggering a job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = {
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    }
    sizes = (relation.sizeInBytes() for relation in relations)
    return math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / FILE_BYTES_PER_TASK
    )


def repartition_if_needed(frame: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or the session default if sufficient."""
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return frame.repartition(*keys)
    return frame.repartition(tasks, *keys)
