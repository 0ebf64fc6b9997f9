"""Shuffle small records as compressed payloads to avoid per-row overhead.

Records are partitioned by ``bucket``. Buckets have a bounded size, so the bucket count grows with
the data, while the task count and per-task fan-out stay bounded. Above ``FAN_OUT`` buckets, records
are first shuffled by bucket range and then repartitioned, which keeps the payloads large. Each task
processes its buckets sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.llm.arrays import releasing_memory, run_lengths, run_starts
from exdate.llm.frames import shuffle_partitions
from exdate.session import register_module_by_value

register_module_by_value(__name__)

FAN_OUT = 256
PAYLOAD_SCHEMA = "bucket BIGINT, parcel BINARY"

_PORTION_RECORDS = 1 << 18
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "store_schema": False,
    "use_dictionary": False,
    "write_statistics": False,
}

Batches = Iterable[pa.RecordBatch]


class Bucket(NamedTuple):
    """A bucket's side inputs (``holds``) and shuffled records in bounded chunks (``portions``)."""

    number: int
    holds: list[pa.Table]
    portions: Iterator[pa.Table]


def pack(records: pa.Table) -> bytes:
    """Serialize a table to Parquet, choosing each column's encoding by type.

    Unsigned integers and fixed-width binary use byte stream split, so small values compress well.
    Signed integers use delta encoding, which suits counters.
    """
    columns, encodings = {}, {}
    for name, column in zip(records.column_names, records.columns, strict=True):
        if column.type == pa.uint64() and not (pc.max(column).as_py() or 0) >> 32:
            column = column.cast(pa.uint32(), safe=False)
        if pa.types.is_unsigned_integer(column.type) or pa.types.is_fixed_size_binary(
            column.type
        ):
            encodings[name] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_signed_integer(column.type):
            encodings[name] = "DELTA_BINARY_PACKED"
        columns[name] = column
    sink = pa.BufferOutputStream()
    schema = pa.schema(
        pa.field(name, c.type, c.null_count > 0) for name, c in columns.items()
    )
    pq.write_table(
        pa.table(columns, schema), sink, column_encoding=encodings, **_PARQUET_OPTIONS
    )
    return sink.getvalue().to_pybytes()


def unpack(parcel: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a payload written by ``pack``, upcasting uint32 columns to uint64."""
    records = pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
    columns = [
        c.cast(pa.uint64()) if c.type == pa.uint32() else c for c in records.columns
    ]
    return pa.table(columns, records.column_names)


def build_payloads(
    df: DataFrame, produce: Callable[[Batches], Iterator[pa.Table]], n_buckets: int
) -> DataFrame:
    """Apply ``produce`` to ``df`` and pack its output by ``bucket`` as ``PAYLOAD_SCHEMA`` rows."""
    span = 1
    while span * FAN_OUT < n_buckets:
        span *= FAN_OUT
    payloads_df = df.mapInArrow(
        partial(_partition_into_payloads, produce=produce, span=span), PAYLOAD_SCHEMA
    )
    while span > 1:
        n_salts = math.ceil(4 * shuffle_partitions(df) * span / n_buckets)
        span //= FAN_OUT
        payloads_df = (
            payloads_df.repartition("bucket", F.expr(f"pmod(crc32(parcel), {n_salts})"))
            .selectExpr("*", "int(NULL) AS held")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(
                    _partition_into_payloads, produce=_iter_bucket_chunks, span=span
                ),
                PAYLOAD_SCHEMA,
            )
        )
    return payloads_df


def shuffle_payloads(
    payloads_df: DataFrame, n_buckets: int, side_inputs_df: DataFrame | None = None
) -> DataFrame:
    """Co-locate each bucket's payloads in one partition, to be read with ``each_bucket``.

    ``side_inputs_df`` has at most one row per ``bucket``; its other columns are serialized tables.
    """
    df = payloads_df.selectExpr("*", "int(NULL) AS held")
    if side_inputs_df is not None:
        table_columns = ", ".join(
            name for name in side_inputs_df.columns if name != "bucket"
        )
        exploded_df = side_inputs_df.selectExpr(
            "bucket", f"posexplode(array({table_columns})) AS (held, parcel)"
        )
        df = df.unionByName(exploded_df)
    n_partitions = max(min(n_buckets, shuffle_partitions(payloads_df)), 1)
    partitioned_df = df.repartitionById(
        n_partitions, F.expr(f"int(bucket % {n_partitions})")
    )
    return partitioned_df.sortWithinPartitions("bucket", F.asc_nulls_last("held"))


def each_bucket(batches: Batches) -> Iterator[Bucket]:
    """Yield each bucket in a shuffled partition."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["bucket"].to_pylist(),
            batch["held"].to_pylist(),
            batch["parcel"],
            strict=True,
        )
    )
    for bucket_id, group in groupby(rows, itemgetter(0)):
        tables = (
            (side_index, unpack(payload.as_buffer()))
            for _, side_index, payload in group
        )
        side_inputs, shuffled_tables = [], []
        for side_index, table in tables:
            if side_index is None:
                shuffled_tables = chain([table], map(itemgetter(1), tables))
                break
            side_inputs.append(table)
        yield Bucket(bucket_id, side_inputs, _chunk_tables(shuffled_tables))


def reduce_chunks(
    chunks: Iterable[pa.Table], merge: Callable[[pa.Table], pa.Table]
) -> pa.Table:
    """Reduce chunks incrementally to limit buffered duplicates; ``merge`` must accept its output."""
    tables, threshold = [], 8 * _PORTION_RECORDS
    for chunk in chunks:
        if sum(map(len, tables)) > threshold:
            tables = [merge(pa.concat_tables(tables))]
            threshold = max(threshold, 2 * len(tables[0]))
        tables.append(chunk)
    return merge(pa.concat_tables(tables))


def _chunk_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= _PORTION_RECORDS:
            yield pa.concat_tables(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _iter_bucket_chunks(batches: Batches) -> Iterator[pa.Table]:
    return (chunk for bucket in each_bucket(batches) for chunk in bucket.portions)


@releasing_memory
def _partition_into_payloads(
    batches: Batches, produce: Callable[[Batches], Iterator[pa.Table]], span: int
) -> Iterator[pa.RecordBatch]:
    """Split each produced table into one payload per non-empty range of ``span`` buckets."""
    for records in filter(len, produce(batches)):
        range_ids = records["bucket"].to_numpy().astype(np.int64) // span
        records = records if span > 1 else records.drop_columns("bucket")
        starts = run_starts(range_ids)
        if len(np.unique(range_ids[starts[: FAN_OUT + 1]])) < len(starts):
            order = np.argsort((range_ids % FAN_OUT).astype(np.uint8), kind="stable")
            records = records.combine_chunks().take(order)
            range_ids = range_ids[order]
            starts = run_starts(range_ids)
        slices = map(records.slice, starts, run_lengths(starts, len(range_ids)))
        yield pa.record_batch(
            {"bucket": range_ids[starts], "parcel": list(map(pack, slices))}
        )
