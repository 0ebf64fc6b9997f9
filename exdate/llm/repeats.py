"""Exact substring deduplication across a corpus, using suffix arrays.

A suffix array of the whole corpus would not fit in a single task, so suffixes are partitioned by
anchor (see ``segments``). Identical segments are deduplicated and counted. The distinct segments
that share an anchor form a *family*, and identical windows are adjacent in its suffix array.

A family that is too large for one suffix array, such as that of a common line, is repartitioned
by a longer anchor. The last anchor is the whole window, so the recursion always terminates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs
from exdate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_starts,
    slice_batches,
)
from exdate.llm.buckets import choose_bucket_count
from exdate.llm.frames import salted_join, materialize, shuffle_partitions
from exdate.llm.segments import TEXT_KEY, find_shared_segments
from exdate.llm.suffix_array import build_suffix_arrays
from exdate.session import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 1 << 20
_SORT_BYTES = 1 << 20
_SPAN_SCHEMA = "text_id BIGINT, n_bytes INT, start INT, stop INT"


def remove_repeats(
    documents: DataFrame, window: int = 200, max_family: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Matches
    are computed on the original input and never cross document boundaries. ``max_family`` only
    affects partitioning, not the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges
    as ``start`` and ``stop``) and ``kept``, the remaining UTF-8 bytes, which may be cut
    mid-character. Null text is treated as empty, duplicate rows count as repeated text, and other
    columns are dropped.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(nvl(text, '')) AS bytes"
    ).selectExpr("*", "xxhash64(doc_id, bytes) AS text_id", "length(bytes) AS n_bytes")
    anchor_sizes = sorted(
        {max(window * numerator // 25, 1) for numerator in (8, 22, 25)}
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), window, anchor_sizes, max_family)
    return (
        texts.join(_group_spans_by_text(spans), TEXT_KEY, "left")
        .select("doc_id", "bytes", "packed_spans")
        .mapInArrow(
            _remove_spans,
            "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, "
            "kept BINARY",
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], max_family: int
) -> DataFrame:
    """Return spans (``start``, ``stop``) whose union covers exactly the repeated windows."""
    occurrences = materialize(find_shared_segments(texts, window, anchor_sizes[0]))
    segments = materialize(
        occurrences.groupBy("anchor", "bytes")
        .agg(*exprs("sum(copies) AS copies"))
        .selectExpr("*", "xxhash64(bytes) AS text_id", "length(bytes) AS n_bytes")
    )
    families = materialize(segments.groupBy("anchor").count().filter("count > 1"))
    is_oversized = f"count > {max_family}" if anchor_sizes[1:] else "false"
    family_segments = materialize(
        salted_join(segments, families, "anchor", "text_id", counts=families)
    )
    small_families = family_segments.filter(f"NOT {is_oversized}")
    # Suffix sorting is expensive relative to its input size, so AQE must not coalesce partitions.
    n_buckets = choose_bucket_count(
        small_families,
        small_families.selectExpr("nvl(sum(n_bytes), 0)").first()[0],
        _SORT_BYTES,
    )
    spans = (
        small_families.repartition(
            min(n_buckets, shuffle_partitions(small_families)), "anchor"
        )
        .sortWithinPartitions("count", "anchor")
        .select("anchor", "text_id", "bytes")
        .mapInArrow(
            lambda batches: (
                _find_repeats_in_batch(batch, window)
                for batch in _rebatch_by_family(batches)
            ),
            _SPAN_SCHEMA,
        )
        .unionByName(
            segments.filter("copies > 1").selectExpr(
                *TEXT_KEY, "0 start", "n_bytes stop"
            )
        )
    )
    if not families.filter(is_oversized).isEmpty():
        large_families = family_segments.filter(is_oversized).select(*TEXT_KEY, "bytes")
        large_family_spans = _group_spans_by_text(
            _find_repeated_spans(large_families, window, anchor_sizes[1:], max_family)
        )
        spans = spans.unionByName(
            large_family_spans.mapInArrow(_merge_span_batches, _SPAN_SCHEMA)
        )
    locations = occurrences.selectExpr(
        *TEXT_KEY,
        "start AS shift",
        "stretch",
        "xxhash64(bytes) segment",
        "length(bytes) length",
    )
    segment_spans = spans.selectExpr(
        "text_id AS segment", "n_bytes AS found_length", "start", "stop"
    )
    segment_counts = segments.selectExpr("text_id AS segment", "copies AS count")
    return (
        salted_join(
            locations, segment_spans, "segment", "text_id, shift", counts=segment_counts
        )
        .filter("length = found_length")
        .selectExpr(
            *TEXT_KEY, "shift + start AS start", "shift + stretch + stop AS stop"
        )
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    packed_expr = "collect_set(shiftleft(bigint(start), 32) + stop) AS packed_spans"
    return materialize(spans.groupBy(*TEXT_KEY).agg(*exprs(packed_expr)))


def _rebatch_by_family(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments, already sorted by family, so that no family is split across batches."""
    buffer = None
    for batch in slice_batches(batches, "bytes", _SORT_BYTES // 2):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_family_start = run_starts(buffer["anchor"].to_numpy())[-1]
        if last_family_start and buffer["bytes"].nbytes >= _SORT_BYTES:
            yield buffer.slice(0, last_family_start)
            buffer = buffer.slice(last_family_start)
    if buffer is not None:
        yield buffer


def _find_repeats_in_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find each segment's repeats by comparing adjacent windows in its family's suffix array."""
    data, offsets = flatten_bytes(batch["bytes"])
    lengths = np.diff(offsets)
    family_bounds = np.append(run_starts(batch["anchor"].to_numpy()), len(batch))
    suffix_array = build_suffix_arrays(data, offsets[family_bounds])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], lengths - window + 1)] = True
    suffix_array = suffix_array[is_window_start[suffix_array]]
    windows = sliding_window_view(data, window)
    is_repeated = np.zeros(len(data) + len(batch), bool)
    # Pad each segment by one position so that a run cannot extend into the next segment.
    padded_offsets = offsets + np.arange(len(offsets))
    positions = concat_ranges(padded_offsets[:-1], lengths)
    for chunk_start in range(0, len(suffix_array), 4096):
        chunk = suffix_array[chunk_start : chunk_start + 4097]
        substrings = windows[chunk]
        is_equal = (substrings[1:] == substrings[:-1]).all(axis=1)
        is_repeated[positions[chunk[1:][is_equal]]] = is_repeated[
            positions[chunk[:-1][is_equal]]
        ] = True
    starts, stops = np.diff(is_repeated, prepend=False).nonzero()[0].reshape(-1, 2).T
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "text_id": batch["text_id"].take(rows),
            "n_bytes": lengths[rows].astype(np.int32),
            "start": (starts - padded_offsets[rows]).astype(np.int32),
            "stop": (stops - padded_offsets[rows] + window - 1).astype(np.int32),
        }
    )


def _merge_spans(packed_spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans and return row indices, starts and stops."""
    rows = packed_spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    packed = packed_spans.flatten().to_numpy()
    starts = np.sort(rows | packed >> 32)
    stops = np.sort(rows | packed & 0xFFFFFFFF)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def _merge_span_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, stops = _merge_spans(batch["packed_spans"])
        key_columns = {name: batch[name].take(rows) for name in TEXT_KEY}
        yield pa.record_batch(
            key_columns | {"start": np.int32(starts), "stop": np.int32(stops)}
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        rows, starts, stops = _merge_spans(batch["packed_spans"])
        span_bounds = np.column_stack([starts, stops]) + offsets[rows, None]
        run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
        remaining_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        list_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans),
                "kept": to_binary_array(
                    remaining_bytes,
                    offsets - lengths_to_offsets(stops - starts)[list_offsets],
                ),
            }
        )
