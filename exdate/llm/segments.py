"""Split texts into content-defined segments and keep those that may contain a repeat.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the shorter
substring with the smallest hash, so identical windows have identical anchors (winnowing, Schleimer
et al., 2003). Consecutive windows usually share an anchor and are grouped into a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from exdate.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    portions,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_batches,
    sliding_uint64,
)
from exdate.llm.buckets import choose_bucket_count, apply_per_bucket
from exdate.llm.frames import materialize
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# A text (a document or a segment) is identified by a hash and its length.
TEXT_KEY = ["text_id", "n_bytes"]

_SLICE_BYTES = 1 << 20
# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_SEGMENT_SCHEMA = (
    "text_id BIGINT, n_bytes INT, start INT, anchor BIGINT, bytes BINARY, copies BIGINT, "
    "stretch BIGINT"
)
_ANCHORS_PER_BUCKET = 500_000
_BLOCK_SCHEMA = "bucket INT, records BINARY"
_LOCATION_DTYPE = np.dtype([("text_id", "<i8"), ("n_bytes", "<i4"), ("start", "<i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<i8"), ("is_unique", "?"), ("place", _LOCATION_DTYPE)]
)


class _Segments(NamedTuple):
    """The row index, batch-relative byte range and anchor hash of each segment in a batch."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def find_shared_segments(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``bytes``.

    Periodic text produces long runs of identical segments. Each run is encoded as one row, where
    ``copies`` is the segment count and ``stretch`` is the distance between the first and last
    segments' start offsets.

    Anchors are counted without shuffling the segment bytes. Each text is then joined to its unique
    anchors rather than its shared ones, which avoids a skewed join on frequent anchors.
    """

    def extract_shared_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["bytes"])
            parent_rows = batch["unique"].value_parent_indices().to_numpy()
            is_unique = np.zeros(len(data), bool)
            is_unique[offsets[parent_rows] + batch["unique"].flatten().to_numpy()] = (
                True
            )
            segments, raw_bytes = (
                _split_into_segments(data, offsets, window, anchor_size),
                data.tobytes(),
            )
            shared_idx = (~is_unique[segments.starts]).nonzero()[0]
            for start, stop in portions(
                (segments.stops - segments.starts)[shared_idx], _SLICE_BYTES
            ):
                chunk = _Segments(
                    *(column[shared_idx[start:stop]] for column in segments)
                )
                yield _run_length_encode(
                    chunk, _locate_segments(batch, offsets, chunk), raw_bytes
                )

    texts = texts.filter(f"n_bytes >= {window}")
    joined = texts.join(
        _find_unique_segments(texts, window, anchor_size), TEXT_KEY, "left"
    )
    return joined.mapInArrow(extract_shared_segments, _SEGMENT_SCHEMA)


def _run_length_encode(
    segments: _Segments, locations: np.ndarray, raw_bytes: bytes
) -> pa.RecordBatch:
    byte_ranges = zip(segments.starts.tolist(), segments.stops.tolist(), strict=True)
    values = pa.array(
        [raw_bytes[start:stop] for start, stop in byte_ranges], pa.binary()
    )
    overlaps_prev = (np.diff(segments.rows) == 0) & (
        segments.starts[1:] < segments.stops[:-1]
    )
    is_repeat = overlaps_prev & pc.equal(values[1:], values[:-1]).to_numpy(
        zero_copy_only=False
    )
    first_idx = np.append(True, ~is_repeat).nonzero()[0]
    copies = run_lengths(first_idx, len(values))
    return pa.record_batch(
        {name: locations[name][first_idx] for name in _LOCATION_DTYPE.names}
        | {
            "anchor": segments.anchors[first_idx],
            "bytes": values.take(first_idx),
            "copies": copies,
            "stretch": segments.starts[first_idx + copies - 1]
            - segments.starts[first_idx],
        }
    )


def _find_unique_segments(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return ``unique`` per text: the start offsets of segments with a globally unique anchor."""
    anchors_per_text = f"1 + 2D * (n_bytes - {window}) / {window - anchor_size + 2}"
    (estimated_anchors,) = texts.selectExpr(f"sum({anchors_per_text})").first()
    n_buckets = choose_bucket_count(texts, estimated_anchors or 0, _ANCHORS_PER_BUCKET)

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["bytes"])
            segments = _split_into_segments(data, offsets, window, anchor_size)
            occurrences = np.empty(len(segments.rows), _OCCURRENCE_DTYPE)
            occurrences["anchor"], occurrences["is_unique"] = segments.anchors, True
            occurrences["place"] = _locate_segments(batch, offsets, segments)
            occurrences = _deduplicate_anchors(occurrences)
            yield _pack_blocks(occurrences, occurrences["anchor"] % n_buckets)

    def filter_unique(blocks: pa.Table) -> pa.Table:
        occurrences = _deduplicate_anchors(_unpack_blocks(blocks, _OCCURRENCE_DTYPE))
        locations = occurrences["place"][occurrences["is_unique"]]
        return pa.table(_pack_blocks(locations, locations["text_id"] % n_buckets))

    def group_by_text(blocks: pa.Table) -> pa.Table:
        locations = _unpack_blocks(blocks, _LOCATION_DTYPE)
        table = pa.table({name: locations[name] for name in _LOCATION_DTYPE.names})
        grouped = table.group_by(TEXT_KEY, use_threads=False).aggregate(
            [("start", "list")]
        )
        return grouped.rename_columns([*TEXT_KEY, "unique"])

    unique_locations = apply_per_bucket(
        texts.mapInArrow(emit_anchors, _BLOCK_SCHEMA),
        n_buckets,
        filter_unique,
        _BLOCK_SCHEMA,
    )
    schema = "text_id BIGINT, n_bytes INT, `unique` ARRAY<INT>"
    return materialize(
        apply_per_bucket(unique_locations, n_buckets, group_by_text, schema)
    )


def _locate_segments(
    batch: pa.RecordBatch, offsets: np.ndarray, segments: _Segments
) -> np.ndarray:
    locations = np.empty(len(segments.rows), _LOCATION_DTYPE)
    for name in TEXT_KEY:
        locations[name] = batch[name].to_numpy()[segments.rows]
    locations["start"] = segments.starts - offsets[segments.rows]
    return locations


def _deduplicate_anchors(occurrences: np.ndarray) -> np.ndarray:
    """Keep the first occurrence of each anchor, clearing ``is_unique`` if it has duplicates."""
    _, first_idx, counts = np.unique(
        occurrences["anchor"], return_index=True, return_counts=True
    )
    occurrences["is_unique"][first_idx[counts > 1]] = False
    return occurrences[np.sort(first_idx)]


def _pack_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = buckets.argsort(kind="stable")
    starts = run_starts(buckets[order])
    packed = to_binary_array(records[order], np.append(starts, len(order)))
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "records": packed}
    )


def _unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(blocks["records"].combine_chunks())[0].view(dtype).copy()


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> _Segments:
    """Split each text into runs of consecutive windows that share the same anchor occurrence."""
    rows = (np.diff(offsets) >= window).nonzero()[0]
    if not len(rows):
        return _Segments(rows, rows, rows, rows)
    chunks = []
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        hashes = _gram_hashes(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1], anchor_size
        )
        # Store the position in the low bits so that ties resolve to the leftmost hash.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_shifts(1, window - anchor_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = run_starts(minimizers)
        positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        chunks.append(
            [
                starts + chunk_start,
                positions + chunk_start,
                hashes[positions].view(np.int64),
            ]
        )
    runs = np.concatenate(chunks, axis=1)
    starts, _, anchors = runs[:, run_starts(runs[1])]
    first_run = np.searchsorted(starts, offsets[rows], "right") - 1
    counts = np.searchsorted(starts, offsets[rows + 1] - window, "right") - first_run
    rows = rows.repeat(counts)
    run_idx = concat_ranges(first_run, counts)
    stops = np.minimum(
        np.append(starts, len(data))[run_idx + 1] + window - 1, offsets[rows + 1]
    )
    return _Segments(
        rows, np.maximum(starts[run_idx], offsets[rows]), stops, anchors[run_idx]
    )


def _doubling_shifts(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a range to ``target_length``, at most doubling it each step."""
    while step := min(length, target_length - length):
        yield step
        length += step


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes in ``data``."""
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    for step in _doubling_shifts(width, length):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes
