"""NumPy views of Arrow batches and indexing utilities shared by executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Per-row overhead added to the text length, so that slices of empty strings are also bounded.
_ROW_BYTES = 256


def releasing_memory[**P, T](
    task: Callable[P, Iterator[T]],
) -> Callable[P, Iterator[T]]:
    """Decorate a task to release unused memory to the OS when it ends.

    Python workers are reused across tasks, so the Arrow and NumPy allocators would otherwise each
    retain their peak allocation from earlier tasks.
    """

    @wraps(task)
    def wrapper(*args, **kwargs):
        try:
            yield from task(*args, **kwargs)
        finally:
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in portions(
            lengths.astype(np.int64) + _ROW_BYTES, target_bytes
        ):
            yield batch.slice(start, stop - start)


def portions(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks of at most ``max_weight``, excluding their last item."""
    starts = run_starts((np.cumsum(weights) - weights) // max_weight)
    return pairwise([*starts.tolist(), len(weights)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and n + 1 offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` along its first axis and return one binary value per segment."""
    data = np.ascontiguousarray(data)
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * row_bytes).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of 64-bit integers, wrapping on overflow."""
    prefix_sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the length of each run, given the run ``starts`` and the ``total`` item count."""
    ends = np.full(len(starts), total)
    ends[:-1] = starts[1:]
    return ends - starts


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted order, and the dense rank of every row.

    The columns must contain non-negative integers.
    """
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = factorize_rows([keys])[1]
        keys *= radix
        keys += column.astype(np.int64, copy=False)
    order = np.argsort(keys)
    is_start = np.diff(keys.take(order), prepend=-1) != 0
    keys[order] = np.cumsum(is_start) - 1
    return order.compress(is_start), keys


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash finalizer in which every input bit affects every output bit."""
    # Shifts and multipliers are from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)
