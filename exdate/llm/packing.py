"""Best-two-fit bin packing of chunks into fixed-length sequences (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing is planned on a length histogram whose
size depends on the capacity, not the corpus. The result matches a single sequential run over all
chunks. Spark then assigns the chunks of each length to their planned positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, quoted
from exdate.llm.frames import materialize, number_rows_per_group, unpack_row

_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "n_ranks",
        "per_bin",
        "first_bin",
        "first_offset",
    )
)


def pack_best_two_fit(chunks_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. Chunks of equal length are ordered by a
    hash of their columns, and each duplicate row gets its own position. Empty input returns no
    rows. Other columns are preserved, and existing output columns are overwritten.
    """
    hash_columns = ", ".join(
        quoted(name) for name, dtype in chunks_df.dtypes if "map<" not in dtype
    )
    hashed_df = materialize(
        chunks_df.selectExpr(
            "struct(*) AS row", "length", f"xxhash64({hash_columns}) AS identity"
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in hashed_df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    placements_df = chunks_df.sparkSession.createDataFrame(_plan_placements(counts))
    assigned_df = (
        number_rows_per_group(hashed_df, "length", "identity", "rank")
        .join(F.broadcast(placements_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_ranks")
    )
    return unpack_row(
        assigned_df,
        sequence_id="first_bin + (rank - first_rank) DIV per_bin",
        offset="first_offset + (rank - first_rank) % per_bin * length",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and ``offsets`` for attention masking."""
    return packed_df.groupBy("sequence_id").agg(
        *exprs(
            "listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids",
            "sort_array(collect_list(`offset`)) AS offsets",
        )
    )


def plan_bins(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (counts by length) and the number of consecutive bins using it.

    ``counts[n]`` is the number of chunks of length n, and the last index is the capacity. A pattern
    repeats until one of its lengths is exhausted, so there are at most a few per distinct length.
    """
    remaining = counts.copy()
    while remaining.any():
        pattern, free_space = _fill_greedily(remaining)
        smallest = min(pattern)
        pair = _best_fit_pair(remaining, smallest + free_space) if free_space else ()
        swapped_out = None
        if sum(pair) > smallest:
            pattern = pattern - Counter([smallest]) + Counter(pair)
            np.add.at(remaining, [smallest, *pair], [1, -1, -1])
            swapped_out = smallest
        # Reserve one chunk of the swapped-out length, since each repeat must make the same swap.
        repeats = min(
            (remaining[length] - (length == swapped_out)) // n
            for length, n in pattern.items()
        )
        for length, n in pattern.items():
            remaining[length] -= repeats * n
        yield pattern, int(repeats) + 1


def _fill_greedily(remaining: np.ndarray) -> tuple[Counter[int], int]:
    """Fill a bin longest-first, mutating ``remaining``; return its pattern and free space."""
    pattern = Counter()
    free_space = len(remaining) - 1
    while len(candidates := remaining[: free_space + 1].nonzero()[0]):
        length = int(candidates[-1])
        pattern[length] = n = int(min(remaining[length], free_space // length))
        remaining[length] -= n
        free_space -= n * length
    return pattern, free_space


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the best-fitting pair of lengths; ties favour similar lengths to save short chunks."""
    lengths = remaining[:free_space].nonzero()[0]
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = (shorter + longer) * ((longer > shorter) | (remaining[shorter] > 1))
    if not totals.any():
        return ()
    best = totals.argmax()
    return int(shorter[best]), int(longer[best])


def _plan_placements(counts: np.ndarray) -> pa.Table:
    """Return the range of chunk ranks assigned to each packing pattern and length."""
    placements = []
    next_rank = Counter()
    first_bin = 0
    for pattern, n_bins in plan_bins(counts):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            placement = (length, next_rank[length], n * n_bins, n, first_bin, offset)
            placements.append(
                dict(zip(_PLACEMENT_SCHEMA.names, placement, strict=True))
            )
            next_rank[length] += n * n_bins
            offset += n * length
        first_bin += n_bins
    return pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA)
