"""Detect and collapse periodic runs of words, as found in spam and looping model output.

A run of period q contains a long interval of positions i where word i equals word i + q. For each
period, positions are probed at a stride just small enough to hit every such interval, for about
n log n probes in total. Two longest common extension (LCE) queries then recover the full run around
a probe, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.llm.arrays import (
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_starts,
    slice_batches,
)
from exdate.llm.extensions import LCEIndex
from exdate.llm.frames import unpack_row
from exdate.llm.words import dictionary_encode_words, split_words
from exdate.session import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 2 << 20
_PROBE_BATCH_SIZE = 1 << 18
_RESULT_SCHEMA = (
    "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, "
    "collapsed BINARY"
)


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` in each full ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least ``min_words`` words and ``min_repeats`` times its smallest ``period``. Runs are sorted by
    ``start`` (a word index), then by period, and may nest or overlap. Collapsing removes the words
    after the first period of each run and joins the remaining words with single spaces.

    A null or blank text has no runs and collapses to the empty string. Rows are processed
    independently, so duplicates get identical results and no shuffle is needed. Memory scales with
    the longest text. Existing output columns are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    @F.arrow_udf(_RESULT_SCHEMA)
    def analyze_batch(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [_analyze_texts(batch["text"], min_words, min_repeats) for batch in batches]
        )

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    result = analyze_batch.asNondeterministic()(F.expr("binary(text)"))
    return unpack_row(
        documents.select(F.expr("struct(*) AS row"), result.alias("found")),
        n_words="found.n_words",
        runs="found.runs",
        collapsed="string(found.collapsed)",
    )


def _analyze_texts(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words, n_words = split_words(texts)
    text_offsets = lengths_to_offsets(n_words)
    starts, lengths, periods = _find_runs(
        dictionary_encode_words(words)[0], n_words, min_words, min_repeats
    )
    run_offsets = np.searchsorted(starts, text_offsets)
    runs = {
        "start": starts - np.repeat(text_offsets[:-1], np.diff(run_offsets)),
        "length": lengths,
        "period": periods,
    }
    boundary_counts = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(np.subtract(*boundary_counts))[:-1] == 0
    retained_words = _to_list_array(
        lengths_to_offsets(keep_mask)[text_offsets], words.filter(keep_mask)
    )
    return pa.record_batch(
        {
            "n_words": n_words,
            "runs": _to_list_array(
                run_offsets, pa.record_batch(runs).to_struct_array()
            ),
            "collapsed": pc.binary_join(retained_words, b" "),
        }
    ).to_struct_array()


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _find_runs(
    words: np.ndarray, n_words: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return a 3 x n array of the starts, lengths and periods of runs in concatenated texts."""
    # Unique sentinels before and after each text stop LCE queries at text boundaries.
    boundaries = lengths_to_offsets(n_words)
    symbols = np.insert(
        words, boundaries, len(words) + np.arange(len(boundaries))
    ).astype(np.int32)
    text_ids = np.repeat(
        np.arange(len(boundaries), dtype=np.int32), np.append(n_words + 1, 1)
    )
    forward_lce = LCEIndex(symbols, text_ids)
    backward_lce = LCEIndex(symbols[::-1], text_ids[::-1])

    run_batches = [np.zeros((3, 0), np.int64)]
    for positions, periods in _generate_probes(n_words, min_words, min_repeats):
        hits = (symbols[positions] == symbols[positions + periods]).nonzero()[0]
        positions = positions[hits]
        periods = periods[hits]
        left_lengths = backward_lce.common(
            len(symbols) - positions, len(symbols) - positions - periods
        )
        lengths = (
            left_lengths + periods + forward_lce.common(positions, positions + periods)
        )
        runs = np.array(
            [positions - left_lengths - text_ids[positions] - 1, lengths, periods]
        )
        run_batches.append(
            _deduplicate_runs(
                runs[:, lengths >= np.maximum(min_words, min_repeats * periods)]
            )
        )
    runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _generate_probes(
    n_words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe positions (counting sentinels) and periods, dense enough to hit every run."""
    n_periods = n_words // min_repeats
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    strides = np.maximum(min_words, min_repeats * periods) - periods
    n_probes = (np.repeat(n_words, n_periods) - periods) // strides
    offsets = np.repeat(lengths_to_offsets(n_words + 1)[:-1], n_periods)
    for start, stop in portions(n_probes, _PROBE_BATCH_SIZE):
        counts = n_probes[start:stop]
        offset, stride, period = (
            np.repeat(values[start:stop], counts)
            for values in (offsets, strides, periods)
        )
        yield offset + stride * concat_ranges(np.ones_like(counts), counts), period


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate by start and length, keeping the smallest period (its multiples also match)."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0] << 32 | runs[1])]
