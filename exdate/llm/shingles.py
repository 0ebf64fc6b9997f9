"""Convert documents to sets of hashed word shingles, keeping only the shared shingles.

Most shingles occur in a single document and cannot contribute to an intersection. One shuffle of
packed six-byte hashes finds the rest and their frequencies. Identical sets are deduplicated, and
set IDs are assigned in posting order, so each posting's set ID takes only a few bits to encode.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    run_lengths,
    run_starts,
    mix64,
    slice_batches,
    segment_sums,
)
from exdate.llm.buckets import choose_bucket_count
from exdate.llm.frames import compacted, salted_join, shuffle_partitions
from exdate.llm.parcels import Batches, shuffle_payloads, each_bucket, build_payloads
from exdate.llm.words import split_words, hash_words
from exdate.session import register_module_by_value

register_module_by_value(__name__)

HASH_BITS = 48
# A shared shingle stores its rank, log2(frequency) * RANK_SCALE, in the bits above its hash.
RANK_SCALE = 256
# Shingles with more than 1 / FREQUENT_ONE_IN of all postings are salted across all buckets. There
# are fewer than FREQUENT_ONE_IN such shingles, and they are sent to every task.
FREQUENT_ONE_IN = 200_000
POSTINGS_PER_BUCKET = 1_000_000

_SLICE_BYTES = 3 << 20
_MIN_SLICE_FREQUENCY = 4
_SLICE_STATS_SCHEMA = (
    "documents ARRAY<STRUCT<doc_id: BIGINT, text_hash: BIGINT, n_shingles: BIGINT, digest: BINARY>>"
    ", frequent ARRAY<STRUCT<shingle: BIGINT, count: BIGINT>>"
)
# Non-null deduplication key, shared only by duplicate rows.
ROW_KEY = ["nvl(string(bigint(doc_id)), '') AS id", "text_hash"]


def build_shingle_sets(
    documents: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return document metadata and the sets that share at least ``percent`` of their shingles.

    The first DataFrame has ``doc_id``, ``text_hash``, ``n_shingles`` and ``set_id``, which is equal
    for sets with the same 128-bit digest. The second has ``set_id``, ``size`` and ``shared``, the
    shingles also found in another set, rarest first. Only these sets can meet the threshold.
    """
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )
    stats_df = compacted(
        texts_df.mapInArrow(
            partial(_compute_slice_stats, words=words), _SLICE_STATS_SCHEMA
        )
    )
    metadata_df = stats_df.selectExpr("inline(documents)")
    distinct_df = _assign_set_ids(metadata_df)

    n_postings = distinct_df.selectExpr("nvl(sum(n_shingles), 0)").first()[0]
    n_buckets = choose_bucket_count(texts_df, n_postings, POSTINGS_PER_BUCKET)
    routing = {"frequent": _find_frequent_shingles(stats_df), "n_buckets": n_buckets}
    canonical_df = deduplicate_rows(texts_df.selectExpr(*ROW_KEY, "text")).join(
        distinct_df.select("id", "text_hash", "set_id"), ["id", "text_hash"]
    )
    postings_df = build_payloads(
        canonical_df["set_id", "text"],
        partial(_bucket_shingles, words=words, **routing),
        n_buckets,
    )
    shared_df = build_payloads(
        shuffle_payloads(postings_df, n_buckets),
        partial(_route_shared_shingles, **routing),
        n_buckets,
    )
    sizes_df = build_payloads(
        distinct_df["set_id", "n_shingles"],
        partial(_emit_set_sizes, n_buckets=n_buckets),
        n_buckets,
    )
    sets_df = shuffle_payloads(shared_df.union(sizes_df), n_buckets).mapInArrow(
        partial(_assemble_sets, percent=percent),
        "set_id BIGINT, size BIGINT, shared ARRAY<BIGINT>",
    )
    members_df = salted_join(
        metadata_df,
        distinct_df["digest", "set_id"],
        "digest",
        "doc_id",
        counts=distinct_df,
    )
    return compacted(members_df.drop("digest")), compacted(sets_df)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per ``ROW_KEY``. Each task drops its local duplicates before the shuffle."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY id, text_hash ORDER BY id) AS repeat"
    )
    return df.selectExpr("*", row_number_expr).filter("repeat = 1").drop("repeat")


def _assign_set_ids(metadata_df: DataFrame) -> DataFrame:
    """Return each distinct set with its document ``count``, canonical row key and ``set_id``."""
    return compacted(
        metadata_df.selectExpr("digest", "n_shingles", *ROW_KEY)
        .groupBy("digest", "n_shingles")
        .agg(*exprs("count(*) AS count", "min(struct(id, text_hash)) AS original"))
        .select("digest", "n_shingles", "count", "original.*")
        .repartition(shuffle_partitions(metadata_df), "id", "text_hash")
        .sortWithinPartitions("id", "text_hash")
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _compute_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and their sizes, padding short texts to one shingle."""
    tokens, n_words = split_words(texts, lower=True)
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, words), 0)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1] + words, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], n_words)] = hash_words(tokens)
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(words):
        rolling_hashes *= np.uint64(0xD6E8FEB86659FD93)
        rolling_hashes += word_hashes[i:][: len(rolling_hashes)]
    counts = np.maximum(padded_lengths - words + 1, 0)
    keys = mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]) >> (
        64 - HASH_BITS
    )
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint64) << HASH_BITS, counts)
    keys.sort()
    keys = keys[run_starts(keys)]
    sizes = np.bincount((keys >> HASH_BITS).view(np.int64), minlength=len(texts))
    return keys & np.uint64(2**HASH_BITS - 1), sizes


def _digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each set's digest as two independent 64-bit hash sums."""
    return np.stack(
        [segment_sums(mix64(x), sizes) for x in (shingles, ~shingles)], axis=1
    )


@releasing_memory
def _compute_slice_stats(batches: Batches, words: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice with its document metadata and locally frequent shingles."""

    def to_struct_list(**fields) -> pa.Array:
        items = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays([0, len(items)], items)

    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingles, sizes = _compute_shingles(batch["text"], words)
        digests = _digests(shingles, sizes)
        unique_indices = np.unique(digests, axis=0, return_index=True)[1]
        postings = shingles[
            concat_ranges(
                lengths_to_offsets(sizes)[unique_indices], sizes[unique_indices]
            )
        ]
        shingles, counts = np.unique(postings.view(np.int64), return_counts=True)
        is_frequent = counts >= _MIN_SLICE_FREQUENCY
        documents = to_struct_list(
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            n_shingles=sizes,
            digest=to_binary_array(digests, np.arange(len(batch) + 1)),
        )
        frequent = to_struct_list(
            shingle=shingles[is_frequent], count=counts[is_frequent]
        )
        yield pa.record_batch({"documents": documents, "frequent": frequent})


def _find_frequent_shingles(stats_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles frequent enough to cause bucket skew, and their counts."""
    threshold_df = stats_df.selectExpr("inline(documents)").select(
        F.sum("n_shingles") / FREQUENT_ONE_IN
    )
    counts_df = (
        stats_df.selectExpr("inline(frequent)")
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
    )
    frequent = counts_df.filter(F.col("n") > threshold_df.scalar()).toArrow()
    return frequent["shingle"].to_numpy().astype(np.uint64), frequent["n"].to_numpy()


def _build_shingle_table(
    buckets: np.ndarray, set_ids: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    return pa.table({"bucket": buckets, "set_id": set_ids, "shingle": shingles})


def _bucket_shingles(
    batches: Batches, words: int, frequent: tuple, n_buckets: int
) -> Iterator[pa.Table]:
    """Hash-partition shingles into buckets, salting frequent ones with their set ID."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingles, sizes = _compute_shingles(batch["text"], words)
        set_ids = np.repeat(batch["set_id"].to_numpy(), sizes)
        needs_salt = pc.is_in(shingles, pa.array(frequent[0])).to_numpy(
            zero_copy_only=False
        )
        yield _build_shingle_table(
            (shingles + set_ids.view(np.uint64) * needs_salt) % n_buckets,
            set_ids,
            shingles,
        )


def _route_shared_shingles(
    batches: Batches, frequent: tuple, n_buckets: int
) -> Iterator[pa.Table]:
    """Rank each bucket's shared shingles by frequency and re-bucket them by set ID."""
    for bucket in each_bucket(batches):
        set_ids, shingles = (
            column.to_numpy() for column in pa.concat_tables(bucket.portions).columns
        )
        order = np.argsort(shingles)
        frequency = np.empty(len(shingles), np.int64)
        lengths = run_lengths(run_starts(shingles[order]), len(order))
        frequency[order] = np.repeat(lengths, lengths)
        frequent_indices = (
            pc.index_in(shingles, pa.array(frequent[0])).fill_null(-1).to_numpy()
        )
        frequency[frequent_indices >= 0] = frequent[1][
            frequent_indices[frequent_indices >= 0]
        ]
        shared_rows = (frequency > 1).nonzero()[0]
        shared_rows = shared_rows[np.argsort(set_ids[shared_rows], kind="stable")]
        ranks = (np.log2(frequency[shared_rows]) * RANK_SCALE + 0.5).astype(np.uint64)
        yield _build_shingle_table(
            set_ids[shared_rows] % n_buckets,
            set_ids[shared_rows],
            ranks << HASH_BITS | shingles[shared_rows],
        )


def _emit_set_sizes(batches: Batches, n_buckets: int) -> Iterator[pa.Table]:
    """Emit each set's size in the ``shingle`` column. It has no rank bits, so it sorts first."""
    for batch in batches:
        set_ids, sizes = (column.to_numpy() for column in batch.columns)
        yield _build_shingle_table(set_ids % n_buckets, set_ids, sizes.view(np.uint64))


@releasing_memory
def _assemble_sets(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    for bucket in each_bucket(batches):
        records = pa.concat_tables(bucket.portions)
        encoded_ids = records["set_id"].combine_chunks().dictionary_encode()
        set_indices = encoded_ids.indices.to_numpy()
        values = records["shingle"].to_numpy().view(np.int64)
        is_size = values >> HASH_BITS == 0
        sizes = values[is_size][np.argsort(set_indices[is_size])]
        n_shared = np.bincount(set_indices) - 1
        is_candidate = 100 * n_shared >= np.maximum(percent * sizes, 1)
        mask = is_candidate[set_indices] & ~is_size
        sorted_shingles = values[mask][np.lexsort((values[mask], set_indices[mask]))]
        shared = pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared[is_candidate]).astype(np.int32), sorted_shingles
        )
        set_ids = encoded_ids.dictionary.filter(is_candidate)
        yield pa.record_batch(
            {"set_id": set_ids, "size": sizes[is_candidate], "shared": shared}
        )
