"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

The corpus and target are each modelled as a distribution over hashed word n-grams. A document's
weight is its log-likelihood ratio under the two. Taking the top weights after adding Gumbel noise
samples documents without replacement, in proportion to the likelihood ratio.

Weights are integers in thousandths of a nat, so sums are order-independent. Texts are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    segment_sums,
)
from exdate.llm.feature_hashing import MAX_CACHED_WORD_BYTES, NgramHashCache
from exdate.llm.frames import materialize, broadcast_with_code, unpack_row
from exdate.llm.words import ALPHANUMERIC, dictionary_encode_words, split_words
from exdate.operators.skew import with_global_rank
from exdate.session import register_module_by_value

register_module_by_value(__name__)

SCALE = 1000

_SLICE_BYTES = 2 << 20
_MIN_COUNT_PER_SLICE = 4


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) for n-grams of up to ``longest`` words."""

    head: Broadcast[NgramHashCache]
    longest: int
    gains: np.ndarray


def fit_importance_model(
    corpus: DataFrame,
    target: DataFrame,
    longest: int = 3,
    n_buckets: int = 10_000,
    head_size: int = 32_768,
) -> ImportanceModel:
    """Fit a model from exact bucket counts of both inputs' ``text`` n-grams, with add-one smoothing.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lowercased.
    Null text has no words, duplicate rows are each counted, and either input may be empty. The
    broadcast hash cache holds at most ``head_size`` frequent words and as many bigrams; its size
    does not affect the result.
    """
    hash_cache = broadcast_with_code(
        corpus, _build_hash_cache(corpus, head_size, n_buckets)
    )
    corpus_counts, target_counts = (
        _count_ngrams_per_bucket(df, hash_cache, longest) + 1 for df in (corpus, target)
    )
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    log_ratios = np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    return ImportanceModel(hash_cache, longest, log_ratios)


def add_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and the total feature ``weight`` of each full ``text``.

    All three are 0 for null or blank text. Each row is scored independently, and existing columns
    with these names are overwritten.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        words, n_words = _tokenize(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for buckets, counts in model.head.value.buckets(words, n_words, model.longest):
            n_features += counts
            weights += segment_sums(model.gains[buckets], counts)
        totals = {"n_words": n_words, "n_features": n_features, "weight": weights}
        return pa.record_batch(totals).to_struct_array()

    @F.arrow_udf("n_words BIGINT, n_features BIGINT, weight BIGINT")
    def compute_weights_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays([compute_weights(batch["text"]) for batch in batches])

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    totals = compute_weights_udf.asNondeterministic()(F.expr("binary(text)"))
    return unpack_row(
        documents.select(F.expr("struct(*) AS row"), totals.alias("totals")),
        n_words="totals.n_words",
        n_features="totals.n_features",
        weight="totals.weight",
    )


def sample_by_importance(
    weighted_df: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to each row, and a 1-based ``rank`` to the top ``percent``.

    Only documents with at least ``min_words`` words are sampled or count towards the sample size;
    unsampled rows have a null rank. Ties are broken by ascending ``doc_id``, nulls last. The noise
    is a hash of ``seed`` and ``doc_id`` (empty if null), so results are deterministic; duplicate
    rows get consecutive ranks. Existing ``score`` and ``rank`` columns are overwritten. All columns
    pass through the sort, so drop the text first if only IDs are needed.
    """
    digest = f"sha2(concat('{seed}:', nvl(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    scored_df = materialize(
        weighted_df.selectExpr(
            "struct(*) AS row",
            f"n_words >= {min_words} AS eligible",
            f"weight + floor(-{SCALE} * ln(-ln({uniform}))) AS score",
        )
    )
    sample_size = percent * scored_df.filter("eligible").count() // 100
    sort_order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("row.doc_id")]
    return unpack_row(
        with_global_rank(scored_df, sort_order),
        score="score",
        rank=f"if(rank <= {sample_size}L, rank, NULL)",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _build_hash_cache(
    corpus: DataFrame, cache_size: int, n_buckets: int
) -> NgramHashCache:
    """Build a hash cache of the corpus's top words and bigrams among those frequent in a slice."""
    counts_df = materialize(
        corpus.selectExpr("binary(text) AS text")
        .mapInArrow(_find_frequent_ngrams, "first BINARY, second BINARY, count BIGINT")
        .groupBy("first", "second")
        .agg(F.sum("count").alias("count"))
    )
    sort_order = [F.desc("count"), F.asc("first"), F.asc("second")]
    words, bigrams = (
        with_global_rank(counts_df.filter(predicate), sort_order)
        .filter(f"rank <= {cache_size}")
        .drop("count", "rank")
        .collect()
        for predicate in ("second IS NULL", "second IS NOT NULL")
    )
    return NgramHashCache.of(
        [bytes(row.first) for row in words],
        [(bytes(row.first), bytes(row.second)) for row in bigrams],
        n_buckets,
    )


def _find_frequent_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield counts of each slice's frequent words (with a null ``second``) and bigrams."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words, n_words = _tokenize(batch["text"])
        word_ids, vocabulary = dictionary_encode_words(words)
        counts = np.bincount(word_ids)
        is_cacheable = pc.binary_length(vocabulary).to_numpy() <= MAX_CACHED_WORD_BYTES
        is_frequent = is_cacheable & (counts >= _MIN_COUNT_PER_SLICE)
        first = vocabulary.filter(is_frequent)
        second = pa.nulls(is_frequent.sum(), pa.binary())
        yield pa.record_batch(
            {"first": first, "second": second, "count": counts[is_frequent]}
        )

        bigram_starts = concat_ranges(
            lengths_to_offsets(n_words)[:-1], np.maximum(n_words - 1, 0)
        )
        left_ids = word_ids[bigram_starts]
        right_ids = word_ids[bigram_starts + 1]
        bigram_keys = (left_ids << 32 | right_ids)[
            is_frequent[left_ids] & is_frequent[right_ids]
        ]
        bigrams, counts = np.unique(bigram_keys, return_counts=True)
        is_frequent = counts >= _MIN_COUNT_PER_SLICE
        first, second = map(vocabulary.take, np.divmod(bigrams[is_frequent], 1 << 32))
        yield pa.record_batch(
            {"first": first, "second": second, "count": counts[is_frequent]}
        )


def _count_ngrams_per_bucket(
    documents: DataFrame, hash_cache: Broadcast[NgramHashCache], longest: int
) -> np.ndarray:
    """Count n-grams per hash bucket, pre-aggregating to one count per bucket in each task."""
    n_buckets = hash_cache.value.n_buckets

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for buckets, _ in hash_cache.value.buckets(
                *_tokenize(batch["text"]), longest
            ):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": counts.nonzero()[0], "count": counts[counts > 0]}
        )

    texts_df = documents.selectExpr("binary(text) AS text")
    counts_df = (
        texts_df.mapInArrow(count_partition, "bucket BIGINT, count BIGINT")
        .groupBy("bucket")
        .sum("count")
    )
    totals = np.zeros(n_buckets, np.int64)
    for bucket, total in counts_df.collect():
        totals[bucket] = total
    return totals
