"""Document scoring with an n-gram language model whose size scales with the corpus.

The model retains every observed n-gram and uses interpolated absolute discounting (Ney et al.,
1994) down to add-one unigram probabilities. It is stored as an Elias-Fano trie in bounded-size
shards, so no machine loads the full model. Each block of documents sends a lookup request per
distinct n-gram to the owning shard and receives a few quantised bytes in response.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.llm.arrays import lengths_to_offsets, factorize_rows, concat_ranges
from exdate.llm.buckets import choose_bucket_count
from exdate.llm.frames import materialize
from exdate.llm.parcels import (
    Batches,
    shuffle_payloads,
    each_bucket,
    pack,
    reduce_chunks,
    build_payloads,
    unpack,
)
from exdate.llm.trie_shards import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    HotContexts,
    NGrams,
    Shard,
    extend_context_hash,
    smooth_ngrams,
    empty_lookup_result,
    write_shard,
)
from exdate.llm.vocabulary import (
    Corpus,
    Vocabulary,
    count_words,
    encode,
    order_responses,
    build_responses,
    tokenize,
    tag_requests,
)
from exdate.session import resolve_output_folder, register_module_by_value
from exdate.sources.filesystem import Folder

register_module_by_value(__name__)

TOKENS_PER_SHARD = 1_200_000
# A hot context covers more than 1/N of the tokens, so there are fewer than N per context length.
HOT_CONTEXT_DIVISOR = 1 << 20
# Documents are scored in up to this many sequential waves to bound the size of the shuffle files.
WAVES = 3

_CONTEXT_COLUMNS = ["key", "parent", "length", "total"]
_SHARD_SCHEMA = (
    "bucket BIGINT, file BINARY, contexts ARRAY<BIGINT>, subtrees ARRAY<BIGINT>"
)
_SCORES_SCHEMA = (
    "doc_id BIGINT, learned BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, "
    "score DOUBLE"
)


@dataclass(frozen=True)
class ShardLayout:
    """Trie metadata that a task needs to build a shard or route an n-gram to its shard."""

    folder: str
    discounts: tuple[float, ...]
    n_shards: int
    crowded: HotContexts

    @property
    def order(self) -> int:
        """The number of tokens in the longest n-grams."""
        return len(self.discounts) + 1


@dataclass(frozen=True)
class NgramModel:
    """A vocabulary, each shard's ``file``, and the smoothed hot-context values (``top``)."""

    vocabulary: Vocabulary
    layout: ShardLayout
    shards: DataFrame
    top: np.ndarray


def fit_ngram_model(
    documents: DataFrame,
    discounts: Sequence[float] = (0.8, 0.9),
    out_dir: str | None = None,
) -> NgramModel:
    """Fit a model on each document's full ``text`` and write the trie shards to ``out_dir``.

    ``discounts`` gives the absolute discount for bigrams, trigrams and so on, so its length sets
    the model order. Tokenization and edge cases match ``score_documents``; duplicate rows are
    counted each time. Empty input yields an empty vocabulary and a score of 0 for every text.
    """
    return _fit(tokenize(documents, "true"), discounts, out_dir)[0]


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return the log10 probability (``score``) and ``perplexity`` of each full ``text``.

    Tokens are whitespace-separated words with A-Z lowercased, plus one end token. A null or blank
    text has only the end token. Contexts never cross document boundaries. ``base_score`` is the
    add-one unigram score, and ``n_known`` is how many of the ``n_tokens`` are in the vocabulary.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Other
    columns are dropped. Memory scales with the longest text. Scores do not depend on partitioning.
    """
    return _score_corpus(
        encode(tokenize(documents, "false"), model.vocabulary), model
    ).drop("learned")


def fit_and_score(
    documents: DataFrame,
    train_condition: str,
    discounts: Sequence[float] = (0.8, 0.9),
    out_dir: str | None = None,
) -> tuple[NgramModel, DataFrame]:
    """Fit on the documents matching the SQL predicate ``train_condition``, then score all rows.

    Equivalent to ``fit_ngram_model`` followed by ``score_documents``, but reads the texts only
    once. The ``learned`` column flags the training rows.
    """
    model, encoded = _fit(tokenize(documents, train_condition), discounts, out_dir)
    return model, _score_corpus(encoded, model)


class _Block:
    """Array view of the tables in an encoded block."""

    def __init__(self, documents: pa.Table, tokens: pa.Table, words: pa.Table) -> None:
        self.documents = documents
        self.tokens = tokens["word"].to_numpy().view(np.int64)
        self.lengths = documents["n_tokens"].to_numpy()
        self.ids = words["id"].to_numpy()
        self.counts = words["count"].to_numpy()

    def grams(self, order: int) -> list[np.ndarray]:
        """Return n-gram columns with each token in second position, padded with end tokens."""
        ngrams = [np.roll(self.tokens, 1), self.tokens]
        ends = np.cumsum(self.lengths) - 1
        while len(ngrams) < order:
            ngrams.append(np.roll(ngrams[-1], -1))
            ngrams[-1][ends] = self.tokens[ends]
        return ngrams[:order]

    def learned_grams(self, order: int) -> list[np.ndarray]:
        train_mask = np.repeat(self.documents["learned"].to_numpy(), self.lengths)
        return [words[train_mask] for words in self.grams(order)]

    def routed(self, ngrams: NGrams, layout: ShardLayout) -> _RoutedNgrams:
        keys, contexts = layout.crowded.trace(self.ids, ngrams)
        shard_ids = ((keys >> 32) * layout.n_shards >> 32).view(np.int64)
        return _RoutedNgrams(shard_ids, contexts, *factorize_rows([shard_ids, *ngrams]))

    def records(self, ngrams: NGrams, routed: _RoutedNgrams) -> pa.Table:
        """Return the distinct n-grams as word ids, with the target shard in ``bucket``."""
        # 32-bit ids are faster to gather, and downcasting here avoids a cast per payload.
        downcast_ids = self.ids if self.ids.max() >> 32 else self.ids.astype(np.uint32)
        ids = [downcast_ids.take(words.take(routed.distinct)) for words in ngrams]
        return _ngrams_to_table(ids, bucket=routed.shards.take(routed.distinct))


class _RoutedNgrams(NamedTuple):
    """Each n-gram's shard and hot contexts, plus the distinct rows and their inverse index."""

    shards: np.ndarray
    contexts: list[np.ndarray]
    distinct: np.ndarray
    ranks: np.ndarray


def _read_blocks(batches: Batches) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        for block_id, *payloads in zip(*batch.columns, strict=True):
            yield block_id.as_py(), _Block(
                *(unpack(payload.as_buffer()) for payload in payloads)
            )


def _ngrams_to_table(ngrams: NGrams, **extra_columns: np.ndarray) -> pa.Table:
    return pa.table(
        {f"word{n}": words for n, words in enumerate(ngrams)} | extra_columns
    )


def _table_to_ngrams(records: pa.Table) -> NGrams:
    return [
        records[name].to_numpy()
        for name in records.column_names
        if name.startswith("word")
    ]


def _fit(
    tokenized: Corpus, discounts: Sequence[float], out_dir: str | None
) -> tuple[NgramModel, Corpus]:
    if not discounts or not all(0 < discount < 1 for discount in discounts):
        raise ValueError(
            "give a discount between 0 and 1 for every order above the first"
        )
    vocabulary = count_words(tokenized)
    corpus = encode(tokenized, vocabulary)
    spark = tokenized.blocks.sparkSession
    folder = Folder(spark, resolve_output_folder(spark, out_dir))
    folder.create()
    hot_contexts = _find_hot_contexts(corpus, len(discounts), vocabulary.n_tokens)
    n_shards = choose_bucket_count(corpus.blocks, vocabulary.n_tokens, TOKENS_PER_SHARD)
    layout = ShardLayout(folder.uri(), tuple(discounts), n_shards, hot_contexts)
    shards_df = _build_shards(corpus, layout)
    partial_counts_df = shards_df.selectExpr("inline(arrays_zip(contexts, subtrees))")
    subtrees = partial_counts_df.groupBy("contexts").sum("subtrees").toArrow().columns
    top = hot_contexts.smoothed(
        np.bincount(*subtrees, minlength=len(hot_contexts.keys)), discounts
    )
    return (
        NgramModel(vocabulary, layout, shards_df.select("bucket", "file"), top),
        corpus,
    )


def _find_hot_contexts(corpus: Corpus, longest: int, n_tokens: int) -> HotContexts:
    """Find contexts frequent enough to skew a shard, pruning those with an infrequent word."""
    threshold = max(TOKENS_PER_SHARD // 16, n_tokens // HOT_CONTEXT_DIVISOR)
    n_buckets = choose_bucket_count(corpus.blocks, n_tokens, 8 * TOKENS_PER_SHARD)

    def count_candidates(batches: Batches) -> Iterator[pa.Table]:
        for _, block in _read_blocks(batches):
            ngrams, is_frequent = block.learned_grams(longest), block.counts > threshold
            for length in range(1, longest + 1):
                frequent_rows = is_frequent[ngrams[length - 1]].nonzero()
                ngrams = [words[frequent_rows] for words in ngrams]
                rows, inverse = factorize_rows(ngrams[:length])
                keys = np.zeros(len(rows), np.uint64)
                for words in ngrams[:length]:
                    parents = keys
                    keys = extend_context_hash(keys, block.ids[words[rows]])
                columns = [
                    keys,
                    parents,
                    np.full_like(rows, length),
                    np.bincount(inverse),
                ]
                yield pa.table(columns, _CONTEXT_COLUMNS).append_column(
                    "bucket", [keys % n_buckets]
                )

    def sum_counts(contexts: pa.Table) -> pa.Table:
        totals = contexts.group_by(_CONTEXT_COLUMNS[:-1], use_threads=False).aggregate(
            [("total", "sum")]
        )
        return totals.rename_columns({"total_sum": "total"}).select(_CONTEXT_COLUMNS)

    def filter_hot(batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches):
            contexts = reduce_chunks(bucket.portions, sum_counts)
            contexts = contexts.filter(contexts["total"].to_numpy() > threshold)
            yield pa.record_batch(
                [c.to_numpy().view(np.int64) for c in contexts.columns],
                _CONTEXT_COLUMNS,
            )

    counts_df = shuffle_payloads(
        build_payloads(corpus.blocks, count_candidates, n_buckets), n_buckets
    )
    hot_contexts = counts_df.mapInArrow(
        filter_hot, ", ".join(f"{name} BIGINT" for name in _CONTEXT_COLUMNS)
    ).toArrow()
    hot_contexts = hot_contexts.take(
        np.argsort(hot_contexts["key"].to_numpy().view(np.uint64))
    )
    keys, parents, lengths, totals = (
        column.to_numpy() for column in hot_contexts.columns
    )
    return HotContexts(keys.view(np.uint64), parents.view(np.uint64), lengths, totals)


def _build_shards(corpus: Corpus, layout: ShardLayout) -> DataFrame:
    """Count the n-grams, pre-aggregating within each block, and write the shards."""

    def count_block_ngrams(batches: Batches) -> Iterator[pa.Table]:
        for _, block in _read_blocks(batches):
            ngrams = block.learned_grams(layout.order)
            routed = block.routed(ngrams, layout)
            counts = np.bincount(routed.ranks).view(np.uint64)
            yield block.records(ngrams, routed).append_column("count", [counts])

    def write_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches):
            aggregated = reduce_chunks(bucket.portions, _sum_ngram_counts)
            counts = aggregated["count"].to_numpy().view(np.int64)
            levels, subtrees = smooth_ngrams(
                _table_to_ngrams(aggregated), counts, layout.discounts, layout.crowded
            )
            yield pa.record_batch(
                {
                    "bucket": [bucket.number],
                    "file": [
                        pack(pa.table({"name": [write_shard(layout.folder, levels)]}))
                    ],
                    "contexts": [subtrees.nonzero()[0]],
                    "subtrees": [subtrees[subtrees > 0]],
                }
            )

    counts_df = shuffle_payloads(
        build_payloads(corpus.blocks, count_block_ngrams, layout.n_shards),
        layout.n_shards,
    )
    return materialize(counts_df.mapInArrow(write_shards, _SHARD_SCHEMA))


def _sum_ngram_counts(records: pa.Table) -> pa.Table:
    ngrams = _table_to_ngrams(records)
    rows, inverse = factorize_rows(ngrams)
    counts = np.bincount(inverse, records["count"].to_numpy()).astype(np.uint64)
    return _ngrams_to_table([words[rows] for words in ngrams], count=counts)


def _score_corpus(corpus: Corpus, model: NgramModel) -> DataFrame:
    layout = model.layout
    vocabulary = model.vocabulary
    outcomes = vocabulary.n_tokens + vocabulary.n_words + 1
    interpolate = partial(
        _interpolate_scores, layout=layout, top=model.top, outcomes=outcomes
    )
    parallelism = corpus.blocks.sparkSession.sparkContext.defaultParallelism
    n_waves = min(WAVES, math.ceil(corpus.n_blocks / parallelism))
    blocks_per_wave = math.ceil(corpus.n_blocks / n_waves)

    def score_wave(wave: int) -> DataFrame:
        blocks_df = corpus.blocks.filter(f"bucket % {n_waves} = {wave}")
        blocks_df = blocks_df.withColumn("bucket", F.expr(f"bucket DIV {n_waves}"))
        requests_df = build_payloads(
            blocks_df, partial(_build_lookup_requests, layout=layout), layout.n_shards
        )
        shuffled_df = shuffle_payloads(requests_df, layout.n_shards, model.shards)
        responses_df = build_payloads(
            shuffled_df, partial(_serve_lookup_requests, layout=layout), blocks_per_wave
        )
        return materialize(
            shuffle_payloads(responses_df, blocks_per_wave, blocks_df).mapInArrow(
                interpolate, _SCORES_SCHEMA
            )
        )

    scores_df = reduce(DataFrame.union, map(score_wave, range(n_waves)))
    return scores_df.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _build_lookup_requests(batches: Batches, layout: ShardLayout) -> Iterator[pa.Table]:
    for block_id, block in _read_blocks(batches):
        ngrams = block.grams(layout.order)
        yield tag_requests(
            block.records(ngrams, block.routed(ngrams, layout)), block_id
        )


def _serve_lookup_requests(batches: Batches, layout: ShardLayout) -> Iterator[pa.Table]:
    for bucket in each_bucket(batches):
        shard = (
            Shard(layout.folder, bucket.holds[0]["name"][0].as_py())
            if bucket.holds
            else None
        )
        for requests in bucket.portions:
            codes = (
                shard.look_up(_table_to_ngrams(requests))
                if shard
                else empty_lookup_result(len(requests), layout.order)
            )
            dtype = pa.binary(codes[0].size)
            buffers = [None, pa.py_buffer(codes)]
            yield build_responses(
                requests, {"codes": pa.Array.from_buffers(dtype, len(codes), buffers)}
            )


def _interpolate_scores(
    batches: Batches, layout: ShardLayout, top: np.ndarray, outcomes: int
) -> Iterator[pa.RecordBatch]:
    """Interpolate token probabilities across n-gram orders and sum their logs per document."""
    for bucket in each_bucket(batches):
        block = _Block(*bucket.holds)
        responses = order_responses(bucket.portions)
        routed = block.routed(block.grams(layout.order), layout)
        codes_buffer = responses["codes"].chunk(0).take(routed.ranks).buffers()[1]
        codes = np.frombuffer(codes_buffer, np.uint8).reshape(len(block.tokens), -1, 2)
        discounted_probs, backoffs = codes.T.copy()
        for n, context_indices in enumerate(routed.contexts):
            hot_rows = (context_indices >= 0).nonzero()[0]
            hot_probs, backoffs[n][hot_rows] = top.take(
                context_indices[hot_rows], axis=1
            )
            if n:
                discounted_probs[n - 1][hot_rows] = hot_probs

        unigram_probs = (block.counts + 1) / outcomes
        probabilities = unigram_probs.take(block.tokens)
        for n in range(layout.order - 1):
            # The n-gram ending at a token is stored n positions earlier, if within the document.
            discounted = np.roll(discounted_probs[n], n)
            backoff = np.roll(backoffs[n], n)
            leading_positions = concat_ranges(
                lengths_to_offsets(block.lengths)[:-1], np.minimum(block.lengths, n)
            )
            discounted[leading_positions], backoff[leading_positions] = (
                IMPOSSIBLE,
                CERTAIN,
            )
            probabilities = (
                PROBABILITIES.take(discounted)
                + PROBABILITIES.take(backoff) * probabilities
            )
        sum_by_document = partial(
            np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
        )
        in_vocabulary = (block.counts > 0).take(block.tokens)
        yield from (
            block.documents.append_column(
                "n_known", [sum_by_document(in_vocabulary, dtype=np.int64)]
            )
            .append_column(
                "base_score",
                [sum_by_document(np.log10(unigram_probs).take(block.tokens))],
            )
            .append_column("score", [sum_by_document(np.log10(probabilities))])
            .to_batches()
        )
