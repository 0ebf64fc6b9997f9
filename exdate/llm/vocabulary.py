"""Build an exact vocabulary for a corpus of any size and encode documents as word ids.

Documents are grouped into blocks, each with its own dictionary of distinct words. Only these
dictionaries are shuffled to the vocabulary buckets, so a word costs one record per block
regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from exdate.llm.arrays import factorize_rows, slice_batches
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
from exdate.llm.words import dictionary_encode_words, split_words, hash_words
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# End-of-document token. Words are never empty, so it cannot collide with a real word.
END = b""

BLOCK_BYTES = 4 << 20
WORDS_PER_BUCKET = 1_000_000

_BLOCK_SCHEMA = "documents BINARY, tokens BINARY, words BINARY"
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.uint64()})


@dataclass(frozen=True)
class Corpus:
    """A tokenized corpus: one row per block, with a ``bucket`` id and three serialized tables.

    ``bucket`` is less than ``n_blocks``. ``documents`` has ``doc_id``, ``learned`` and
    ``n_tokens``, and ``tokens`` holds indices into ``words``. Before encoding, ``words`` holds each
    word's text and its count in the block's training (``learned``) documents. After encoding, it
    holds the vocabulary ``id`` and ``count``. ``n_entries`` is the total number of ``words`` rows
    across all blocks.
    """

    blocks: DataFrame
    n_blocks: int
    n_entries: int


@dataclass(frozen=True)
class Vocabulary:
    """Serialized ``words`` and counts for each ``bucket``, sorted by descending frequency.

    Ids are assigned round-robin across buckets, so frequent words get small ids without a global
    sort. Id 0 is reserved for out-of-vocabulary words.
    """

    buckets: DataFrame
    n_buckets: int
    n_words: int
    n_tokens: int


def tokenize(documents: DataFrame, train_condition: str) -> Corpus:
    """Split each ``text`` on whitespace, lowercase ASCII letters and append the ``END`` token."""
    blocks = materialize(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"({train_condition}) IS TRUE AS learned",
            "binary(text) AS text",
        )
        .mapInArrow(
            _tokenize_blocks, f"place BIGINT, n_entries BIGINT, {_BLOCK_SCHEMA}"
        )
        .selectExpr("*", "spark_partition_id() AS part")
    )
    n_partitions, blocks_per_partition, n_entries = blocks.selectExpr(
        "nvl(max(part), 0) + 1", "nvl(max(place), 0) + 1", "nvl(sum(n_entries), 0)"
    ).first()
    bucket_expr = f"place * {n_partitions} + part AS bucket"
    indexed_blocks = blocks.selectExpr(bucket_expr, "documents", "tokens", "words")
    return Corpus(indexed_blocks, n_partitions * blocks_per_partition, n_entries)


def count_words(corpus: Corpus) -> Vocabulary:
    """Build a vocabulary with the exact count of every token in the training documents."""
    n_buckets = choose_bucket_count(corpus.blocks, corpus.n_entries, WORDS_PER_BUCKET)

    def emit_partial_counts(batches: Batches) -> Iterator[pa.Table]:
        for _, words in _bucket_words(batches, n_buckets):
            yield words.filter(words["count"].to_numpy() > 0)

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches):
            words = reduce_chunks(bucket.portions, _sum_word_counts)
            words = words.sort_by([("count", "descending"), ("word", "ascending")])
            sizes = {
                "n_words": [len(words)],
                "n_tokens": [pc.sum(words["count"]).as_py()],
            }
            yield pa.record_batch(
                {"bucket": [bucket.number], "words": [pack(words)], **sizes}
            )

    partial_counts = shuffle_payloads(
        build_payloads(
            corpus.blocks.select("bucket", "words"), emit_partial_counts, n_buckets
        ),
        n_buckets,
    )
    buckets = materialize(
        partial_counts.mapInArrow(
            merge_counts, "bucket BIGINT, words BINARY, n_words BIGINT, n_tokens BIGINT"
        )
    )
    totals = buckets.selectExpr("nvl(sum(n_words), 0)", "nvl(sum(n_tokens), 0)").first()
    return Vocabulary(buckets.select("bucket", "words"), n_buckets, *totals)


def encode(corpus: Corpus, vocabulary: Vocabulary) -> Corpus:
    """Replace each block's words with their vocabulary ids and counts, sorted by id."""
    n_buckets = vocabulary.n_buckets
    n_blocks = corpus.n_blocks

    def build_requests(batches: Batches) -> Iterator[pa.Table]:
        for block_id, words in _bucket_words(batches, n_buckets):
            yield tag_requests(words.drop_columns("count"), block_id)

    def look_up_words(batches: Batches) -> Iterator[pa.Table]:
        for bucket in each_bucket(batches):
            (entries,) = bucket.holds or [_WORD_COUNT_SCHEMA.empty_table()]
            ids = pa.array(
                np.arange(len(entries), dtype=np.uint64) * n_buckets + bucket.number + 1
            )
            for chunk in bucket.portions:
                indices = pc.index_in(chunk["word"], entries["word"])
                results = {
                    "id": pc.take(ids, indices),
                    "count": entries["count"].take(indices),
                }
                yield build_responses(
                    chunk,
                    {name: values.fill_null(0) for name, values in results.items()},
                )

    requests = build_payloads(
        corpus.blocks.select("bucket", "words"), build_requests, n_buckets
    )
    responses = build_payloads(
        shuffle_payloads(requests, n_buckets, vocabulary.buckets),
        look_up_words,
        n_blocks,
    )
    blocks = shuffle_payloads(responses, n_blocks, corpus.blocks.drop("words"))
    encoded = materialize(
        blocks.mapInArrow(_remap_token_ids, f"bucket BIGINT, {_BLOCK_SCHEMA}")
    )
    return Corpus(encoded, n_blocks, corpus.n_entries)


def tag_requests(requests: pa.Table, block_id: int) -> pa.Table:
    """Tag each lookup request with its block id and position so its response can be routed back."""
    positions = np.arange(len(requests), dtype=np.int32)
    tagged = requests.append_column("block", [np.full_like(positions, block_id)])
    return tagged.append_column("place", [positions])


def build_responses(requests: pa.Table, results: dict) -> pa.Table:
    """Build one response per request, keyed by the requesting block and position."""
    return pa.table(
        {"bucket": requests["block"], "place": requests["place"], **results}
    )


def order_responses(chunks: Iterator[pa.Table]) -> pa.Table:
    """Concatenate a block's responses and restore the original request order."""
    responses = pa.concat_tables(chunks)
    order = np.empty(len(responses), np.int64)
    order[responses["place"].to_numpy()] = np.arange(len(responses))
    return responses.drop_columns("place").combine_chunks().take(order)


def _tokenize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(slice_batches(batches, "text", BLOCK_BYTES)):
        words, n_words = split_words(batch["text"], lower=True)
        indices, dictionary = dictionary_encode_words(words)
        tokens = np.insert(indices, np.cumsum(n_words), len(dictionary))
        dictionary = pa.concat_arrays([dictionary, pa.array([END])])
        train_mask = np.repeat(
            batch["learned"].to_numpy(zero_copy_only=False), n_words + 1
        )
        counts = np.bincount(tokens[train_mask], minlength=len(dictionary))
        documents = pa.table(batch.drop_columns("text")).append_column(
            "n_tokens", [n_words + 1]
        )
        tables = _pack_block(
            documents, tokens, pa.table([dictionary, counts], schema=_WORD_COUNT_SCHEMA)
        )
        yield pa.record_batch(
            {"place": [block_index], "n_entries": [len(dictionary)], **tables}
        )


def _pack_block(
    documents: pa.Table, tokens: np.ndarray, words: pa.Table
) -> dict[str, list[bytes]]:
    tokens = pa.table({"word": tokens.astype(np.uint32)})
    return {
        "documents": [pack(documents)],
        "tokens": [pack(tokens)],
        "words": [pack(words)],
    }


def _bucket_words(batches: Batches, n_buckets: int) -> Iterator[tuple[int, pa.Table]]:
    """Yield each block's id and words, assigning each word a ``bucket`` by hash."""
    for batch in batches:
        for block_id, payload in zip(
            batch["bucket"].to_pylist(), batch["words"], strict=True
        ):
            words = unpack(payload.as_buffer())
            hashes = hash_words(words["word"].combine_chunks())
            yield block_id, words.append_column("bucket", [hashes % n_buckets])


def _sum_word_counts(words: pa.Table) -> pa.Table:
    totals = words.group_by("word", use_threads=False).aggregate([("count", "sum")])
    return pa.table([totals["word"], totals["count_sum"]], schema=_WORD_COUNT_SCHEMA)


def _remap_token_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in each_bucket(batches):
        documents, tokens = block.holds
        words = order_responses(block.portions)
        unique_indices, inverse = factorize_rows([words["id"].to_numpy()])
        tables = _pack_block(
            documents, inverse[tokens["word"].to_numpy()], words.take(unique_indices)
        )
        yield pa.record_batch({"bucket": [block.number], **tables})
