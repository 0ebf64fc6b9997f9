"""Partitioning, storage and lookup for the shards of a smoothed n-gram trie.

Each shard holds complete subtrees, so it can smooth them independently. A context too frequent for
one shard is *hot*: its successors are spread across all shards, which each receive its total count.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from exdate.llm.arrays import mix64, segment_sums
from exdate.llm.elias_fano import TrieLevel, trie_nodes
from exdate.session import register_module_by_value
from exdate.sources.folders import connect

register_module_by_value(__name__)

# Codebook mapping each byte to a probability. Resolution is finest near 1 and extends to 2^-48.
_MIN_LOG2_PROB = -48
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(2 ** (_MIN_LOG2_PROB * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0)

# Small enough for a lookup's arrays to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 14

NGrams = Sequence[np.ndarray]


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantize each positive probability to the nearest one-byte code."""
    scaled_log_probs = np.clip(np.log2(probabilities) / _MIN_LOG2_PROB, 0, 1)
    return np.rint(np.sqrt(scaled_log_probs) * (IMPOSSIBLE - 1)).astype(np.uint8)


def extend_context_hash(keys: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one word. The empty context hashes to 0."""
    return mix64(keys + words + np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class HotContexts:
    """Hot contexts at the top of the trie and their occurrence counts, sorted by ``keys``."""

    keys: np.ndarray
    parent_keys: np.ndarray
    lengths: np.ndarray
    totals: np.ndarray

    def smoothed(
        self, subtree_counts: np.ndarray, discounts: Sequence[float]
    ) -> np.ndarray:
        """Return quantized probability and backoff rows, given each context's subtree count."""
        has_parent = self.lengths > 1
        discount = np.array([0, *discounts])
        parents = np.searchsorted(self.keys, self.parent_keys[has_parent])
        probs = np.ones(len(self.keys))
        probs[has_parent] = (self.totals - discount[self.lengths - 1])[
            has_parent
        ] / self.totals[parents]
        n_children = subtree_counts + np.bincount(parents, minlength=len(self.keys))
        return quantize_probabilities(
            np.array([probs, discount[self.lengths] * n_children / self.totals])
        )

    def trace(
        self, ids: np.ndarray, ngrams: NGrams
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each n-gram's subtree key and the index of each of its contexts (-1 if not hot).

        ``ngrams`` holds indices into ``ids``. A context can be hot only if all its words are.
        """
        word_keys = extend_context_hash(0, ids)
        word_hot_indices = self.places(word_keys)
        keys = word_keys.take(ngrams[0])
        hot_indices = [word_hot_indices.take(ngrams[0])]
        rows = (hot_indices[0] >= 0).nonzero()[0]
        for column in ngrams[1:]:
            words = column.take(rows)
            keys[rows] = extend_context_hash(keys.take(rows), ids.take(words))
            rows = rows.compress(word_hot_indices.take(words) >= 0)
            hot_indices.append(np.full(len(keys), -1, np.int32))
            hot_indices[-1][rows] = self.places(keys[rows])
            rows = rows[hot_indices[-1][rows] >= 0]
        return keys, hot_indices[:-1]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index among the hot contexts, or -1 if it is not hot."""
        return pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()


def smooth_ngrams(
    ngrams: NGrams,
    counts: np.ndarray,
    discounts: Sequence[float],
    hot_contexts: HotContexts,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Smooth sorted, distinct n-grams; return a row per level and subtree counts per hot context.

    ``shares`` stores each node's discounted probability given its context. ``backoffs`` stores the
    probability mass discounted from each context's successors, which weights the next lower order.
    """
    levels = []
    subtree_counts = np.zeros_like(hot_contexts.totals)
    parents = None
    keys = np.zeros(1, np.uint64)
    for (rows, n_children), words, discount in zip(
        trie_nodes(ngrams), ngrams, [None, *discounts], strict=True
    ):
        totals = np.add.reduceat(counts, rows)
        hot_indices = np.full(len(rows), -1)
        if len(levels) < len(discounts):
            keys = extend_context_hash(np.repeat(keys, n_children), words[rows])
            hot_indices = hot_contexts.places(keys)
        totals[hot_indices >= 0] = hot_contexts.totals[hot_indices[hot_indices >= 0]]
        probs = backoffs = np.zeros(0)
        if parents:
            parent_totals, parent_hot_indices = parents
            probs = (totals - discount) / np.repeat(parent_totals, n_children)
            backoffs = discount * n_children / parent_totals
            n_local_subtrees = segment_sums(
                (hot_indices < 0).astype(np.int64), n_children
            )
            subtree_counts[parent_hot_indices[parent_hot_indices >= 0]] = (
                n_local_subtrees[parent_hot_indices >= 0]
            )
        values = {
            "shares": quantize_probabilities(probs).tobytes(),
            "backoffs": quantize_probabilities(backoffs).tobytes(),
        }
        levels.append(TrieLevel.encode(n_children, words[rows]) | values)
        parents = totals, hot_indices
    return pa.RecordBatch.from_pylist(levels), subtree_counts


def write_shard(folder: str, levels: pa.RecordBatch) -> str:
    """Write the levels to an Arrow file and return its name, which is unique per attempt."""
    (filesystem, root), name = connect(folder), f"shard-{uuid.uuid4().hex}.arrow"
    with filesystem.open_output_stream(f"{root}/{name}") as stream:
        with pa.ipc.new_file(stream, levels.schema) as writer:
            writer.write(levels)
    return name


class Shard:
    """A stored shard, memory-mapped on a local filesystem and read fully into memory otherwise."""

    def __init__(self, folder: str, name: str) -> None:
        filesystem, root = connect(folder)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with open_file(f"{root}/{name}") as file:
            batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
        pointers, words, probs, backoffs = (
            [value.as_buffer() for value in column] for column in batch.columns
        )
        self._levels = list(map(TrieLevel, pointers, words))
        self._shares = [np.frombuffer(codes, np.uint8) for codes in probs[1:]]
        self._backoffs = [np.frombuffer(codes, np.uint8) for codes in backoffs[1:]]

    def look_up(self, ngrams: NGrams) -> np.ndarray:
        """Return the probability and context backoff codes for each n-gram word after the first."""
        codes = np.empty((len(ngrams[0]), len(ngrams) - 1, 2), np.uint8)
        for start in range(0, len(codes), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            first, *rest = (words[batch].view(np.int64) for words in ngrams)
            parents = self._levels[0].children(np.zeros_like(first), first)
            for n, words in enumerate(rest):
                nodes = self._levels[n + 1].children(parents, words)
                codes[batch, n, 0] = np.where(
                    nodes < 0, IMPOSSIBLE, self._shares[n].take(nodes)
                )
                codes[batch, n, 1] = np.where(
                    parents < 0, CERTAIN, self._backoffs[n].take(parents)
                )
                parents = nodes
        return codes


def empty_lookup_result(ngram_count: int, order: int) -> np.ndarray:
    """Return the ``Shard.look_up`` result for n-grams with no matching prefix in the shard."""
    return np.tile(np.uint8([IMPOSSIBLE, CERTAIN]), (ngram_count, order - 1, 1))
