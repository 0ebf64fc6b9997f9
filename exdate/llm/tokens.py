"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from exdate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    releasing_memory,
    slice_batches,
)
from exdate.session import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 500_000
# Latin-1 letters, whose normalization does not depend on adjacent letters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
# Detects tokenizers that merge across whitespace, preserve whitespace or are case-sensitive.
_PROBE_TEXT = "It's A plain, PLAIN word.\n\n  Tabs\tand 12 naïve cafés: yes?! x"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32 token IDs). Only a document's last chunk can be short. A null or empty
    text yields the single token ``eos_id``. Each row is a separate document regardless of its
    ``doc_id``, and other columns are dropped. The tokenizer file is read on the driver and sent
    to the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @releasing_memory
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or Encoder(Tokenizer.from_str(tokenizer_json))
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": chunk_lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id),
                        lengths_to_offsets(chunk_lengths),
                    ),
                }
            )

    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(text, '') AS text"
    ).mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class Encoder:
    """Tokenizer wrapper that caches token IDs per word when that does not change the output."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self._known: dict[str, bytes] = {}
        self._by_word = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offsets into them."""
        if self._by_word:
            return self._encode_words(texts)
        data, offsets = flatten_bytes(
            pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
        )
        return data.view("<u4"), offsets // 4

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        get_cached = self._known.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(word) or self._word_ids(word) for word in distinct_words],
            pa.binary(),
        )
        data, offsets = flatten_bytes(encoded.take(words.indices))
        return data.view("<u4"), offsets[word_lists.offsets.to_numpy()] // 4

    def _word_ids(self, word: str) -> bytes:
        """Encode a word. Runs of Latin-1 letters skip the costly normalizer and pre-tokenizer."""
        ids = self._known.get(word)
        if ids is not None:
            return ids
        stripped = word.rstrip(".,!?;:#$%&*")
        if not stripped or stripped.strip(_LETTERS):
            ids = self._ids(word)
        elif stripped != word or not word.islower():
            return self._word_ids(stripped.lower()) + self._word_ids(
                word[len(stripped) :]
            )
        else:
            tokens = self._tokenize(word.translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self._known[word] = ids
        return ids

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        parts = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
