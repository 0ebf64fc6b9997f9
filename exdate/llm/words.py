"""Vectorized word tokenization on raw bytes, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from exdate.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    mix64,
    segment_sums,
    sliding_uint64,
)
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Lookup tables marking which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of words in input order, and each text's word count (0 for null).

    ``lower`` lowercases ASCII letters only.
    """
    data, offsets = flatten_bytes(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(content.translate(word_bytes), bool)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(content)]
    is_start[text_starts] = in_word[text_starts]
    word_data = np.frombuffer(content, np.uint8)[in_word]
    words = to_binary_array(
        word_data, np.append(is_start[in_word].nonzero()[0], len(word_data))
    )
    return words, np.diff(np.searchsorted(is_start.nonzero()[0], offsets))


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary index and the dictionary of distinct words."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing eight bytes at a time."""
    data, word_offsets = flatten_bytes(words)
    lengths = np.diff(word_offsets)
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) << 3
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = sliding_uint64(data)[
        np.repeat(word_offsets[:-1], n_chunks) + chunk_offsets
    ]
    chunks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    chunks += remaining_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return segment_sums(mix64(chunks), n_chunks)
