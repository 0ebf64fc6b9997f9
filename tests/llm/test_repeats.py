import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exdate.llm.arrays import lengths_to_offsets
from exdate.llm.repeats import remove_repeats
from exdate.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
@settings(deadline=None, database=None)
def test_suffix_arrays_sort_suffixes_per_text(texts):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        position
        for start, stop in pairwise(offsets)
        for _, position in sorted((data[i:stop], i) for i in range(start, stop))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected
    )


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, x in zip(text, duplicate_mask, strict=True) if not x
        )


@pytest.mark.parametrize(("window", "max_family"), [(200, 128), (50, 3)])
def test_remove_repeats_matches_brute_force_regardless_of_group_size(
    spark, window, max_family
):
    rng = random.Random(6)
    base = generate_text(rng, 200, "fr")
    passage = generate_text(rng, 100)
    texts = [base] * 150 + [apply_random_edits(rng, base, 4) for _ in range(20)]
    for start in range(0, 60, 3):
        texts.append(
            f"{generate_text(rng, 9)} {passage[start : start + window + 3]}{generate_text(rng, 9)}"
        )
    texts += [f"{i}{'q' * (window - 1)}{i}" for i in range(9)]
    texts += [
        "z" * window,
        "y" * (window + 1),
        "ab" * 400,
        "w " * 50_000,
        passage[300:] * 2,
    ]
    boundary_text = generate_text(rng, 100)[:window]
    texts += [boundary_text[:20], boundary_text[20:], boundary_text]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    result_df = remove_repeats(
        make_df(spark, rows, clashing="bytes s start"), window, max_family
    )
    assert sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_df.collect()
    ) == sort_rows(brute_force(rows, window))


def test_handles_empty_input(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []
