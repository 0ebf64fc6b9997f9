import hashlib
import os
import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest

from exdate.llm.extensions import DIFFERENCE_COVER, PERIOD, LCEIndex
from exdate.llm.periodic_runs import collapse_periodic_runs
from exdate.llm.queries import periodic_run_report
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text


def brute_force(text, min_words=6, min_repeats=4):
    """Return the periodic runs and the collapsed text, computed by exhaustive search."""
    words, runs = (text or "").encode().split(), []
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = (word_ids[period:] == word_ids[:-period]).nonzero()[0].tolist()
        for _, group in groupby(enumerate(matches), lambda pair: pair[1] - pair[0]):
            positions = [position for _, position in group]
            start, length = positions[0], len(positions) + period
            if length >= max(min_words, min_repeats * period):
                segment = words[start : start + length]
                if all(
                    segment[shift:] != segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, length, period))
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        sorted(runs),
        b" ".join(w for i, w in enumerate(words) if i not in removed).decode(),
    )


def build_report_row(doc_id, text):
    runs, collapsed = brute_force(text)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(value.encode()).hexdigest()
        for value in (serialized_runs, collapsed)
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return doc_id, len(runs), *top_run_fields, *digests


def make_periodic_rows():
    """Build rows with nested, overlapping and borderline-length runs, some spanning documents."""
    rng = random.Random(11)
    fibonacci = ["a", "a b"]
    for _ in range(12):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        fibonacci[-1],
        "x " * 5,
        "x " * 6,
        "x\tx\nx\vx\fx\rx",
        "x X " * 3,
        "é " * 700,
    ]
    texts += [("a " * 7 + "b ") * 5 + "a b " * 6, "a b " * 3 + "a", "b a b a b a b"]
    texts += [" ".join(rng.choices("aab", k=rng.randint(0, 400))) for _ in range(40)]
    for period in (1, 2, 72, 73, 74, 146, 300):
        run_words = generate_text(rng, period).split() * 6
        length = rng.randint(4 * period - 1, 6 * period)
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(0, 90)),
                    *run_words[:length],
                    generate_text(rng, 3),
                ]
            )
        )
    return [
        *enumerate(texts),
        *make_edge_case_rows(rng)[:3],
        *make_edge_case_rows(rng)[4:],
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("period", [1, 5, 73, 211])
def test_lce_matches_brute_force_and_samples_under_an_eighth_of_suffixes(period):
    rng = np.random.default_rng(period)
    symbols = np.resize(rng.integers(2, size=period), 3000)
    symbols[rng.integers(3000, size=4)], symbols[-1] = 2, 3
    index = LCEIndex(symbols, np.zeros(3000, np.int64))
    assert len(index.samples) < 3000 / 8
    left = rng.integers(1500, size=400)
    right = left + np.append(
        rng.integers(1, 7, 200) * period, rng.integers(1, 1500, 200)
    )
    text = bytes(symbols.tolist())
    pairs = zip(left, right, strict=True)
    expected = [len(os.path.commonprefix([text[i:], text[j:]])) for i, j in pairs]
    assert (
        index.common(left, right).tolist()
        == expected
        == index.common(right, left).tolist()
    )


def test_lce_can_end_at_sampled_sentinel():
    positions = np.arange(60 * 50 + 1)
    index = LCEIndex(np.where(positions % 50, 0, positions + 1), positions // 50)
    left = positions[(positions % 50 > 0) & (positions % 50 < 49)]
    assert index.common(left, left + 1).tolist() == (49 - left % 50).tolist()


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (25, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rows = make_periodic_rows()
    actual = collapse_periodic_runs(
        make_df(spark, rows, clashing="row found runs"), *limits
    ).collect()
    assert [(row.doc_id, row.text, row.found) for row in actual] == [
        (*row, "own") for row in rows
    ]
    for row in actual:
        assert (row.runs, row.collapsed) == brute_force(row.text, *limits)


def test_report_selects_most_repeated_run_and_breaks_ties_by_earliest_start(spark):
    rows = [*make_periodic_rows(), (100, "a b " * 6 + "c " * 6)]
    actual = periodic_run_report(make_df(spark, rows, clashing="strongest")).collect()
    assert actual == [build_report_row(*row) for row in rows]
    assert actual[-1][1:6] == (2, 0, 12, 2, 6000)


def test_detects_runs_in_long_text_without_truncation(spark):
    passage = " ".join(f"w{n}" for n in range(50_000))
    rows = [(1, "la " * 300_000 + f"{passage} " * 5 + "end")]
    (actual,) = collapse_periodic_runs(make_df(spark, rows)).drop("text").collect()
    assert actual.runs == [(0, 300_000, 1), (300_000, 250_000, 50_000)]
    assert (actual.n_words, actual.collapsed) == (550_001, f"la {passage} end")


def test_handles_null_text_and_empty_input(spark):
    assert collapse_periodic_runs(make_df(spark, [(1, None)])).collect() == [
        (1, None, 0, [], "")
    ]
    assert collapse_periodic_runs(make_df(spark, [])).collect() == []
