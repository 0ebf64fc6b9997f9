import math
import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from exdate.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
    compute_ngram_profiles,
)
from exdate.llm.linear_svm import PENALTY, fit_svms
from tests.llm.corpora import SYLLABLES, make_df, make_edge_case_rows, generate_text

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def make_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, rng.randint(8, 60), lang))
        for lang in [*SYLLABLES] * rows_per_language
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("xx", None), ("xx", "1 2 3")]
    return fit_language_model(
        make_df(spark, make_labelled_rows(7, 80) + invalid_rows, LABELLED_SCHEMA),
        sample_rows=300,
    )


def test_related_languages_are_grouped_into_families(model):
    assert [classifier.labels for classifier in model.families] == [
        ("de", "en", "nl"),
        ("es", "fr"),
        ("ru",),
    ]
    assert [classifier.weights.shape[1] for classifier in model.families] == [3, 1, 0]


def reference_predict(model, text):
    """Predict without vectorization: count n-grams, select the family, then vote one-vs-one."""
    text_bytes = [
        b if b > 127 or chr(b).isalpha() else 32 for b in f" {text.lower()}   ".encode()
    ]
    counts = Counter()
    for start in range(len(text_bytes) - 3):
        hash_state = 1
        for length, byte in enumerate(text_bytes[start : start + 4], 1):
            hash_state = (hash_state ^ byte) * 0x9E3779B1 % 2**32
            counts[hash_state >> 18] += length > 1

    def compute_margin(weights):
        return sum(
            math.sqrt(n / counts.total()) * float(weights[i]) for i, n in counts.items()
        )

    family_probs = [
        1 / (1 + math.exp(-compute_margin(column))) for column in model.weights.T
    ]
    classifier = model.families[family_probs.index(max(family_probs))]
    votes = Counter()
    inverse_probs = dict.fromkeys(classifier.labels, 1)
    for (a, b), column in zip(
        combinations(classifier.labels, 2), classifier.weights.T, strict=True
    ):
        votes[a if compute_margin(column) > 0 else b] += 1
        inverse_probs[a] += math.exp(-compute_margin(column))
        inverse_probs[b] += math.exp(compute_margin(column))
    lang = max(
        classifier.labels, key=lambda label: (votes[label], -inverse_probs[label])
    )
    conditional_prob = (
        1 / inverse_probs[lang] / sum(1 / inverse for inverse in inverse_probs.values())
    )
    return lang, pytest.approx(
        max(family_probs) / max(sum(family_probs), 1) * conditional_prob, abs=1e-4
    )


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(10)
    pairs = list(combinations(SYLLABLES, 2))
    rows = [
        (a, f"{generate_text(rng, 6, a).title()}, {generate_text(rng, 5, b)}.")
        for a, b in pairs
    ]
    for row in identify_languages(
        make_df(spark, rows, LABELLED_SCHEMA), model
    ).collect():
        assert (row.lang_pred, row.score) == reference_predict(model, row.text)


def test_jointly_trained_svms_match_independent_gradient_ascent():
    rows = make_labelled_rows(11, 8)
    vectors = compute_ngram_profiles(pa.array([f" {text}   " for _, text in rows]))
    label_pairs = [("de", "nl"), ("es", "fr"), ("de", "ru")]
    signs = np.array(
        [[(lang == a) - (lang == b) for a, b in label_pairs] for lang, _ in rows]
    )
    examples = [(vector.nonzero()[0], vector[vector > 0]) for vector in vectors]
    weights = fit_svms(examples, signs, vectors.shape[1], epochs=200)
    for actual, sign in zip(weights.T, signs.T, strict=True):
        signed_vectors = (vectors * sign[:, None])[sign != 0]
        gram = signed_vectors @ signed_vectors.T
        duals = np.zeros(len(signed_vectors))
        for _ in range(3000):
            duals = np.clip(
                duals + (1 - gram @ duals) / len(signed_vectors), 0, PENALTY
            )
        assert np.abs(actual - duals @ signed_vectors).max() < 1e-3


def test_vote_ties_break_by_probability_then_label_order():
    classifier = OneVsOneClassifier(
        ("a", "b", "c"), np.array([[1, -3, 2], [1, -1, 1], [0, 0, 0]])
    )
    predictions, probs = classifier.decide(np.eye(3))
    assert predictions.tolist() == ["b", "a", "a"] and probs[1:] == pytest.approx(1 / 3)


def test_indistinguishable_labels_score_near_chance(spark):
    rng = random.Random(12)
    df = make_df(
        spark, [(lang, generate_text(rng, 40)) for lang in "ab" * 100], LABELLED_SCHEMA
    )
    scores = (
        identify_languages(df, fit_language_model(df)).toArrow()["score"].to_numpy()
    )
    assert 0.5 <= scores.mean() < 0.65


def test_three_hundred_labels_are_grouped_into_correct_families(spark):
    rng, syllables_by_lang = random.Random(13), {}

    def generate_syllables(count):
        return ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(count)]

    def generate_rows(rows_per_language):
        return [
            (lang, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(15)))
            for lang, syllables in [*syllables_by_lang.items()] * rows_per_language
        ]

    for family in range(60):
        shared_syllables = generate_syllables(8)
        syllables_by_lang |= {
            f"{family}-{n}_Latn": shared_syllables + generate_syllables(4)
            for n in range(5)
        }
    model = fit_language_model(make_df(spark, generate_rows(9), LABELLED_SCHEMA))
    assert [
        len({x.split("-")[0] for x in classifier.labels})
        for classifier in model.families
    ] == [1] * 60
    predictions = identify_languages(
        make_df(spark, generate_rows(2), LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(
        predictions
    )


def test_held_out_accuracy(spark, model):
    rows = identify_languages(
        make_df(spark, make_labelled_rows(8, 50), LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert sum(row.score for row in rows) >= 0.9 * len(rows)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(9)
    rows = [
        (1, generate_text(rng, 500, "fr") + " " + generate_text(rng, 9000, "de")),
        (2, "12 + 3 😀"),
    ]
    rows += make_edge_case_rows(rng)
    predictions = identify_languages(
        make_df(spark, rows, clashing="guess score"), model
    ).collect()
    assert [(row.doc_id, row.text, row.guess) for row in predictions] == [
        (*row, "own") for row in rows
    ]
    assert predictions[0].lang_pred == "de"
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_df(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_df(spark, []), model).collect() == []
