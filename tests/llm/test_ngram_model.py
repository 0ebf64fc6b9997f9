import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exdate.llm import ngram_model, parcels, vocabulary
from exdate.llm.elias_fano import EliasFano
from exdate.llm.ngram_model import fit_and_score, fit_ngram_model, score_documents
from exdate.llm.trie_shards import PROBABILITIES, quantize_probabilities
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text, sort_rows


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceModel:
    """Dict-based n-gram model with the same smoothing; ``stored`` quantizes each probability."""

    def __init__(
        self,
        texts,
        discounts=(0.8, 0.9),
        stored=lambda p: PROBABILITIES[quantize_probabilities(p)],
    ):
        self.discounts = discounts
        self.stored = stored
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def steps(self, text):
        tokens = (None, *tokens_of(text))
        for i in range(1, len(tokens)):
            yield tokens[max(i - len(self.discounts), 0) : i], tokens[i]

    def probability(self, history, token):
        unigrams = self.followers[()]
        prob = (unigrams[token] + 1) / (self.totals.get((), 0) + len(unigrams) + 1)
        for length, discount in enumerate(self.discounts[: len(history)], 1):
            if total := self.totals.get(history[-length:]):
                counts = self.followers[history[-length:]]
                discounted = (
                    self.stored((counts[token] - discount) / total)
                    if token in counts
                    else 0
                )
                prob = discounted + self.stored(discount * len(counts) / total) * prob
        return prob

    def row(self, text):
        ngrams = list(self.steps(text))
        return (
            len(ngrams),
            sum(token in self.followers[()] for _, token in ngrams),
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(scores_df, rows, reference):
    actual = sort_rows(
        scores_df["doc_id", "n_tokens", "n_known", "base_score", "score"].collect()
    )
    expected = sort_rows((doc_id, *reference.row(text)) for doc_id, text in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def corpus():
    """Build rows with random text, many duplicates, a heavily skewed bigram and edge cases."""
    rng = random.Random(13)
    texts = [
        generate_text(rng, rng.randint(0, 80), rng.choice(["en", "fr"]))
        for _ in range(150)
    ]
    texts += [texts[0].upper()] * 60
    texts += [
        " ".join(f"of the {generate_text(rng, 1)}" for _ in range(30))
        for _ in range(60)
    ]
    return [*enumerate(texts), *make_edge_case_rows(rng)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**62), min_size=1, max_size=300))
def test_elias_fano_supports_random_access_and_successor_queries(numbers):
    values = np.sort(numbers)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    queries = np.concatenate([values, values + 1, values // 2, [2**62 + 2**61]])
    indices, is_match = sequence.successor(queries)
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(2048, size=10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 10 + 2.1


def test_scores_match_reference_model(spark):
    rows = corpus()
    documents_df = make_df(spark, rows, clashing="learned bucket score")
    model, scores_df = fit_and_score(documents_df, "doc_id % 3 != 0")
    reference = ReferenceModel(text for doc_id, text in rows if doc_id and doc_id % 3)
    assert_scores(scores_df, rows, reference)
    unigrams = reference.followers[()]
    assert (model.vocabulary.n_tokens, model.vocabulary.n_words) == (
        unigrams.total(),
        len(unigrams),
    )


def test_sharding_and_skewed_contexts_do_not_change_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_model, "TOKENS_PER_SHARD", 1500)
    monkeypatch.setattr(ngram_model, "WAVES", 2)
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    rows, discounts = corpus(), (0.5, 0.7, 0.9)
    model = fit_ngram_model(make_df(spark, rows[40:]), discounts, str(tmp_path))
    reference = ReferenceModel((text for _, text in rows[40:]), discounts)
    assert_scores(score_documents(make_df(spark, rows), model), rows, reference)
    assert reference.totals[b"of", b"the"] in model.layout.crowded.totals
    sizes = [file.stat().st_size for file in tmp_path.glob("*.arrow")]
    assert len(sizes) == model.layout.n_shards > 20 and max(sizes) < 1.5 * np.mean(
        sizes
    )


def test_probabilities_sum_to_one_and_quantization_error_is_small():
    texts = [text for _, text in corpus()[:270]]
    exact = ReferenceModel(texts[::2], stored=float)
    quantized = ReferenceModel(texts[::2])
    outcomes = [*exact.followers[()], b"unknown"]
    for history in [(None,), (b"of", b"the"), (b"unknown", b"of"), (b"of", b"unknown")]:
        assert sum(
            exact.probability(history, token) for token in outcomes
        ) == pytest.approx(1)
        assert (
            0.95
            < sum(quantized.probability(history, token) for token in outcomes)
            < 1.05
        )
    score_diff = sum(quantized.row(text)[-1] - exact.row(text)[-1] for text in texts)
    assert 10 ** (score_diff / sum(map(len, map(tokens_of, texts)))) == pytest.approx(
        1, rel=0.01
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark):
    rng = random.Random(14)
    phrases = [generate_text(rng, 4) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(220)]
    shuffled = [" ".join(rng.sample(text.split(), 48)) for text in texts[200:]]
    model = fit_ngram_model(make_df(spark, list(enumerate(texts[:200]))))
    scores_df = score_documents(
        make_df(spark, list(enumerate(texts[200:] + shuffled))), model
    )
    rows = sorted(scores_df.collect())
    assert max(row.perplexity for row in rows[:20]) * 10 < min(
        row.perplexity for row in rows[20:]
    )
    assert all(row.score > row.base_score for row in rows[:20])


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "a b"), (2, None)]
    assert_scores(
        fit_and_score(make_df(spark, rows), "NULL")[1], rows, ReferenceModel([])
    )
    assert fit_and_score(make_df(spark, []), "true")[1].collect() == []
