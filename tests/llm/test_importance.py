import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from exdate.llm.feature_hashing import NgramHashCache
from exdate.llm.importance import (
    sample_by_importance,
    fit_importance_model,
    add_importance_weights,
)
from exdate.llm.words import ALPHANUMERIC, split_words
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text, sort_rows


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, lengths=(1, 2, 3)):
    words = tokenize_words(text)
    ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def gumbel_noise(doc_id):
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def brute_force(rows, targets, percent=5):
    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    too_short, eligible = [], []
    for doc_id, text in rows:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        scored_row = (
            doc_id,
            len(hash_ngrams(text)),
            weight,
            weight + gumbel_noise(doc_id),
        )
        (eligible if len(tokenize_words(text)) >= 20 else too_short).append(scored_row)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = percent * len(eligible) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + too_short, 1)
    ]


def run_resampling(documents_df, targets, percent=5, **options):
    target_df = make_df(documents_df.sparkSession, list(enumerate(targets)))
    model = fit_importance_model(documents_df, target_df, **options)
    return model, sample_by_importance(
        add_importance_weights(documents_df, model), percent
    )


@pytest.mark.parametrize("head_words", [0, 3, 7])
def test_cached_and_uncached_ngram_hashes_match_crc32(head_words):
    rng = random.Random(12)
    vocabulary = [
        "the",
        "of",
        "été",
        "x" * 32,
        "7",
        "日本",
        "a",
        "y" * 33,
        "z" * 500,
        "It's",
        "É",
    ]
    texts = [
        ", ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(60)
    ] + [None]
    cached_words = [word.encode() for word in vocabulary[:head_words]]
    cache = NgramHashCache.of(
        cached_words, [(b"of", b"the"), (b"the", b"the"), (b"a", b"7")], 10_000
    )
    actual = cache.buckets(
        *split_words(pa.array(texts), ALPHANUMERIC, lower=True), longest=4
    )
    for length, (buckets, counts) in enumerate(actual, 1):
        expected = [hash_ngrams(text, [length]) for text in texts]
        assert (buckets.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.parametrize("head_size", [0, 50])
def test_weights_scores_and_ranks_match_brute_force(spark, head_size):
    rng = random.Random(12)
    rows = [
        (i, generate_text(rng, rng.randint(15, 60), "fr" if i % 8 else "de"))
        for i in range(300)
    ]
    rows += make_edge_case_rows(rng)
    targets = [None, "", *(generate_text(rng, 200, "de") for _ in range(30))]
    documents_df = make_df(spark, rows, clashing="row totals eligible rank _id")
    model, ranked_df = run_resampling(
        documents_df, targets, percent=9, head_size=head_size
    )
    actual = ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank"
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, targets, percent=9))
    assert {row.doc_id % 8 for row in actual if row.rank} == {0}
    assert ranked_df.select(
        "row", "totals", "eligible", "_id"
    ).distinct().collect() == [("own",) * 4]
    assert len(model.head.value.words) == len(model.head.value.pairs) == head_size


def test_ties_break_by_smaller_id_and_duplicates_get_consecutive_ranks(spark):
    ids = [None, *range(100), *[7] * 99]
    rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in ids]
    weighted_df = spark.createDataFrame(
        rows, "doc_id BIGINT, n_words BIGINT, weight BIGINT"
    )
    ranked_rows = sorted(
        sample_by_importance(weighted_df, percent=100).collect(),
        key=lambda row: row.rank,
    )
    assert [row.rank for row in ranked_rows] == list(range(1, 201))
    assert [row.doc_id for row in ranked_rows] == [*sorted(ids[1:]), None]


def test_handles_empty_target_and_empty_corpus(spark):
    rows = [(1, "one two"), (2, None)]
    ranked_df = run_resampling(make_df(spark, rows), [])[1].drop("text", "n_words")
    assert sort_rows(ranked_df.collect()) == sort_rows(brute_force(rows, []))
    assert run_resampling(make_df(spark, []), ["one"])[1].collect() == []
