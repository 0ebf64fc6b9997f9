import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from exdate.llm.queries import sample_tempered_mixture
from exdate.llm.topics import (
    DIMENSIONS,
    learn_topics,
    term_profile_expr,
    split_words_expr,
)
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text

PLANTED_TOPIC_SCHEMA = pa.schema(
    {"subject": pa.int64(), "lang": pa.string(), "text": pa.string()}
)
# The token and the license notice are synthetic test data.
BOILERPLATE = [
    "",
    ' token = "f3a9c1d07be2"',
    " Licensed under the Sample License, version 2.",
]


def with_term_profile(df):
    return df.selectExpr(
        "*", f"{term_profile_expr(split_words_expr('text'))} AS profile"
    )


def test_term_profiles_are_centered_hashed_counts_of_distinct_long_words(spark):
    hashes_expr = f"transform(filter({split_words_expr('text')}, w -> octet_length(w) > 3), w -> hash(w))"
    df = with_term_profile(
        make_df(spark, make_edge_case_rows(random.Random(1)))
    ).selectExpr("profile", hashes_expr)
    for profile, term_hashes in df.collect():
        counts = np.bincount(
            [(h + 2**31) >> 26 for h in set(term_hashes)], minlength=DIMENSIONS
        )
        centered = counts - counts.mean()
        assert profile == pytest.approx(
            centered / (np.linalg.norm(centered) or 1), abs=1e-6
        )


def test_recovers_planted_topics_despite_boilerplate(spark):
    rng, rows = random.Random(2), []
    for n in range(400):
        subject, lang = n % 4, rng.choice(["en", "de"])
        terms = [f"subject{subject}term{rng.randrange(80)}" for _ in range(70)]
        text = f"{' '.join(terms)} {generate_text(rng, 80, lang)}"
        rows += [(subject, lang, text + line) for line in BOILERPLATE]
    documents_df = make_df(
        spark, rows, PLANTED_TOPIC_SCHEMA, clashing="row point draw topic"
    )
    actual = learn_topics(with_term_profile(documents_df), n_topics=4).collect()
    pair_counts = Counter((row.subject, row.topic) for row in actual)
    topic_by_subject = dict(pair for pair, _ in pair_counts.most_common(4))
    assert sorted(topic_by_subject) == sorted(topic_by_subject.values()) == [0, 1, 2, 3]
    for line in BOILERPLATE:
        matches = [
            topic_by_subject[row.subject] == row.topic
            for row in actual
            if row.text.endswith(line)
        ]
        assert np.mean(matches) >= 0.95
    assert {(row.row, row.point, row.draw) for row in actual} == {("own",) * 3}


def test_assigns_topics_to_edge_case_rows_and_handles_empty_input(spark):
    rows = make_edge_case_rows(random.Random(3))
    documents_df = with_term_profile(make_df(spark, rows)).selectExpr(
        "*", "string(NULL) AS lang"
    )
    actual = learn_topics(documents_df).select("text", "topic").collect()
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {text for _, text in rows}
    )
    assert {topic for _, topic in actual} <= set(range(8))
    assert learn_topics(documents_df.limit(0)).collect() == []


def test_mixture_sampling_uses_existing_topic_column(spark):
    documents_df = spark.range(40).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "'en' AS lang",
        "'s' AS source",
        "id < 8 AS Topic",
    )
    probabilities = dict(
        sample_tempered_mixture(documents_df)
        .select("topic", "probability")
        .distinct()
        .collect()
    )
    assert probabilities["true"] / probabilities["false"] == pytest.approx(4**0.3)


def test_rare_subject_gets_own_topic_in_small_and_large_tables(spark):
    def get_subject_topic_pairs(n_rows):
        subjects_df = spark.range(n_rows).selectExpr(
            "id", "if(id = 0, 2, id % 2) AS subject"
        )
        axis_cases = (
            "CASE _d WHEN 1 THEN array(1, -1, 0)[subject] WHEN 2 THEN subject DIV 2"
        )
        profile_expr = f"transform(sequence(1, {DIMENSIONS}), _d -> float({axis_cases} ELSE id / 1E7 END))"
        df = subjects_df.selectExpr(
            "subject", "'en' AS lang", f"{profile_expr} AS profile"
        )
        return (
            learn_topics(df, n_topics=3).select("subject", "topic").distinct().collect()
        )

    for n_rows in (101, 20_001):
        subjects, topics = zip(*get_subject_topic_pairs(n_rows), strict=True)
        assert sorted(subjects) == sorted(topics) == [0, 1, 2]


def test_topic_assignments_are_unchanged_when_rows_are_replicated(spark):
    rng = random.Random(4)
    rows = [(n, generate_text(rng, 60)) for n in range(300)]
    documents_df = with_term_profile(make_df(spark, rows)).selectExpr(
        "*", "'en' AS lang"
    )

    def get_topic_assignments(n_copies):
        replicated_df = documents_df.selectExpr(
            "*", f"explode(sequence(1, {n_copies})) AS copy"
        )
        return set(
            learn_topics(replicated_df).select("doc_id", "topic").distinct().collect()
        )

    baseline = get_topic_assignments(1)
    assert len({topic for _, topic in baseline}) == 8
    assert get_topic_assignments(40) == baseline
