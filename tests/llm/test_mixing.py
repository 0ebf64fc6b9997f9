import numpy as np
import pytest

from exdate.llm.mixing import sample_mixture, rake, tempered_targets

TARGETS = {
    "source": {"0": 0.3, "1": 0.4},
    "lang": {"en": 0.5},
    "topic": {"0": 0.4, "1": 0.6},
}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "nullif(int(pow(rand(1), 2) * 3), 2) AS source",
        "if(rand(2) < if(source = 0, 0.8, 0.4), 'en', 'de') AS lang",
        "id % 2 AS topic",
        "nullif(id % 40, 7) AS tokens",
        "'own' AS cell",
        "'own' AS selected",
    )


def test_probabilities_match_reference_raking_and_sample_meets_target_margins(
    documents,
):
    mixture_pdf = sample_mixture(documents, TARGETS, "tokens", budget=0.25).toPandas()
    mixture_pdf = mixture_pdf.fillna({"source": 2, "tokens": 0})
    cell_index = (
        mixture_pdf.source.astype(int),
        (mixture_pdf.lang != "en").astype(int),
        mixture_pdf.topic,
    )
    token_counts = np.zeros((3, 2, 2))
    np.add.at(token_counts, cell_index, mixture_pdf.tokens)
    fitted = token_counts.copy()
    target_shares = ([0.3, 0.4, 0.3], [0.5, 0.5], [0.4, 0.6])
    for axis in [0, 1, 2] * 50:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(target_shares[axis], marginals.shape)
            * 0.25
            * token_counts.sum()
            / marginals
        )
    assert mixture_pdf.probability.to_numpy() == pytest.approx(
        (fitted / token_counts)[cell_index], abs=1e-3
    )
    for values, expected in zip(cell_index, target_shares, strict=True):
        sampled_shares = np.bincount(
            values, mixture_pdf.tokens * mixture_pdf.selected
        ) / (0.25 * token_counts.sum())
        assert sampled_shares == pytest.approx(expected, abs=0.03)
    assert (
        len(mixture_pdf) == 20_000
        and set(mixture_pdf.cell) == {"own"}
        and set(mixture_pdf.unmet) == {""}
    )


def test_conflicting_targets_are_reported_as_unmet(spark):
    df = spark.sql("VALUES ('a', 'en'), ('b', 'de'), ('c', 'fr') AS t(source, lang)")
    targets = {"source": {"a": 0.5, "b": 0.2}, "lang": {"en": 0.3, "de": 0.4}}
    unmet_df = rake(df, targets, "1", budget=0.1).margins.where("NOT met")
    assert sorted(unmet_df.drop("met").collect()) == [
        ("source", "a", pytest.approx(0.5), pytest.approx(0.3)),
        ("source", "b", pytest.approx(0.2), pytest.approx(0.4)),
    ]


def test_infeasible_targets_are_flagged_and_select_all_available_rows(documents):
    mixture_df = sample_mixture(
        documents, {"lang": {"de": 0.5, "absent": 0.5}}, "tokens", budget=0.9
    )
    outcomes_df = mixture_df.select("lang", "selected", "unmet").distinct()
    assert sorted(outcomes_df.collect()) == [("de", True, "lang"), ("en", False, "")]
    with pytest.raises(ValueError, match="at most 1"):
        sample_mixture(documents, {"lang": {"de": 0.7, "en": 0.7}}, "tokens")


def test_tempered_targets_flatten_distribution_and_are_capped_by_available_data(spark):
    df = spark.sql(
        "VALUES ('a', 810), ('b', 90), ('c', 10), (NULL, 90) AS t(source, n)"
    )
    shares_df = tempered_targets(df, ["source"], "n", exponent=0.5)["source"]
    assert dict(shares_df.collect()) == pytest.approx({"a": 0.62, "b": 0.18, "c": 0.02})
    shares_df = tempered_targets(df, ["source"], "n", exponent=0.5, budget=0.1)[
        "source"
    ]
    assert dict(shares_df.collect()) == pytest.approx(
        {"a": 9 / 16, "b": 3 / 16, "c": 1 / 16}
    )


def test_many_small_sources_are_upweighted_relative_to_dominant_source(spark):
    df = spark.range(1200).selectExpr(
        "id AS doc_id",
        "id DIV 2 AS source",
        "id % 2 AS lang",
        "if(source = 0, 90000, source) AS tokens",
    )
    mixture_pdf = sample_mixture(
        df, tempered_targets(df, ["source", "lang"], "tokens"), "tokens"
    ).toPandas()
    token_counts = np.bincount(mixture_pdf.source, mixture_pdf.tokens)
    low, high = 0, token_counts.sum()
    for _ in range(100):
        scale = (low + high) / 2
        quotas = np.minimum(token_counts, scale * token_counts**0.7)
        low, high = (
            (scale, high) if quotas.sum() < token_counts.sum() / 2 else (low, scale)
        )
    assert mixture_pdf.probability.to_numpy() == pytest.approx(
        (quotas / token_counts)[mixture_pdf.source], abs=1e-6
    )
    assert ((mixture_pdf.probability > 0.5) == (mixture_pdf.source > 0)).all()


def test_distributed_raking_matches_single_task_result(documents, monkeypatch):
    single_task_pdf = (
        sample_mixture(documents, TARGETS, "tokens", budget=0.25)
        .orderBy("doc_id")
        .toPandas()
    )
    monkeypatch.setattr("exdate.llm.mixing._CELLS_PER_TASK", 5)
    monkeypatch.setattr("exdate.llm.frames.BROADCAST_ROWS", 5)
    distributed_pdf = (
        sample_mixture(documents, TARGETS, "tokens", budget=0.25)
        .orderBy("doc_id")
        .toPandas()
    )
    assert distributed_pdf.probability.to_numpy() == pytest.approx(
        single_task_pdf.probability.to_numpy()
    )
    assert distributed_pdf.selected.equals(single_task_pdf.selected)


def test_raking_over_a_million_cells_assigns_probabilities_to_all_documents(spark):
    df = spark.range(1_000_002).selectExpr(
        "id AS doc_id", "id AS source", "1 + id % 2 * 3 AS n"
    )
    mixture_df = sample_mixture(
        df, tempered_targets(df, ["source"], "n", exponent=0.5), "n"
    )
    counts_df = (
        mixture_df.selectExpr("n", "round(probability, 6) AS p")
        .groupBy("n", "p")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 0.833333, 500_001),
        (4, 0.416667, 500_001),
    ]


def test_duplicates_are_sampled_together_and_empty_input_returns_no_rows(spark):
    df = spark.range(400).selectExpr(
        "nullif(id DIV 2, 0) AS doc_id", "string(NULL) AS source"
    )
    outcomes = sample_mixture(df, {"source": {}}, "1").distinct().collect()
    assert len(outcomes) == 200 and {row.probability for row in outcomes} == {0.5}
    empty_df = df.limit(0)
    assert (
        sample_mixture(
            empty_df, tempered_targets(empty_df, ["source"], "1"), "1"
        ).collect()
        == []
    )
