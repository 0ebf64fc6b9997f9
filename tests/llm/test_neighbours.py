import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from exdate.llm import neighbours
from exdate.llm.projection_forest import Forest
from tests.llm.corpora import make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def search(spark, rows, query_filter, **options):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA, "vector leaf score")
    index = neighbours.build_index(vectors_df, **options)
    results = defaultdict(list)
    for row in sorted(
        neighbours.nearest_neighbours(index, vectors_df.filter(query_filter)).collect()
    ):
        assert row.rank == len(results[row.query_id]) + 1
        results[row.query_id].append((row.vec_id, row.score))
    return results


def test_traversal_starts_at_query_leaves_and_visits_every_leaf_once():
    vectors = np.random.default_rng(0).standard_normal((256, 8))
    forest = Forest.fit(vectors, trees=3, depth=4, seed=0)
    assert set(np.bincount(forest.leaves(vectors).ravel())) == {16}
    visited_leaves = forest.walk(vectors, 99)
    assert (visited_leaves[:, :3] == forest.leaves(vectors)).all()
    assert (np.sort(visited_leaves) == np.arange(48)).all()
    assert (
        np.diff(np.take_along_axis(forest.costs(vectors), visited_leaves, axis=1)).min()
        > -1e-5
    )


def test_recall_against_brute_force_with_nested_cells_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    monkeypatch.setattr(neighbours, "_LEVELS_PER_PASS", 2)
    vectors = np.random.default_rng(1).standard_normal((2000, 24))
    vectors[1400:] = vectors[1400]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = search(
        spark, list(enumerate(vectors.tolist())), "vec_id % 20 = 0", cell_rows=200
    )
    hits = 0
    for query_id in range(0, 2000, 20):
        scores = unit_vectors @ unit_vectors[query_id]
        expected_ids = sorted(
            set(range(2000)) - {query_id}, key=lambda i: (-round(scores[i], 12), i)
        )[:5]
        actual_ids = [i for i, _ in results[query_id]]
        assert [score for _, score in results[query_id]] == pytest.approx(
            scores[actual_ids], abs=1e-12
        )
        assert len(actual_ids) == 5 and (query_id < 1400 or actual_ids == expected_ids)
        hits += len(set(actual_ids) & set(expected_ids)) * (query_id < 1400)
    assert hits / (70 * 5) >= 0.9


def test_fraction_of_rows_compared_decreases_as_clustered_data_grows(spark):
    rng = np.random.default_rng(2)
    compared_fractions = []
    for n_rows in (2000, 32_000):
        centres = rng.standard_normal((n_rows // 50, 32))
        vectors = np.repeat(centres, 50, axis=0) + 0.3 * rng.standard_normal(
            (n_rows, 32)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(
            pa.table([np.arange(n_rows), list(vectors)], schema=VECTOR_SCHEMA)
        )
        index, step = neighbours.build_index(vectors_df, cell_rows=4096), n_rows // 100
        results = neighbours.nearest_neighbours(
            index, vectors_df.filter(f"vec_id % {step} = 0")
        ).collect()
        expected_ids = np.argsort(-unit_vectors[::step] @ unit_vectors.T)[:, 1:6]
        assert len(results) == 500
        assert (
            np.mean(
                [row.vec_id in expected_ids[row.query_id // step] for row in results]
            )
            >= 0.9
        )
        compared_fractions.append(np.mean([row.n_compared for row in results]) / n_rows)
    assert compared_fractions[1] < compared_fractions[0] / 2 < 0.1


def test_many_collinear_vectors_are_split_into_cells(spark):
    rows = [(n, [n + 1.0, 2.0 * n + 2]) for n in range(600)]
    results = search(spark, rows, "vec_id = 0", cell_rows=400)
    assert [score for _, score in results[0]] == pytest.approx([1] * 5)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [-2]),
        (2, [0, 3]),
        (None, [1, 0]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1] * 99_999], 3
    )
    results = search(spark, rows, "vec_id = 0 OR vec_id > 2")
    assert results == {0: [(1, pytest.approx(0.5**0.5)), (2, 0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert search(spark, rows, "true") == {}
