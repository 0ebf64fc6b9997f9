from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest

from exdate.llm.sharding import shard_by_kd_tree


def collect_shards(sharded_df):
    plan = sharded_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count(">=") <= 6
    ), "each level's cut is applied once on either side of the join"
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_have_disjoint_bounding_boxes_and_match_target_size(spark):
    rows = spark.range(3000).selectExpr(
        "id",
        "pow(rand(1), 6) AS x",
        "rand(2) * 1e9 AS y",
        "1 + id % 9 AS weight",
        "'own' AS node",
    )
    shards = collect_shards(
        shard_by_kd_tree(rows, ["x", "y"], "weight", "id", target_bytes=3000)
    )
    assert sorted(shards) == [0, 1, 2, 3, 4]
    assert sorted(row.id for rows in shards.values() for row in rows) == list(
        range(3000)
    )
    for rows in shards.values():
        assert sum(row.weight for row in rows) == pytest.approx(2998, abs=15)
        assert rows[0].node == "own"
    separating_axes = [
        {d for d in "xy" if max(r[d] for r in shards[a]) < min(r[d] for r in shards[b])}
        for a, b in combinations(range(5), 2)
    ]
    assert all(separating_axes) and set().union(*separating_axes) == {"x", "y"}


def build_reference_kd_tree(points, n_shards, global_ranges):
    """Return the point IDs per leaf, sorting each node on its widest axis and splitting by weight."""
    if n_shards == 1:
        return [{point.id for point in points}]
    axis = max(
        global_ranges, key=lambda name: axis_range(points, name) / global_ranges[name]
    )
    points, n_left = sorted(points, key=lambda point: point[axis]), (n_shards + 1) // 2
    cum_weights = list(accumulate((point.weight for point in points), initial=0))
    split = min(
        range(len(cum_weights)),
        key=lambda n: abs(cum_weights[n] - cum_weights[-1] * n_left / n_shards),
    )
    children = (points[:split], n_left), (points[split:], n_shards - n_left)
    return [
        leaf
        for child in children
        for leaf in build_reference_kd_tree(*child, global_ranges)
    ]


def axis_range(points, axis):
    return max(point[axis] for point in points) - min(point[axis] for point in points)


def test_shards_match_reference_kd_tree(spark):
    rng = Random(9)
    values = [
        (
            n,
            rng.random() ** 3,
            rng.gauss(0, 1e6),
            rng.expovariate(1),
            rng.randrange(500, 1500),
        )
        for n in range(700)
    ]
    df = spark.createDataFrame(
        values, "id INT, x DOUBLE, y DOUBLE, z DOUBLE, weight INT"
    )
    shards = collect_shards(
        shard_by_kd_tree(df, ["x", "y", "z"], "weight", "id", shards=7)
    )
    points = df.collect()
    expected = build_reference_kd_tree(
        points, 7, {axis: axis_range(points, axis) for axis in "xyz"}
    )
    assert [{row.id for row in shards[n]} for n in range(7)] == expected


def test_colocates_small_groups_and_splits_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 500, id DIV 4) AS kin", "'own' slot"
    )
    shards = collect_shards(
        shard_by_kd_tree(df, ["kin % 3"], "10", "id", "kin", shards=4)
    )
    assert [len(rows) for rows in shards.values()] == pytest.approx([750] * 4, abs=8)
    for a, b in combinations(shards.values(), 2):
        assert {row.kin for row in a} & {row.kin for row in b} <= {500}


def test_only_shard_with_oversized_row_exceeds_target_size(spark):
    df = spark.range(301).selectExpr("id", "if(id = 200, 500, 1) AS size")
    shards = collect_shards(shard_by_kd_tree(df, ["id"], "size", "id", shards=4))
    *others, largest = sorted(sum(row.size for row in rows) for rows in shards.values())
    assert sum(others) + largest == 800 and largest >= 500 and max(others) <= 200


def test_handles_nulls_non_finite_values_and_duplicate_rows(spark):
    df = spark.sql(
        "VALUES (1, double('nan'), 5), (2, NULL, NULL), (NULL, double('inf'), 5), "
        "(4, double('-inf'), 0), (5, 1D, 5), (5, 1D, 5) AS t(id, x, size)"
    )
    shards = collect_shards(shard_by_kd_tree(df, ["x"], "size", "id", shards=2))
    assert sum(map(len, shards.values())) == 6
    assert (
        len({row.shard for rows in shards.values() for row in rows if row.id == 5}) == 1
    )
    assert shard_by_kd_tree(df.limit(0), ["x"], "size", "id", shards=2).collect() == []
