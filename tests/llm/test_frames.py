from collections import Counter, defaultdict

import pytest

from exdate.llm.frames import salted_join, materialize, number_rows_per_group
from exdate.llm.sql_text import prefix_scan
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize("typed", ["{}", "string({})", "binary(string({}))"])
def test_salted_join_matches_plain_join_for_each_key_type(spark, typed):
    key_expr = typed.format("if(id % 3 = 0, 0, nullif(id % 50, 7))")
    skewed_df = spark.range(3000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(40).selectExpr(
        f"{typed.format('id DIV 2')} AS key", "id AS fact"
    )
    joined_df = salted_join(skewed_df, lookup_df.hint("merge"), "key", "id", "left")
    assert sort_rows(joined_df.collect()) == sort_rows(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_spreads_hot_key_across_partitions_in_single_join(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key").hint("merge")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows_per_partition = Counter(
            row.task for row in joined_df.collect() if row.key == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.total() == 1000 and max(rows_per_partition.values()) < 700
    assert (
        joined_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )


def test_row_numbers_are_consecutive_regardless_of_input_columns(spark):
    df = spark.range(500).selectExpr(
        "id DIV 2 AS place", "least(id, 3) AS grp", "'x' AS n"
    )
    row_numbers = defaultdict(list)
    for row in number_rows_per_group(df, "grp", "place", "n").collect():
        row_numbers[row.grp].append(row.n)
    assert {g: sorted(n) for g, n in row_numbers.items()} == {
        0: [0],
        1: [0],
        2: [0],
        3: [*range(497)],
    }


def test_materialize_uses_reliable_checkpoint_and_preserves_shuffle_config(spark):
    original_conf = spark.conf.getAll
    materialized_df = materialize(spark.range(100).selectExpr("id % 7").distinct())
    assert materialized_df.count() == 7
    assert (
        "ReliableCheckpointRDD"
        in materialized_df._jdf.queryExecution().toRdd().toDebugString()
    )
    assert all(
        spark.conf.get(name) == value
        for name, value in original_conf.items()
        if "shuffle" in name
    )


def test_prefix_scan_computes_running_totals(spark):
    totals_expr = prefix_scan("slice(sequence(1, 9), 1, int(id))", "{} + {}".format)
    for n, sums in spark.range(10).selectExpr("id", totals_expr).collect():
        assert sums == [i * (i + 1) // 2 for i in range(1, n + 1)]
