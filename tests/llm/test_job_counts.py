"""Test job and shuffle counts, since each holds threads and query plans regardless of input size."""

import uuid
from contextlib import contextmanager

import pytest

from exdate.llm.frames import compacted
from exdate.llm.mixing import rake
from exdate.llm.topics import DIMENSIONS, learn_topics


@contextmanager
def jobs_of(spark):
    """Yield a list that is filled on exit with the IDs of the jobs this thread ran in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    job_ids = []
    sc.addJobTag(tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    job_ids.extend(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_group_by_skips_shuffle_only_for_small_single_partition_input(spark):
    multi_partition_df = compacted(
        spark.range(100, numPartitions=2).selectExpr("id % 7 AS key")
    )
    assert count_shuffles(multi_partition_df.groupBy("key").count()) == 1
    small_df = compacted(multi_partition_df.distinct())
    assert count_shuffles(small_df.groupBy("key").count()) == 0
    large_df = compacted(
        spark.range(1_000_000, numPartitions=1).selectExpr("xxhash64(id) AS key")
    )
    assert count_shuffles(large_df.groupBy("key").count()) == 1


def test_raking_few_cells_stays_within_job_limit(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS source", "id % 3 AS lang", "id % 4 AS topic"
    )
    targets = {"source": {"0": 0.6}, "lang": {"0": 0.4}, "topic": {"0": 0.2}}
    with jobs_of(spark) as job_ids:
        raking = rake(df, targets, "1", budget=0.25)
    assert 0 < len(job_ids) <= 40
    actual_shares = (
        raking.margins.filter("value = '0'").select("margin", "reached").collect()
    )
    assert dict(actual_shares) == pytest.approx(
        {"source": 0.6, "lang": 0.4, "topic": 0.2}, abs=1e-4
    )


def test_topic_fitting_does_not_shuffle_points_on_every_iteration(spark):
    profile_expr = f"transform(sequence(1, {DIMENSIONS}), _d -> float(hash(id, _d) / 1E10)) AS profile"
    df = spark.range(200, numPartitions=2).selectExpr("'en' AS lang", profile_expr)
    with jobs_of(spark) as job_ids:
        topics_df = learn_topics(df)
    assert 0 < len(job_ids) <= 32
    assert topics_df.select("topic").distinct().count() == 8
