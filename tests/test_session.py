"""Tests for intermediate output locations and concurrent execution of independent steps."""

import time
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from exdate.session import resolve_output_folder, get_shared_folder, run_concurrently


def session_without_checkpoints(master, conf):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_outputs_default_to_unique_folders_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
    assert resolve_output_folder(spark, "chosen") == "chosen"


def test_configured_checkpoint_dir_is_used():
    session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints(master, {}))


def test_steps_run_concurrently_and_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        context.setJobDescription(name)
        barrier.wait()
        return tuple(map(context.getLocalProperty, keys))

    keys = ["spark.job.description", "spark.scheduler.pool"]
    context.setLocalProperty("spark.scheduler.pool", "night")
    try:
        results = run_concurrently(
            spark, lambda: run_step("one"), lambda: run_step("other")
        )
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)
    assert results == [("one", "night"), ("other", "night")]


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed
