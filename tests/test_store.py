"""Tests for StoredTable atomic writes, idempotency and compaction."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from exdate.sources import store
from exdate.sources.filesystem import Folder
from exdate.sources.store import StoredTable
from tests.comparing import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def rows(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"{value} AS value"
    )


def test_reading_missing_table_returns_default_or_raises(spark, table):
    default = rows(spark, 0, 1, 1)
    assert (table.exists(), table.version(), table.tag()) == (False, 0, None)
    assert table.read(default) is default
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_the_same_table(spark, table):
    snapshot = table.replace(rows(spark, 0, 2, 1))
    table.replace(table.read().selectExpr("id", "value + 1 AS value"))
    assert_rows(table.read(), [(0, 2), (1, 2)])
    assert_rows(snapshot, [(0, 1), (1, 1)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(rows(spark, 0, 2, 1), ["id"])
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(rows(spark, 0, 9, "if(id < 5, 2, raise_error('stop'))"), ["id"])
    assert_rows(table.read(), [(0, 1), (1, 1)])


def test_append_is_idempotent_for_repeated_tag(spark, table):
    table.append(rows(spark, 0, 1, 1), "first")
    table.append(rows(spark, 1, 2, 2), "second")
    assert_rows(table.append(rows(spark, 1, 2, 9), "second"), [(1, 2)])
    assert_rows(table.read(), [(0, 1), (1, 2)])


def test_exchange_writes_only_changed_rows(spark, table):
    table.replace(rows(spark, 0, 4, 1))
    table.exchange(
        lambda existing: existing.filter("id > 0"),
        rows(spark, 2, 5, "int(id) - 1"),
        ["id"],
    )
    assert_rows(table.read(), [(0, 1), (2, 1), (3, 2), (4, 3)])
    assert_rows(
        spark.read.parquet(table.folders()[-1]).select("id"), [(1,), (3,), (4,)]
    )
    with pytest.raises(ValueError, match="upserted"):
        table.append(rows(spark, 0, 1, 1))


def test_compaction_preserves_deletes_without_rewriting_base(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPDATE_FOLDERS", 2)
    table.replace(rows(spark, 0, 3, 0))
    base_folder = table.folders()[0]
    table.exchange(
        lambda existing: existing.filter("id = 0"), rows(spark, 0, 0, 0), ["id"]
    )
    for step in range(1, 5):
        table.upsert(rows(spark, step + 1, step + 3, step), ["id"])
    assert_rows(table.read(), [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 4)])
    assert (table.version(), len(table.folders()), table.folders()[0]) == (
        6,
        3,
        base_folder,
    )


@pytest.mark.parametrize("keyed", [False, True])
def test_compaction_bounds_folder_count_across_batches(
    spark, table, monkeypatch, keyed
):
    if keyed:
        monkeypatch.setattr(store, "FOLD_BYTES", 0)
    base_folders = set()
    for step in range(30):
        batch = rows(spark, step, step + 1, step)
        table.upsert(batch, ["id"]) if keyed else table.append(batch)
        assert len(table.folders()) <= store.MAX_UPDATE_FOLDERS + 1
        base_folders.add(table.folders()[0])
    assert_rows(table.read(), [(step, step) for step in range(30)])
    assert (len(base_folders) > 1) == keyed


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("commit", "第一")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "second")
    assert folder.read_text("commit") == "第一"
