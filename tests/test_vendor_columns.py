"""Test that extra vendor columns keep their values through name collisions and schema evolution."""

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from exdate import cli
from exdate.jobs.adjust import (
    adjust_remaining,
    apply_history_change,
    upsert_deliveries,
    store_adjusted,
)
from exdate.jobs.intake import store_annotated_bars, ingest_raw_bars
from exdate.jobs.refresh import store_refreshed
from exdate.operators.adjust import DERIVED_COLUMNS
from exdate.sources import store
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market
from exdate.streaming.bars import run_adjustment_stream
from exdate.streaming.fetches import make_history_handler
from tests.builders import (
    make_arrow_table,
    bar,
    day,
    make_fetch,
    make_df,
    history,
    series,
    write_market,
)
from tests.comparing import assert_rows

BARS = series("a", {"01-02": 10, "01-05": 11, "01-08": 12})
ACTIONS = history([("01-03", 10, 0)], ticker="a")
CONFLICTING_NAMES = """prev_close input_prev_close ADJ_FACTOR ordinal n_actions series source actions anchor
    attempt first_date is_bar opening_date plain_pct recency was first_loaded_at last_action
    last_seq fetched bar known new _removed _quarter _update _salt a.b `x` 注""".split()


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / "out" / name))


def make_df_with_conflicting_columns(spark, table_name, rows):
    """Build a DataFrame with an extra column for each conflicting name, filled with that name."""
    extra_columns = {column: [column] * len(rows) for column in CONFLICTING_NAMES}
    return spark.createDataFrame(
        make_table_with_extra_columns(table_name, rows, **extra_columns)
    )


def make_table_with_extra_columns(table_name, rows, **extra_columns):
    base_table = make_arrow_table(table_name, rows)
    return pa.table(
        dict(zip(base_table.column_names, base_table.columns, strict=True))
        | extra_columns
    )


def assert_columns_preserved(df, reserved=()):
    """Assert that every conflicting column is kept, prefixed with ``input_`` on a collision."""
    reserved = {*reserved, *(f"input_{name}" for name in reserved)}
    expected = {
        f"input_{name}" if name.lower() in reserved else name: name
        for name in CONFLICTING_NAMES
    }
    actual = [row.asDict() for row in df.collect()]
    assert actual and all(row.items() >= expected.items() for row in actual)


TYPE_CHANGES = {
    "numbers": ("5L", "2.5D", "7", [5.0, 2.5, 7.0]),
    "integers": ("1Y", f"{2**60 + 1}L", "3", [1, 2**60 + 1, 3]),
    "text": ("12345678901L", "'main'", "true", ["12345678901", "main", "true"]),
    "nested": ("map('k', 1)", "array(2)", "'x'", ['{"k":1}', "[2]", "x"]),
    "times": (
        "DATE'2024-01-02'",
        "TIMESTAMP_NTZ'2024-01-02 09:30'",
        "date(NULL)",
        [datetime(2024, 1, 2), datetime(2024, 1, 2, 9, 30), None],
    ),
}


@pytest.mark.parametrize("write", ["append", "upsert", "exchange"])
def test_stored_table_supports_column_type_changes(spark, table, monkeypatch, write):
    monkeypatch.setattr(store, "MAX_UPDATE_FOLDERS", 2)
    target = table("rows").by_quarter("day")
    for step in range(4):
        exprs = [
            f"{change[step]} AS {name}"
            for name, change in TYPE_CHANGES.items()
            if step < 3
        ]
        df = spark.range(step, step + 1).selectExpr(
            "id", "DATE'2024-01-02' AS day", *exprs
        )
        df = df.toDF("id", "day", *(c.upper() if step else c for c in df.columns[2:]))
        if write == "append":
            target.append(df)
        elif write == "upsert":
            target.upsert(df, ["id", "day"])
        else:
            target.exchange(
                lambda existing, n=step: existing.filter(f"id >= {n}"),
                df,
                ["id", "day"],
            )
        assert len(target.read().collect()) == step + 1
    actual = target.read_dates(date(2024, 1, 1)).orderBy("id").toArrow().to_pydict()
    assert {name: actual[name] for name in TYPE_CHANGES} == {
        name: [*change[3], None] for name, change in TYPE_CHANGES.items()
    }


def test_ingestion_preserves_conflicting_columns(spark, table):
    for rows in (BARS[:2], BARS[1:]):
        ingest_raw_bars(
            table("bars"),
            table("undated"),
            make_df_with_conflicting_columns(spark, "daily_bars", rows),
        )
    assert_columns_preserved(table("bars").read(), ["series", "first_loaded_at"])
    actions = make_df_with_conflicting_columns(spark, "local_actions", ACTIONS)
    adjusted = store_annotated_bars(table("adjusted"), table("bars"), actions)
    assert_columns_preserved(
        adjusted, [*DERIVED_COLUMNS, "first_loaded_at", "last_action"]
    )
    assert_columns_preserved(adjusted.filter("n_actions = 1").select("last_action.*"))
    assert_rows(adjusted.select("prev_close"), [(None,), (9,), (11,)])


def test_loads_readjustments_and_backfills_preserve_conflicting_columns(spark, table):
    target = table("adjusted")
    actions = make_df_with_conflicting_columns(spark, "local_actions", ACTIONS)
    store_adjusted(
        target,
        make_df_with_conflicting_columns(spark, "daily_bars", BARS[:2]),
        actions.limit(0),
        ["a"],
    )
    upsert_deliveries(
        target,
        make_df_with_conflicting_columns(spark, "daily_bars", BARS[2:]),
        actions.limit(0),
    )
    apply_history_change(target, actions.limit(0), actions)
    assert_columns_preserved(target.read(), DERIVED_COLUMNS)
    assert_rows(target.read().select("prev_close"), [(None,), (9,), (11,)])
    adjust_remaining(
        table("backfill"),
        make_df_with_conflicting_columns(spark, "daily_bars", BARS),
        actions,
    )
    assert_columns_preserved(table("backfill").read(), [*DERIVED_COLUMNS, "attempt"])


def test_refresh_preserves_conflicting_columns(spark, table):
    local = make_df_with_conflicting_columns(
        spark, "local_actions", ACTIONS
    ).selectExpr("*", "7L AS rating")
    feed = make_df_with_conflicting_columns(
        spark, "feed_actions", history([("01-03", 1, 1), ("02-01", 2, 2)], fetch_id=1)
    )
    feed = feed.selectExpr("*", "'high' AS rating", "'SH1' AS ticker")
    fetches = make_df(spark, "feed_fetches", [make_fetch(1, "a")])
    make_history_handler(table("streamed"), table("applied"), local, feed)(fetches, "0")
    for merged in (
        store_refreshed(table("batch"), local, fetches, feed),
        table("streamed").read(),
    ):
        assert_columns_preserved(merged)
        assert_rows(merged["rating", "input_ticker"], [("7", "SH1"), ("high", "SH1")])


def write_three_schema_versions(folder):
    corrected = bar("a", day("01-02"), 20, loaded_at=datetime(2024, 3, 1))
    arrow_tables = [
        make_table_with_extra_columns(
            "daily_bars", BARS[:2], turnover=[5, 6], series=[0, 1], source=["old"] * 2
        ),
        make_table_with_extra_columns(
            "daily_bars", BARS[2:], turnover=[2.5], prev_close=[1.0]
        ),
        make_table_with_extra_columns(
            "daily_bars", [corrected], Turnover=[8], series=["main"]
        ).drop(["vendor_pct"]),
    ]
    folder.mkdir()
    for n, arrow_table in enumerate(arrow_tables):
        pq.write_table(arrow_table, folder / f"day [{n}].parquet")
        os.utime(folder / f"day [{n}].parquet", (0, 1_700_000_000 + n))


def test_read_merges_files_with_different_schemas(spark, tmp_path):
    write_three_schema_versions(tmp_path / "daily_bars.parquet")
    deliveries = Market(spark, str(tmp_path), all_columns=True).deliveries
    assert_rows(
        deliveries["turnover", "series"], [(5, "0"), (6, "1"), (2.5, None), (8, "main")]
    )


@pytest.mark.parametrize("from_command_line", [False, True])
def test_stream_handles_schema_evolution_within_and_across_batches(
    spark, table, tmp_path, from_command_line
):
    landing_dir = tmp_path / "landing"
    write_three_schema_versions(landing_dir)
    data_dir = write_market(tmp_path / "data", local_actions=ACTIONS)
    if from_command_line:
        cli.main(
            [
                "follow",
                f"--landing={landing_dir}",
                f"--data={data_dir}",
                f"--out={tmp_path}/out",
            ]
        )
    actions = Market(spark, data_dir).actions
    adjusted = run_adjustment_stream(
        table("adjusted_bars"), str(landing_dir), actions, batch_files=1
    )
    assert table("adjusted_bars").version() == (1 if from_command_line else 3)
    assert_rows(
        adjusted["prev_close", "input_prev_close", "turnover", "series", "source"],
        [
            (None, None, 8, "main", None),
            (19, None, 6, "1", "old"),
            (11, 1, 2.5, None, None),
        ],
    )
