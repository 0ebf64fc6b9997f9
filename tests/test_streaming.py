"""Streaming tests for late data and failures between a batch write and its checkpoint commit."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from exdate.operators.alignment import series_deliveries
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market
from exdate.streaming.bars import (
    make_adjustment_handler,
    make_alert_handler,
    make_hourly_stats_handler,
)
from exdate.streaming.fetches import make_history_handler, make_retry_session_handler
from exdate.streaming.files import make_file_arrival_handler
from exdate.streaming.runner import read_stream, replay, run_stream
from tests.builders import (
    make_arrow_table,
    bar,
    day,
    make_fetch,
    make_df,
    history,
    series,
)
from tests.comparing import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


@pytest.mark.parametrize(("n_files", "laid_out"), [(1, True), (6, False)])
def test_replay_processes_rows_exactly_once_in_micro_batches(
    spark, tmp_path, n_files, laid_out
):
    market, batches = Market(spark, str(tmp_path)), []
    fetches = spark.range(120, numPartitions=n_files).toDF("fetch_id")
    fetches.write.parquet(market.path("feed_fetches"))
    for age_months, file in enumerate(
        (tmp_path / "feed_fetches.parquet").glob("part-*")
    ):
        os.utime(file, (0, file.stat().st_mtime - age_months * 30 * 86400))
    for _ in range(2):
        stream = replay(market, "feed_fetches", str(tmp_path / "landing"))
        run_stream(
            stream,
            lambda batch, _: batches.append(batch.collect()),
            str(tmp_path / "done"),
        )
    assert len(batches) == 3
    assert sorted(row.fetch_id for batch in batches for row in batch) == list(
        range(120)
    )
    assert (tmp_path / "landing").exists() == laid_out


def test_batch_tags_are_unique_across_streams(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    tags = set()
    spark.range(1).toDF("fetch_id").write.parquet(landing_dir)
    for checkpoint_name in ("one", "other"):
        stream = read_stream(spark, "feed_fetches", landing_dir)
        run_stream(
            stream, lambda _, tag: tags.add(tag), str(tmp_path / checkpoint_name)
        )
    assert len(tags) == 2


def test_written_batch_is_not_double_counted_after_restart(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "progress")
    landing_dir.mkdir()
    stream = read_stream(spark, "feed_fetches", str(landing_dir))
    handler = make_retry_session_handler(table("sessions"))

    def handle_then_fail(batch, tag):
        handler(batch, tag)
        raise InterruptedError

    initial_fetches = [
        make_fetch(1, "a", "07-01 08:00", ok=False),
        make_fetch(2, "a", "07-01 09:00"),
    ]
    pq.write_table(
        make_arrow_table("feed_fetches", initial_fetches), landing_dir / "apart.parquet"
    )
    with pytest.raises(StreamingQueryException):
        run_stream(stream, handle_then_fail, checkpoint_dir, interval="1 second")
    assert table("sessions").read().count() == 2

    late_fetches = [make_fetch(3, "a", "07-01 08:30", ok=False)]
    pq.write_table(
        make_arrow_table("feed_fetches", late_fetches), landing_dir / "between.parquet"
    )
    os.utime(landing_dir / "between.parquet", (0, 1_000_000_000))
    run_stream(stream, handler, checkpoint_dir)
    merged_sessions = (
        table("sessions").read().select("n_attempts", "n_failed", "last_fetch.fetch_ok")
    )
    assert_rows(merged_sessions, [(3, 2, True)])


def test_action_is_reassigned_to_late_bar_and_stale_version_is_ignored(spark, table):
    actions = make_df(spark, "local_actions", history([("01-03", 10, 0)], ticker="a"))
    handler = make_adjustment_handler(table("adjusted"), actions)
    superseded = bar("a", day("01-02"), 99)
    handler(make_df(spark, "daily_bars", series("a", {"01-02": 10, "01-05": 8})), "0")
    handler(make_df(spark, "daily_bars", [bar("a", day("01-04"), 7), superseded]), "1")
    adjusted = table("adjusted").read().select("close_price", "n_actions", "prev_close")
    assert_rows(adjusted, [(10, 0, None), (7, 1, 9), (8, 0, 7)])


def test_alert_requires_all_series_and_is_retracted_after_correction(spark, table):
    handler = make_alert_handler(
        table("alerts"), table("closes"), make_df(spark, "local_actions", [])
    )
    flat_series = series("a", {"01-02": 10, "01-03": 10})
    batches = [
        (series("a", {"01-02": 10, "01-03": 5}), flat_series, []),
        ([], [], flat_series),
        ([bar("a", day("01-03"), 10)], [], []),
    ]
    alert_counts = []
    for batch_id, batch in enumerate(batches):
        handler(
            series_deliveries(*(make_df(spark, "hfq_bars", rows) for rows in batch)),
            str(batch_id),
        )
        alert_counts.append(table("alerts").read().count())
    assert alert_counts == [0, 1, 0]


def test_earlier_download_takes_precedence_when_received_out_of_order(spark, table):
    feed = history([("03-01", 1, None)], fetch_id=1) + history(
        [("03-01", 2, 2)] * 2, fetch_id=2
    )
    inputs = make_df(spark, "local_actions", []), make_df(spark, "feed_actions", feed)
    handler = make_history_handler(table("history"), table("applied"), *inputs)
    for fetch_id in (2, 1):
        handler(
            make_df(spark, "feed_fetches", [make_fetch(fetch_id, "a")]), str(fetch_id)
        )
    assert_rows(
        table("history").read().select("seq", "cash_per_10", "shares_per_10"),
        [(0, 1, 2)],
    )


def test_deliveries_are_deduplicated_across_batches(spark, table):
    handler = make_hourly_stats_handler(table("hourly"), table("receipts"))
    first = bar("a", day("01-02"), 1)
    second = bar("a", day("01-02"), None)
    handler(make_df(spark, "daily_bars", [first]), "0")
    handler(make_df(spark, "daily_bars", [first, second]), "1")
    assert_rows(table("hourly").read(), [(first["loaded_at"], 2, 1, 0, 0, 1, 0)])


def test_file_arrival_handler_is_idempotent(spark, table):
    handler = make_file_arrival_handler(table("arrivals"), table("bars"))
    file = {
        "file_path": "hfq/000001.csv",
        "file_bytes": ",日期,收盘\n0,20240102,1".encode("gbk"),
    }
    for _ in range(2):
        handler(make_df(spark, "csv_files", [file]), "0")
    assert table("bars").read().count() == table("arrivals").read().first().n_hfq == 1
