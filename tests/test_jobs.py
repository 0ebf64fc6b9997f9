"""Tests for batch job failure recovery and idempotency."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from exdate.jobs import catch_up, nightly, refresh
from exdate.jobs.adjust import (
    adjust_remaining,
    apply_history_change,
    upsert_deliveries,
    store_adjusted,
)
from exdate.jobs.ingest import (
    load_action_files,
    load_price_files,
    upsert_bars,
    validate_deliveries,
)
from exdate.jobs.intake import store_annotated_bars, ingest_raw_bars
from exdate.jobs.nightly import run_nightly
from exdate.operators.adjust import adjust_prices
from exdate.operators.bars import current_bars
from exdate.operators.selection import build_ticker_request
from exdate.plans.adjusting import nightly_run
from exdate.sources.store import StoredTable
from exdate.sources.tables import PRICE_TABLES, Market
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

CLOSES = {"01-02": 10, "01-05": 11, "01-08": 12}
BARS = [row for ticker in "abc" for row in series(ticker, CLOSES, volume_lots=7)]
ACTIONS = history([("01-03", 10, 0), ("01-09", 0, 10)], ticker="a")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / "out" / name))


def test_upsert_restates_only_affected_bars_and_is_idempotent(spark, table):
    target = table("adjusted")
    actions = make_df(spark, "local_actions", ACTIONS)
    store_adjusted(target, make_df(spark, "daily_bars", BARS), actions)
    new_bars = [bar("a", day("01-04"), 9), bar("a", day("01-10"), 6), BARS[-1]]
    changes = upsert_deliveries(target, make_df(spark, "daily_bars", new_bars), actions)
    assert_rows(
        changes.select("ticker", "ordinal", "prev_close"),
        [("a", 1, 9), ("a", 2, 9), ("a", 3, 11), ("a", 4, 6)],
    )
    assert upsert_deliveries(
        target, make_df(spark, "daily_bars", new_bars), actions
    ).isEmpty()
    expected = adjust_prices(
        current_bars(make_df(spark, "daily_bars", BARS + new_bars)), actions
    )
    assert_rows(target.read().select(*expected.columns), expected)


def test_history_change_rewrites_only_affected_tickers(spark, table):
    target = table("adjusted")
    deliveries = make_df(spark, "daily_bars", BARS)
    old_actions = make_df(
        spark, "local_actions", ACTIONS + history([("01-08", 1, 0)], ticker="c")
    )
    new_actions = make_df(
        spark, "local_actions", ACTIONS + history([("01-08", 1, 0)], ticker="b")
    )
    store_adjusted(target, deliveries, old_actions)
    assert_rows(
        apply_history_change(target, old_actions, new_actions).select("ticker"),
        [("b",), ("c",)],
    )
    expected = adjust_prices(current_bars(deliveries), new_actions)
    assert_rows(target.read().select(*expected.columns), expected)


def test_backfill_resumes_and_is_noop_once_complete(spark, table):
    inputs = make_df(spark, "daily_bars", BARS), make_df(
        spark, "local_actions", ACTIONS
    )
    target = table("backfill")
    requested = ["a", "b", "unknown"]
    assert adjust_remaining(target, *inputs, requested, waves=2, max_waves=1) == 1
    committed_folders = target.folders()
    assert adjust_remaining(table("backfill"), *inputs, requested) == 1
    assert adjust_remaining(table("backfill"), *inputs, requested) == 0
    assert target.folders()[:-1] == committed_folders
    attempts = target.read().groupBy("ticker", "attempt").count()
    assert_rows(attempts.drop("ticker"), [(1, 3), (2, 3)])


def test_nightly_run_resumes_without_merging_twice(spark, table, tmp_path, monkeypatch):
    # An initial download keeps its duplicate record; a second merge would deduplicate it.
    tables = {
        **dict.fromkeys(PRICE_TABLES, BARS),
        "feed_fetches": [make_fetch(1, "a")],
        "feed_actions": history([("01-05", 25, 0)] * 2, fetch_id=1),
        "ticker_lists": [{"ticker": ticker} for ticker in "aax"],
    }
    run_args = spark, write_market(tmp_path / "data", **tables), str(tmp_path / "out")

    # Fail the first run after the download is recorded but before it is merged.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "store_refreshed", lambda *_, **__: 1 / 0)
        nightly_run(*run_args)

    # Corrupt an input file so the run fails at the audit step, after refresh and adjust.
    (tmp_path / "data" / "qfq_bars.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException)):
        nightly_run(*run_args)
    assert table("adjusted_bars").exists() and not table("audit_log").exists()

    write_market(tmp_path / "data", **tables)
    assert_rows(
        nightly_run(*run_args),
        [
            ("a", "updated", 2, 3, 1, 12 / 11, 2.2, 0, ""),
            ("x", "not_fetched", 0, 0, 0, None, None, None, None),
        ],
    )
    assert [table(name).version() for name in ("action_history", "adjusted_bars")] == [
        1,
        1,
    ]

    # Rerun immediately with an additional ticker and a new download.
    tables["ticker_lists"].append({"ticker": "b"})
    tables["feed_fetches"].append(make_fetch(2, "b"))
    tables["feed_actions"] += history([("01-08", 1, 0)], fetch_id=2)
    write_market(tmp_path / "data", **tables)
    report = nightly_run(*run_args).select("ticker", "n_history", "n_bars")
    assert_rows(report, [("a", 2, 3), ("b", 1, 3), ("x", 0, 0)])


def test_resumed_run_includes_bars_delivered_after_failure(
    spark, table, tmp_path, monkeypatch
):
    tables = {
        **dict.fromkeys(PRICE_TABLES, BARS),
        "feed_fetches": [make_fetch(1, "a")],
        "feed_actions": history([("01-05", 25, 0)] * 2, fetch_id=1),
        "ticker_lists": [{"ticker": "a"}],
    }
    data_dir = write_market(tmp_path / "data", **tables)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(nightly, "store_findings", lambda *_: 1 / 0)
        nightly_run(spark, data_dir, str(tmp_path / "out"))

    for name, close in zip(PRICE_TABLES, (6, 12, 12), strict=True):
        tables[name] = [*BARS, bar("a", day("01-09"), close)]
    write_market(tmp_path / "data", **tables)
    resumed = nightly_run(spark, data_dir, str(tmp_path / "out")).collect()
    assert_rows(resumed, [("a", "updated", 2, 4, 1, 0.5, 2.2, 1, "20240109")])
    assert_rows(resumed, nightly_run(spark, data_dir, str(tmp_path / "clean")))
    assert table("action_history").version() == 1


def test_failed_adjustment_preserves_audit_log_and_recovers_on_rerun(
    spark, table, tmp_path, monkeypatch
):
    prices = dict.fromkeys(PRICE_TABLES, BARS)
    market = Market(
        spark, write_market(tmp_path / "data", **prices, local_actions=ACTIONS)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catch_up, "store_adjusted", lambda *_: 1 / 0)
        run_nightly(market, ["a"], str(tmp_path / "out"))
    assert not table("adjusted_bars").exists()
    audit_rows = table("audit_log").read().collect()
    assert [row.ticker for row in audit_rows] == ["a"]

    report = run_nightly(market, ["a"], str(tmp_path / "out"))
    assert_rows(report.select("ticker", "n_bars", "n_action_bars"), [("a", 3, 1)])
    assert_rows(table("audit_log").read(), audit_rows)


def test_incremental_runs_recompute_only_changed_data(
    spark, table, tmp_path, monkeypatch
):
    folder = tmp_path / "daily_bars.parquet"
    recomputed_tickers = []
    market = Market(spark, str(tmp_path), all_columns=True)
    folder.mkdir()

    def spy_store_adjusted(target, deliveries, actions, request):
        recomputed_tickers.extend(row.ticker for row in request.tickers.collect())
        store_adjusted(target, deliveries, actions, request)

    def run_catch_up(tickers, actions, **files):
        """Check that catch-up matches a full recompute; return the tickers rebuilt from scratch."""
        for name, rows in files.items():
            pq.write_table(
                make_arrow_table("daily_bars", rows), folder / f"{name}.parquet"
            )
        request = build_ticker_request(spark, list(tickers))
        actions = make_df(spark, "local_actions", actions)
        recomputed_tickers.clear()
        stored = catch_up.catch_up(
            table("adjusted"), table("ledger"), market, actions, request
        )
        expected = request.select(
            adjust_prices(current_bars(market.deliveries), actions)
        )
        assert_rows(stored.select(*expected.columns), expected)
        return "".join(sorted(recomputed_tickers))

    monkeypatch.setattr(catch_up, "store_adjusted", spy_store_adjusted)
    late_bars = [
        bar(ticker, day(month_day), 7)
        for ticker in "abc"
        for month_day in ("01-04", "01-10")
    ]
    updated_actions = ACTIONS + history([("01-08", 1, 0)], ticker="b")
    assert run_catch_up("ab", ACTIONS, first=BARS) == "ab"
    assert run_catch_up("ab", ACTIONS, second=late_bars) == ""
    assert run_catch_up("abc", updated_actions) == "bc"
    assert run_catch_up("abc", updated_actions, second=late_bars[:1]) == "abc"


def test_adjust_and_refresh_preserve_extra_columns(spark, table, tmp_path):
    prices = {"open_price": 1, "high_price": 3, "low_price": 0.5}
    data_dir = write_market(
        tmp_path / "data",
        daily_bars=[BARS[0] | prices],
        local_actions=ACTIONS[:1],
        feed_fetches=[make_fetch(1, "a")],
        feed_actions=history([("01-03", 10, 0)], fetch_id=1),
        ticker_lists=[{"ticker": "a"}],
    )
    for name in ("daily_bars", "local_actions", "feed_actions"):
        path = f"{data_dir}/{name}.parquet"
        arrow_table = pq.read_table(path).append_column(f"{name} 注", pa.array([name]))
        tags = pa.array([{"k": 1}], pa.map_(pa.string(), pa.int64()))
        pq.write_table(
            arrow_table.append_column("prev_close", tags).append_column("source", tags),
            path,
        )
    for _ in range(2):
        nightly_run(spark, data_dir, str(tmp_path / "out"))
    for name, preserved_col in (
        ("adjusted_bars", "input_prev_close"),
        ("action_history", "prev_close"),
    ):
        assert_rows(table(name).read()[preserved_col, "source"], [({"k": 1}, {"k": 1})])
    adjusted = (
        table("adjusted_bars").read().select(*prices, "volume_lots", "daily_bars 注")
    )
    assert_rows(adjusted, [(1, 3, 0.5, 7, "daily_bars")])
    merged = (
        table("action_history").read().select("local_actions 注", "feed_actions 注")
    )
    assert_rows(merged, [("local_actions", "feed_actions")])


def test_schema_can_evolve_between_batches(spark, table):
    for row, extra_cols in zip(BARS, [[], ["map('k', 1) AS tags"], []], strict=False):
        deliveries = make_df(spark, "daily_bars", [row]).selectExpr("*", *extra_cols)
        ingest_raw_bars(table("bars"), table("undated"), deliveries)
    actions = make_df(spark, "local_actions", ACTIONS).selectExpr(
        "*", "'clerk' AS entered_by"
    )
    stored = store_annotated_bars(table("adjusted"), table("bars"), actions)
    expected = [(0, None, None), (1, {"k": 1}, "clerk"), (2, None, None)]
    assert_rows(stored.select("ordinal", "tags", "last_action.entered_by"), expected)


def test_daily_load_reads_only_latest_quarter_partition(spark, table, tmp_path):
    target = table("adjusted")
    actions = make_df(spark, "local_actions", ACTIONS)
    weekly = [bar("a", day("01-02") + timedelta(7 * n), 10) for n in range(50)]
    suspended = [bar("b", day("01-02"), 5), bar("b", day("12-10"), 6)]
    store_adjusted(
        target, make_df(spark, "daily_bars", [*weekly, suspended[0]]), actions
    )
    resumed = upsert_deliveries(
        target, make_df(spark, "daily_bars", suspended[1:]), actions
    )
    assert_rows(resumed.select("ordinal", "prev_close"), [(1, 5)])

    # Corrupt the earlier quarter partitions so the load fails if it reads any of them.
    older_files = list(tmp_path.glob("out/adjusted/*/_quarter=2024-0*/*.parquet"))
    assert len(older_files) >= 3
    for path in older_files:
        path.write_bytes(b"not a Parquet file")
    batch = make_df(
        spark, "daily_bars", [bar(ticker, day("12-11"), 9) for ticker in "ab"]
    )
    changes = upsert_deliveries(target, batch, actions)
    assert_rows(changes.select("ordinal", "prev_close"), [(50, 10), (2, 6)])


@pytest.mark.parametrize(
    ("load", "path", "header"),
    [
        (load_price_files, "hfq/000001.csv", ",日期,收盘,备注"),
        (
            load_action_files,
            "fhps/000001.csv",
            ",除权除息日,现金分红-现金分红比例,备注",
        ),
    ],
)
def test_loads_preserve_extra_columns_and_quarantine_malformed_lines(
    spark, table, load, path, header
):
    content = f"{header}\n0,20240102,1,甲\n\n1,cut".encode("gbk")
    files = make_df(spark, "csv_files", [{"file_path": path, "file_bytes": content}])
    load(table("rows"), table("quarantine"), files)
    assert_rows(table("rows").read().select("other_columns"), [({"备注": "甲"},)])
    assert_rows(table("quarantine").read(), [(path, 4, "cell_count", "1,cut")])


def test_nightly_run_updates_existing_tables_incrementally(spark, table, tmp_path):
    for run_index, (ticker, terms) in enumerate(
        [("a", ("01-05", 10, 0)), ("b", ("01-08", 20, 0))]
    ):
        data_dir = write_market(
            tmp_path / f"data{run_index}",
            **dict.fromkeys(PRICE_TABLES, BARS),
            feed_fetches=[make_fetch(1, ticker)],
            feed_actions=history([terms], fetch_id=1),
        )
        requested = [ticker, "b"]
        run_nightly(Market(spark, data_dir), requested, str(tmp_path / "out"))
    adjusted = table("adjusted_bars").read()
    assert adjusted.count() == 6
    assert_rows(
        adjusted.filter("n_actions > 0").select("ticker", "ordinal"),
        [("a", 1), ("b", 2)],
    )
    for name in ("action_history", "audit_log"):
        assert_rows(table(name).read().select("ticker"), [("a",), ("b",)])


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, table):
    original = bar("a", day("01-02"), 1)
    undated = bar("a", None, 1)
    corrected = bar(
        "a", day("01-02"), None, loaded_at=bar("a", day("03-01"), 0)["loaded_at"]
    )
    for batch in ([corrected, undated], [original], [corrected, undated]):
        batch_df = make_df(spark, "hfq_bars", batch).selectExpr("'hfq' AS series", "*")
        upsert_bars(table("current"), table("undated"), batch_df)
    assert_rows(
        table("current").read().select("bar_id", "close_price", "first_loaded_at"),
        [(corrected["bar_id"], None, original["loaded_at"])],
    )
    assert_rows(table("undated").read().select("bar_id"), [(undated["bar_id"],)])


def test_each_delivery_is_either_clean_or_quarantined(spark, table):
    valid_bar = bar("a", day("01-02"), 5)
    invalid_bar = bar("a", None, -1, volume_lots=-1)
    deliveries = make_df(
        spark, "daily_bars", [valid_bar, valid_bar, invalid_bar, invalid_bar]
    )
    quarantined = validate_deliveries(table("clean"), table("faulty"), deliveries)
    failed_rules = ["no_date", "close_not_positive", "negative_volume"]
    assert_rows(
        quarantined.select("bar_id", "rules"), [(invalid_bar["bar_id"], failed_rules)]
    )
    assert_rows(table("clean").read().select("bar_id"), [(valid_bar["bar_id"],)])
