"""Byte-level tests for the files that the CLI reads and writes.

All file contents are synthetic, including the malformed lines.
"""

import pyarrow as pa
import pytest

from exdate import cli
from exdate.jobs.migration import migrate_folders
from exdate.jobs.price_files import adjust_price_files
from exdate.plans import files as file_queries
from exdate.sources import csv_writer
from exdate.sources.csv_reader import check_files, read_audit_log
from exdate.sources.csv_writer import write_actions
from exdate.sources.folders import (
    list_files,
    read_folder,
    extract_archive,
    write_files,
    write_partition,
)
from exdate.sources.store import StoredTable
from tests.builders import day, make_df, write_market
from tests.comparing import assert_rows

FILES = {
    "origin/000001.csv": ',日期,收盘,涨跌幅,备注\n1,2024/1/8,9,-55,"a,b"\n0,2024-01-05,20,2,\n',
    "origin/000002.csv": ",日期,收盘\n0,20240105,1\n",
    "hfq/000001.csv": ",日期,收盘\n0,2024-01-05,20\n1,2024-01-08,20\n",
    "qfq/000001.csv": ",收盘,日期\r\n0,9,2024-01-05\r\n1,9,2024-01-08\r\n",
    "fhps/000001.csv": ",现金分红-现金分红比例,除权除息日,经办\n0,20,2024/01/06,甲\n1,cut",
    "fhps/000002.csv": ",除权除息日\n7,2024-01-06\n",
    "download/000001.csv": ",送转股份-送转总比例,除权除息日,现金分红-现金分红比例\n"
    "0,10,2024-1-6,3\n",
    "download/000003.csv": ",除权除息日,方案说明\n4,,待定\n",
    "download/000004.csv": "",
}


@pytest.fixture
def root(tmp_path):
    folder = tmp_path / "行情 data"
    for name, text in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode("gbk"))
    return folder


def run(spark, root, command, *options, **folders):
    path_args = [
        arg
        for name, folder in folders.items()
        for arg in (f"--{name}", str(root / folder))
    ]
    args = cli.build_parser().parse_args([command, *path_args, *options])
    return args.run(spark, args)


def read_folder_contents(folder):
    files = [
        path for path in folder.iterdir() if path.suffix == ".csv" and path.is_file()
    ]
    return {path.name: path.read_bytes().decode("gbk") for path in files}


def test_adjust_overwrites_only_requested_files(spark, root):
    (root / "out").mkdir()
    for name in ("000001.csv", "000002.csv"):
        (root / "out" / name).write_text("earlier")
    options = "--tickers", "000001", "000009"
    run(spark, root, "adjust", *options, prices="origin", actions="fhps", out="out")
    assert read_folder_contents(root / "out") == {
        "000001.csv": ",Unnamed: 0,收盘,涨跌幅,备注,前收盘价,实际涨跌幅,复权因子,日期\n"
        "0,0,20,2,,,2.0,1.02,2024-01-05\n"
        '1,1,9,-55,"a,b",18.0,-50.0,0.5,2024-01-08\n',
        "000002.csv": "earlier",
    }


def test_adjust_reads_tickers_from_file(spark, root):
    (root / "wanted.txt").write_bytes(b"000002\r\n\n000009\n")
    options = "--ticker-file", str(root / "wanted.txt")
    run(spark, root, "adjust", *options, prices="origin", actions="fhps", out="out")
    assert list(read_folder_contents(root / "out")) == ["000002.csv"]


def test_adjust_raises_on_missing_actions_folder(spark, root):
    with pytest.raises(FileNotFoundError, match="no folder"):
        run(spark, root, "adjust", prices="origin", actions="fphs", out="out")


def test_unrequested_files_are_not_opened(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "30")
    tickers_df = session.sql("SELECT '000002' AS ticker")
    folders = [str(root / name) for name in ("origin", "fhps", "out")]
    bars = adjust_price_files(session, tickers_df, *folders)
    assert_rows(bars.select("ticker", "close_price"), [("000002", 1)])


@pytest.mark.parametrize("n_tickers", [6, 60_000])
def test_only_requested_files_are_accessed_regardless_of_ticker_count(
    spark, root, n_tickers
):
    # This deliberate symlink loop makes any attempt to open or stat the file fail.
    (root / "origin" / "999999.csv").symlink_to("999999.csv")
    (root / "origin" / "000003.csv").mkdir()
    tickers = [*(f"{n:06d}" for n in range(2, n_tickers)), "../hfq/000001", "000002"]
    folders = [str(root / name) for name in ("origin", "fhps", "out")]
    bars = adjust_price_files(spark, tickers, *folders)
    assert_rows(bars.select("ticker", "close_price"), [("000002", 1)])


def test_adjust_supports_name_pattern_and_multiline_options(spark, root):
    (root / "origin" / "SH 1.A.csv").write_bytes(
        ',日期,收盘,注\n0,20240105,1,"a\nb"'.encode("gbk")
    )
    folders = {"prices": "origin", "actions": "fhps", "out": "out"}
    with pytest.raises(SystemExit, match="does not match"):
        run(spark, root, "adjust", "--tickers", "SH 1.A", **folders)
    run(
        spark,
        root,
        "adjust",
        "--tickers",
        "SH 1.A",
        "--names",
        "SH*",
        "--multiline",
        **folders,
    )
    assert read_folder_contents(root / "out")["SH 1.A.csv"].endswith(
        '0,0,1,"a\nb",,,,2024-01-05\n'
    )


def test_migration_stores_all_files_and_reconciles_record_counts(spark, tmp_path):
    texts = {
        "origin/_a.b.csv": ',注\r\n\r\n1,"x\r\n""y"""\n2,5"\n2,\n3\n4,"open\n5,6\n',
        "fhps/only header.csv": '"a\nb"',
        "fhps/open header.csv": 'a,"b\n1,2\n',
        "fhps/empty.csv": "",
        "fhps/check_log.csv": "a\n1\n",
    }
    files = [
        {"file_path": path, "file_bytes": text.encode("gbk")}
        for path, text in texts.items()
    ]
    extract_archive(make_df(spark, "csv_files", files), str(tmp_path))
    assert_rows(
        migrate_folders(spark, str(tmp_path), str(tmp_path / "out")),
        [
            ("origin", "_a.b", 0, "", 3, 2, 3, 2, 3),
            ("origin", "_a.b", 1, "注", 3, 2, 2, 2, 8),
            ("fhps", "only header", 0, "a\nb", 0, 0, 0, 0, 0),
        ],
    )
    rejected = StoredTable(spark, str(tmp_path / "out" / "rejected_records")).read()
    assert_rows(
        rejected["position", "rejected_for"], [(5, "cell_count"), (6, "open_quote")]
    )


def test_read_folder_includes_nonstandard_names_and_empty_files(spark, root):
    (root / "hfq" / "备份 (1)+%.csv").write_bytes(b"x")
    (root / "hfq" / "000005.csv").write_bytes(b"")
    statuses = check_files(
        read_folder(spark, str(root / "hfq"), "hfq", keep_empty=True)
    )
    assert_rows(
        statuses.select("file_path", "status"),
        [
            ("hfq/000001.csv", "ok"),
            ("hfq/000005.csv", "empty"),
            ("hfq/备份 (1)+%.csv", "ignored"),
        ],
    )


def test_list_files_is_evaluated_lazily(spark, root):
    files_df = list_files(spark, str(root), ["hfq", "qfq", "absent"])
    (root / "hfq" / "_late.csv").write_bytes(b"")
    (root / "hfq" / "folder.csv").mkdir()
    assert_rows(
        files_df.select("file_path"),
        [("hfq/000001.csv",), ("hfq/_late.csv",), ("qfq/000001.csv",)],
    )


@pytest.mark.parametrize("pattern", ["*", "[0-9]?????.csv", "{a,备}*.csv"])
def test_empty_file_listing_uses_same_filters_as_spark_scan(
    spark, tmp_path, monkeypatch, pattern
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    names = [
        "000001.csv",
        "000001.csv.bak",
        "备 +%.csv",
        ".a.csv",
        "_a.csv",
        "_a=1",
        "a._COPYING_",
    ]
    listings = []
    for folder, content in ((tmp_path / "filled", b"x"), (tmp_path / "empty", b"")):
        folder.mkdir()
        for name in names:
            (folder / name).write_bytes(content)
        files_df = read_folder(spark, str(folder), "hfq", pattern, keep_empty=True)
        listings.append(sorted(row.file_path for row in files_df.collect()))
    assert listings[0] == listings[1] != []


def test_audit_creates_log_and_is_idempotent(spark, root):
    expected_log = "代码,最后未记录调整日,未记录调整日,所有调整日\n000001,20240108,20240108,20240108\n"
    for _ in range(2):
        run(
            spark,
            root,
            "audit",
            prices="origin",
            hfq="hfq",
            qfq="qfq",
            actions="absent",
        )
        assert read_folder_contents(root / "absent") == {"check_log.csv": expected_log}


def test_read_audit_log_keeps_last_record_per_ticker_across_splits(spark, tmp_path):
    lines = ["", "所有调整日,代码,最后未记录调整日,未记录调整日"]
    lines += [f"{n},00{n % 3},待定," for n in range(300)]
    (tmp_path / "check_log.csv").write_bytes(
        "\r\n".join([*lines, "300,000"]).encode("gbk")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [(f"00{n % 3}", "待定", "", str(n)) for n in (297, 298, 299)]
    assert_rows(read_audit_log(session, str(tmp_path)), expected)


@pytest.mark.parametrize("content", ["", "代码,所有调整日\n000001,20240108"])
def test_audit_log_with_missing_columns_is_read_as_empty(spark, tmp_path, content):
    (tmp_path / "check_log.csv").write_bytes(content.encode("gbk"))
    assert read_audit_log(spark, str(tmp_path)).isEmpty()


def test_refresh_merges_local_and_feed_columns(spark, root):
    outcomes = run(
        spark, root, "refresh", downloads="download", actions="fhps", reports="reports"
    )
    assert read_folder_contents(root / "fhps") == {
        "000001.csv": ",送转股份-送转总比例,现金分红-现金分红比例,经办,除权除息日\n"
        "0,10,20,甲,2024/01/06\n",
        "000002.csv": FILES["fhps/000002.csv"],
        "000003.csv": ",除权除息日,方案说明\n0,,待定\n",
    }
    assert_rows(
        outcomes.drop("error"),
        [
            ("000001", "merged", "updated"),
            ("000002", "kept", "fetch_failed"),
            ("000003", "first", "updated"),
            ("000004", "kept", "no_records"),
        ],
    )
    rejected = StoredTable(spark, str(root / "reports" / "rejected_lines")).read()
    assert_rows(rejected, [("fhps/000001.csv", 3, "cell_count", "1,cut")])


def test_refresh_of_selected_tickers_can_prefer_feed_values(spark, root):
    options = "--prefer", "feed", "--tickers", "000001", "000009"
    folders = {"downloads": "download", "actions": "fhps", "reports": "reports"}
    outcomes = run(spark, root, "refresh", *options, **folders).select(
        "ticker", "status"
    )
    assert_rows(outcomes, [("000001", "updated"), ("000009", "fetch_failed")])
    histories = read_folder_contents(root / "fhps")
    assert histories["000001.csv"].endswith("0,10,3,甲,2024/01/06\n")
    assert "000003.csv" not in histories


def test_write_actions_skips_failed_files_and_continues(spark, tmp_path):
    texts = {
        "000001": '派"1"元,含税',
        "000002": "📌",
        "000003": "€",
        "000004": "",
        "../5": "a\nb",
    }
    rows = [
        {
            "ticker": ticker,
            "seq": 7,
            "ex_date": day("01-06"),
            "cash_per_10": 0.1,
            "plan_text": text,
        }
        for ticker, text in texts.items()
    ]
    (tmp_path / "000004.csv" / "in the way").mkdir(parents=True)
    write_results = write_actions(make_df(spark, "local_actions", rows), str(tmp_path))
    assert_rows(
        write_results.filter("saved").select("ticker"), [("000001",), ("../5",)]
    )
    header = ",公告日期,送转股份-送转总比例,现金分红-现金分红比例,方案说明,除权除息日\n"
    assert read_folder_contents(tmp_path) == {
        "000001.csv": f'{header}0,,,0.1,"派""1""元,含税",2024/01/06\n',
        "..%2F5.csv": f'{header}0,,,0.1,"a\nb",2024/01/06\n',
    }
    assert not list(tmp_path.glob(".draft*"))


def test_written_actions_round_trip(spark, tmp_path):
    rows = [
        ("000001", 0, "a\r\nb"),
        ("000001", 1, "c"),
        ("SH1", 0, "d"),
        ("../5", 0, "e"),
    ]
    actions = [
        dict(zip(("ticker", "seq", "plan_text"), row, strict=True)) for row in rows
    ]
    actual = file_queries.write_actions(
        spark, write_market(tmp_path, local_actions=actions)
    )
    assert_rows(actual.select("ticker", "seq", "plan_text"), rows)


def test_audit_log_and_actions_are_sorted_across_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_writer, "CHUNK_LINES", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = [n * 37 % 100 for n in range(100)]
    audit_log = make_df(session, "audit_log", [{"ticker": f"{n:03d}"} for n in numbers])
    csv_writer.write_audit_log(audit_log, str(tmp_path))
    actions = [{"ticker": "a", "seq": n, "cash_per_10": n} for n in numbers]
    write_actions(make_df(session, "local_actions", actions), str(tmp_path))
    lines_by_file = {
        name: text.splitlines()[1:]
        for name, text in read_folder_contents(tmp_path).items()
    }
    assert lines_by_file["check_log.csv"] == [f"{n:03d},,," for n in range(100)]
    assert lines_by_file["a.csv"] == [f"{n},,,{n}.0,," for n in range(100)]


def test_interrupted_write_leaves_existing_file_intact(tmp_path):
    (tmp_path / "b.csv").write_text("earlier")
    rows = {
        "file_path": ["a.csv", "b.csv"],
        "content": [b"all", b"half"],
        "is_last": [True, False],
    }
    with pytest.raises(EOFError):
        list(write_partition([pa.record_batch(rows)], f"file:{tmp_path}"))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.csv": "all",
        "b.csv": "earlier",
    }


def test_file_spanning_multiple_batches_is_written_in_order(spark, tmp_path):
    chunks = spark.range(25000, numPartitions=5).selectExpr(
        "'long.csv' AS file_path",
        "-id AS position",
        "binary(concat(id, ' ')) AS content",
    )
    assert_rows(write_files(chunks, str(tmp_path)), [("long.csv", None)])
    assert read_folder_contents(tmp_path)["long.csv"].split() == [
        str(n) for n in reversed(range(25000))
    ]


def test_extract_archive_rejects_path_traversal(spark, tmp_path):
    archive = make_df(
        spark, "csv_files", [{"file_path": "../escaped.csv", "file_bytes": b"x"}]
    )
    with pytest.raises(OSError, match="outside"):
        extract_archive(archive, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped.csv").exists()


def test_cli_lists_queries_and_stores_results(spark, data_dirs, tmp_path, capsys):
    cli.main(["list"])
    assert "trading_bounds" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "trading_bounds",
            "--data",
            data_dirs["messy"],
            "--out",
            str(tmp_path),
        ]
    )
    assert "first_date" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path / "results" / "trading_bounds")).exists()


def test_cutoffs_are_passed_to_supported_queries_and_rejected_otherwise(
    spark, data_dirs, tmp_path
):
    options = "--data", data_dirs["messy"], "--cutoffs", "2024-03-01"
    as_of_prices = run(spark, tmp_path, "query", "adjust_as_known_at", *options)
    assert_rows(as_of_prices.select("cutoff_date").distinct(), [(day("03-01"),)])
    with pytest.raises(SystemExit, match="takes no cutoffs"):
        run(spark, tmp_path, "query", "max_drawdown", *options)
