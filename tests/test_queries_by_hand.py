"""Test named queries with no SQL equivalent using Python reference code and round trips."""

import csv
import io
import json
import re

from tests import by_hand
from tests.builders import read_table
from tests.by_hand import Archive
from tests.comparing import assert_rows, parametrize_queries, run_named_statement


def is_gbk_encodable(actions):
    text = "".join(action.plan_text or "" for action in actions)
    return text.encode("gbk", "ignore").decode("gbk") == text


def all_bars(archive):
    return [(*key, *bar) for key, bars in archive.bars.items() for bar in bars]


def all_actions(archive):
    return [
        (*key, seq, *action)
        for key, rows in archive.actions.items()
        for seq, action in enumerate(rows)
    ]


@parametrize_queries("load_price_files")
def test_load_price_files_matches_archive(result, data_dir):
    assert_rows(result, all_bars(Archive(data_dir)))


@parametrize_queries("read_vendor_series", on=["messy"])
def test_read_vendor_series_matches_archive(result, data_dir):
    bars = all_bars(Archive(data_dir))
    assert_rows(result, [(bar[0].replace("origin", "raw"), *bar[1:-1]) for bar in bars])


@parametrize_queries("read_bars", on=["messy"])
def test_read_bars_preserves_extra_columns(result, data_dir):
    raw_bars = [bar[1:] for bar in all_bars(Archive(data_dir)) if bar[0] == "origin"]
    assert_rows(result.drop_columns("record"), raw_bars)
    notes = {json.loads(record).get("备注") for record in result["record"].to_pylist()}
    assert {"", "a,b", 'say "hi"'} <= notes


@parametrize_queries("normalize_dates", on=["messy"])
def test_normalize_dates_matches_reference(result):
    rows = result.to_pylist()
    assert [row["trade_date"] for row in rows] == [
        by_hand.to_date(r["date_text"]) for r in rows
    ]
    assert 0 < result["trade_date"].null_count < result.num_rows


@parametrize_queries("load_action_files")
def test_load_action_files_matches_archive(result, data_dir):
    assert_rows(result, all_actions(Archive(data_dir)))


@parametrize_queries("read_actions", on=["messy"])
def test_read_actions_matches_archive(result, data_dir):
    assert_rows(
        result, [row[1:] for row in all_actions(Archive(data_dir)) if row[0] == "fhps"]
    )


@parametrize_queries("read_audit_log")
def test_read_audit_log_matches_archive(result, data_dir):
    assert_rows(
        result, [(ticker, *dates) for ticker, dates in Archive(data_dir).log.items()]
    )


@parametrize_queries("check_csv_files")
def test_check_csv_files_accounts_for_every_line(result, data_dir):
    expected = []
    for path, content in Archive(data_dir).files.items():
        header, records = by_hand.parse_csv(content)
        if by_hand.PRICE_FILE.fullmatch(path):
            required_cols = {"日期", "收盘"}
            parsed_keys = [b.trade_date for b in by_hand.parse_bars(content)]
        else:
            required_cols = {"除权除息日"}
            parsed_keys = range(len(by_hand.file_actions(content)))
        counts = [0, 0, 0, 0]
        if not (
            by_hand.PRICE_FILE.fullmatch(path) or by_hand.ACTION_FILE.fullmatch(path)
        ):
            status = "ignored"
        elif not header:
            status = "empty"
        elif not required_cols <= set(header):
            status = "bad_header"
        elif not records:
            status = "no_records"
        else:
            n_loaded = len(set(parsed_keys))
            counts = [
                len(records),
                len(records) - len(parsed_keys),
                len(parsed_keys) - n_loaded,
                n_loaded,
            ]
            status = "has_rejects" if counts[1] else "ok"
        expected.append((path, status, len(content), *counts))
    assert_rows(result, expected)


@parametrize_queries("adjust_price_files")
def test_adjust_price_files_matches_reference(result, data_dir):
    archive = Archive(data_dir)
    assert_rows(result, [row for row in archive.adjusted() if row[0] in archive.listed])


@parametrize_queries("write_adjusted", on=["messy"])
def test_adjusted_files_round_trip(result, data_dir):
    assert_rows(result, [row[:4] + row[5:] for row in Archive(data_dir).adjusted()])


@parametrize_queries("audit_price_files")
def test_audit_price_files_matches_reference(result, data_dir):
    archive = Archive(data_dir)
    log = dict(archive.log)
    for ticker in archive.listed:
        series = [
            archive.bars.get((folder, ticker)) for folder in ("origin", "hfq", "qfq")
        ]
        if all(series):
            log[ticker] = by_hand.audit_by_label(
                *series, archive.actions.get(("fhps", ticker), [])
            )
    assert_rows(result, [(ticker, *dates) for ticker, dates in log.items()])


@parametrize_queries("refresh_action_files")
def test_action_files_are_merged(result, data_dir):
    actions, expected = Archive(data_dir).actions, []
    for ticker in {ticker for _, ticker in actions}:
        download = actions.get(("download", ticker))
        stored = actions.get(("fhps", ticker))
        if not download:
            outcome, rows = "kept", stored or []
        elif stored is None:
            outcome, rows = "first", download
        else:
            outcome, rows = "merged", by_hand.merge(download, stored)
        expected += [(ticker, seq, *action, outcome) for seq, action in enumerate(rows)]
    assert_rows(result, expected)


@parametrize_queries("export_action_histories")
def test_export_reports_every_record(result, data_dir):
    expected = []
    histories = by_hand.group_actions_by_owner(
        read_table(data_dir, "local_actions"), "ticker"
    )
    for ticker, rows in histories.items():
        status = "saved" if is_gbk_encodable(rows.values()) else "save_failed"
        for row_index, (seq, action) in enumerate(rows.items()):
            date_text = f"{action.ex_date:%Y/%m/%d}" if action.ex_date else ""
            expected.append((ticker, seq, row_index, date_text, status))
    assert_rows(result, expected)
    assert set(result["status"].to_pylist()) == {"saved", "save_failed"}


@parametrize_queries("write_actions", on=["messy"])
def test_exported_histories_round_trip(result, data_dir):
    histories = by_hand.group_actions_by_owner(
        read_table(data_dir, "local_actions"), "ticker"
    )
    expected = [
        (ticker, row_index, *action._replace(plan_text=action.plan_text or None))
        for ticker, rows in histories.items()
        if is_gbk_encodable(rows.values())
        for row_index, action in enumerate(rows.values())
    ]
    assert_rows(result, expected)


def compute_column_profiles(data_dir):
    for file in read_table(data_dir, "csv_files"):
        path_match = re.fullmatch(
            r"(origin|hfq|qfq|fhps|download)/([^/]+)\.csv", file["file_path"]
        )
        # Append a sentinel line to detect an unclosed quote, which would include it in the field.
        text = file["file_bytes"].decode("gbk", "replace") + "\nend"
        *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
        if not path_match or not records or path_match[0] == "fhps/check_log.csv":
            continue
        header, *records = records
        valid_records = [record for record in records if len(record) == len(header)]
        n_rejected = len(records) - len(valid_records) + (last_record != ["end"])
        for col_index, col_name in enumerate(header):
            cells = [record[col_index] for record in valid_records if record[col_index]]
            counts = (
                len(valid_records),
                n_rejected,
                len(cells),
                len(set(cells)),
                sum(map(len, cells)),
            )
            yield *path_match.groups(), col_index, col_name, *counts


@parametrize_queries("migrate_file_archive")
def test_archive_migration_preserves_every_cell(result, data_dir):
    assert_rows(result, compute_column_profiles(data_dir))


@parametrize_queries("write_audit_log", on=["messy"])
def test_audit_log_round_trip(result, data_dir):
    log = read_table(data_dir, "audit_log")
    assert_rows(result, [[value or "" for value in row.values()] for row in log])


@parametrize_queries("stream_price_file_arrivals")
def test_arrivals_count_each_file_once(result, data_dir):
    archive, expected = Archive(data_dir), []
    arrival_times = {row["file_path"]: row["modified_at"] for row in archive.rows}
    folders = ("origin", "hfq", "qfq")
    for ticker in {ticker for _, ticker in archive.bars}:
        series = [archive.bars.get((folder, ticker), []) for folder in folders]
        last_date = series[0][-1].trade_date if series[0] else None
        ready_at = (
            max(arrival_times[f"{f}/{ticker}.csv"] for f in folders)
            if all(series)
            else None
        )
        expected.append((ticker, *map(len, series), last_date, ready_at))
    assert_rows(result, expected)


@parametrize_queries("stream_refresh_actions")
def test_streamed_history_matches_sequential_merge(result, data_dir):
    assert_rows(result, by_hand.merge_downloads_sequentially(data_dir))


@parametrize_queries("adjust_requested_with_restart")
def test_restart_processes_each_ticker_in_exactly_one_attempt(result, data_dir):
    requested = {row["ticker"] for row in read_table(data_dir, "ticker_lists")}
    adjusted = run_named_statement(data_dir, "adjust_prices").to_pylist()
    expected = [list(row.values()) for row in adjusted if row["ticker"] in requested]
    assert_rows(result.drop_columns("attempt"), expected)
    ticker_attempts = result.group_by(["ticker", "attempt"]).aggregate([])
    assert ticker_attempts.num_rows == len(ticker_attempts["ticker"].unique())
    assert set(ticker_attempts["attempt"].to_pylist()) == {1, 2}
