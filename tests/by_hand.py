"""Pure-Python reference implementations of the file jobs and merge, used to verify Spark output."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from tests.builders import read_table

PRICE_FILE = re.compile(r"(origin|hfq|qfq)/([0-9]{6})\.csv")
ACTION_FILE = re.compile(r"(fhps|download)/([0-9]{6})\.csv")
LOG_HEADER = ["代码", "最后未记录调整日", "未记录调整日", "所有调整日"]


class Bar(NamedTuple):
    trade_date: date
    row_no: int | None
    close: float | None
    vendor_pct: float | None


class Action(NamedTuple):
    ex_date: date | None
    cash: float | None
    shares: float | None
    notice_date: date | None
    plan_text: str | None


def to_date(text: str | None) -> date | None:
    date_text = (text or "").strip(" ").split(" ")[0]
    for pattern in (
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
        r"(\d{4})(\d\d)(\d\d)",
    ):
        if match := re.fullmatch(pattern, date_text, re.ASCII):
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


def to_number(value: object, numeric_type: type = float) -> float | None:
    try:
        return numeric_type(value) if math.isfinite(numeric_type(value)) else None
    except (TypeError, ValueError):
        return None


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Parse GBK-encoded CSV content into a header and records."""
    lines = [
        line.removesuffix("\r") for line in content.decode("gbk", "replace").split("\n")
    ]
    rows = [next(csv.reader([line])) for line in lines if line]
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_complete_records(content: bytes, required_columns: list[str]) -> list[dict]:
    header, rows = parse_csv(content)
    if not set(required_columns) <= set(header):
        return []
    complete_rows = [row for row in rows if len(row) == len(header)]
    return [{**dict(zip(header, row, strict=True)), 0: row[0]} for row in complete_rows]


def parse_bars(content: bytes) -> list[Bar]:
    return [
        Bar(
            trade_date,
            to_number(row[0], int),
            to_number(row["收盘"]),
            to_number(row.get("涨跌幅")),
        )
        for row in parse_complete_records(content, ["日期", "收盘"])
        if (trade_date := to_date(row["日期"]))
    ]


def file_actions(content: bytes) -> list[Action]:
    return [
        Action(
            to_date(row["除权除息日"]),
            to_number(row.get("现金分红-现金分红比例")),
            to_number(row.get("送转股份-送转总比例")),
            to_date(row.get("公告日期")),
            row.get("方案说明") or None,
        )
        for row in parse_complete_records(content, ["除权除息日"])
    ]


class Archive:
    """A data folder's CSV files, with parsed bars and actions keyed by (folder, ticker)."""

    def __init__(self, data_dir: str) -> None:
        self.rows = read_table(data_dir, "csv_files")
        self.files = {row["file_path"]: row["file_bytes"] for row in self.rows}
        self.listed = {row["ticker"] for row in read_table(data_dir, "ticker_lists")}
        self.bars, self.actions = {}, {}
        for path, content in self.files.items():
            if match := PRICE_FILE.fullmatch(path):
                latest_by_date = {bar.trade_date: bar for bar in parse_bars(content)}
                self.bars[match.groups()] = sorted(latest_by_date.values())
            elif match := ACTION_FILE.fullmatch(path):
                self.actions[match.groups()] = file_actions(content)
        records = parse_complete_records(
            self.files.get("fhps/check_log.csv", b""), LOG_HEADER
        )
        self.log = {row["代码"]: tuple(map(row.get, LOG_HEADER[1:])) for row in records}

    def adjusted(self) -> list[tuple]:
        return [
            (ticker, *row)
            for (folder, ticker), bars in self.bars.items()
            if folder == "origin"
            for row in adjust(bars, self.actions.get(("fhps", ticker), []))
        ]


def ratio(top: float | None, bottom: float | None) -> float | None:
    return top / bottom if top is not None and bottom else None


def returns(closes: list[float | None]) -> list[float | None]:
    daily_returns, prev_close = [], None
    for close in closes:
        filled_close = prev_close if close is None else close
        price_ratio = ratio(filled_close, prev_close)
        daily_returns.append(None if price_ratio is None else price_ratio - 1)
        prev_close = filled_close
    return daily_returns


def adjust(bars: list[Bar], actions: list[Action]) -> list[tuple]:
    """Return (date, index, close, action count, previous close, percent change, factor) per bar."""
    actions_by_bar = defaultdict(list)
    for action in actions:
        if (
            bars
            and action.ex_date
            and bars[0].trade_date <= action.ex_date <= bars[-1].trade_date
        ):
            actions_by_bar[sum(bar.trade_date < action.ex_date for bar in bars)].append(
                action
            )
    rows = []
    for n, (bar, daily_return) in enumerate(
        zip(bars, returns([bar.close for bar in bars]), strict=True)
    ):
        prev_close = bars[n - 1].close if n else None
        for action in actions_by_bar[n]:
            ex_dividend_price = (
                None if prev_close is None else prev_close - (action.cash or 0) / 10
            )
            prev_close = ratio(ex_dividend_price, 1 + (action.shares or 0) / 10)
        if actions_by_bar[n]:
            price_ratio = ratio(bar.close, prev_close)
            daily_return = None if price_ratio is None else price_ratio - 1
        pct_change = None if daily_return is None else daily_return * 100
        if n == 0 and not actions_by_bar[n]:
            pct_change = bar.vendor_pct
        factor = None if pct_change is None else pct_change / 100 + 1
        rows.append(
            (
                bar.trade_date,
                n,
                bar.close,
                len(actions_by_bar[n]),
                prev_close,
                pct_change,
                factor,
            )
        )
    return rows


def audit_by_label(
    raw: list[Bar], hfq: list[Bar], qfq: list[Bar], actions: list[Action]
) -> tuple:
    """Return a ticker's last missing ex-date, missing ex-dates and all detected ex-dates."""
    series_returns = [returns([bar.close for bar in raw])]
    for vendor_bars in (hfq, qfq):
        closes = {
            bar.row_no: bar.close for bar in vendor_bars if bar.row_no is not None
        }
        series_returns.append(returns([closes.get(bar.row_no) for bar in raw]))
    detected = [
        bar.trade_date
        for bar, raw_ret, *vendor_rets in zip(raw, *series_returns, strict=True)
        if None not in (raw_ret, *vendor_rets)
        and all(abs(raw_ret - vendor_ret) > 0.003 for vendor_ret in vendor_rets)
    ]
    recorded = {action.ex_date for action in actions}
    missing = [f"{ex_date:%Y%m%d}" for ex_date in detected if ex_date not in recorded]
    return (
        max(missing, default=""),
        "|".join(missing),
        "|".join(f"{d:%Y%m%d}" for d in detected),
    )


def merge(download: list[Action], stored: list[Action]) -> list[Action]:
    by_date = {}
    for action in download + stored:
        if action.ex_date:
            field_pairs = zip(action, by_date.get(action.ex_date, action), strict=True)
            by_date[action.ex_date] = Action(
                *(old if new is None else new for new, old in field_pairs)
            )
    return [by_date[ex_date] for ex_date in sorted(by_date)]


def group_actions_by_owner(
    rows: list[dict], key_column: str
) -> dict[object, dict[int, Action]]:
    """Group actions by ``key_column``, in ascending ``seq`` order."""
    histories = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row["seq"]):
        amounts = to_number(row["cash_per_10"]), to_number(row["shares_per_10"])
        action = Action(row["ex_date"], *amounts, row["notice_date"], row["plan_text"])
        histories[row[key_column]][row["seq"]] = action
    return histories


def merge_downloads_sequentially(data_dir: str) -> list[tuple]:
    """Merge each successful download, oldest first, and return the resulting histories."""
    histories = group_actions_by_owner(read_table(data_dir, "local_actions"), "ticker")
    downloads = group_actions_by_owner(read_table(data_dir, "feed_actions"), "fetch_id")
    fetches = read_table(data_dir, "feed_fetches")
    for fetch in sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        download = downloads[fetch["fetch_id"]]
        stored = histories[fetch["ticker"]]
        if fetch["fetch_ok"] and download:
            merged = dict(
                enumerate(merge(list(download.values()), list(stored.values())))
            )
            histories[fetch["ticker"]] = merged if stored else download
    return [
        (t, seq, *action)
        for t, rows in histories.items()
        for seq, action in rows.items()
    ]
