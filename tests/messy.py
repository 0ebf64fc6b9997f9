"""Generate a small market dataset covering a wide range of data quality issues.

All data is synthetic, including the deliberately corrupted files.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import bar

TICKERS = [f"00000{n}" for n in range(1, 10)] + ["1", "000001 ", "a/b", "ｚ", "𝒜", ""]
FILE_TICKERS = [f"0900{n:02d}" for n in range(24)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
TEXTS = [None, "", "每10股派1元", ' 旧称"甲案", 待复核 ', "长" * 12000 + '",']


def generate_messy_tables(seed: int = 1, seq_step: int = 1) -> dict[str, list[dict]]:
    """Generate rows for each input table; a large ``seq_step`` makes histories span many blocks."""
    rng = Random(seed)
    start_offsets = rng.sample(range(0, 790, 4), 40) + [776, 786]
    days = sorted(
        {date(2022, 11, 1) + timedelta(s + d) for s in start_offsets for d in range(3)}
    )
    actions = {
        ticker: _generate_actions(rng, days)
        for ticker in [*TICKERS[1:], "no_bars", "one_bar"]
    }
    tables = _generate_price_series(rng, days, actions)
    tables["local_actions"] = [
        {**action, "ticker": ticker, "seq": seq * seq_step}
        for ticker, rows in actions.items()
        for seq, action in enumerate(rows)
        if rng.random() < 0.85
    ]
    tables["local_actions"][0]["plan_text"] = "📌"
    tables["feed_fetches"], tables["feed_actions"] = _generate_feed(rng, days, actions)
    tables["audit_log"] = [
        _generate_log_row(rng, ticker, days) for ticker in [*TICKERS[::2], "gone"]
    ]
    candidate_tickers = [*TICKERS[:-2], "", "flat", "one_bar", "unknown"]
    tables["ticker_lists"] = [
        {"list_id": list_id, "ticker": ticker}
        for list_id in range(5)
        for ticker in rng.choices(candidate_tickers, k=8)
        + rng.choices(FILE_TICKERS, k=10)
    ]
    tables["csv_files"] = [
        {
            "file_path": path,
            "file_bytes": content,
            "modified_at": datetime(2024, 5, 1, n % 24),
        }
        for n, (path, content) in enumerate(_files(rng, days[:25]).items())
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    rights_ex_dates = [
        day + timedelta(offset) for day in days[::9] for offset in range(-2, 2)
    ]
    tables["rights_issues"] = [
        {
            "issue_id": issue_id,
            "ticker": rng.choice([*TICKERS, "no_bars"]),
            "ex_date": _maybe_corrupt(rng, rng.choice(rights_ex_dates), 0.1, [None]),
            "rights_per_10": _maybe_corrupt(rng, rng.uniform(1, 5), 0.2),
            "subscription_price": _maybe_corrupt(rng, rng.uniform(1, 20), 0.2),
        }
        for issue_id in rng.sample(range(1000), 200)
    ]
    return tables


def _maybe_corrupt(
    rng: Random,
    value: object,
    probability: float,
    replacements: list = EDGE_CASE_NUMBERS,
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_actions(rng: Random, days: list[date]) -> list[dict]:
    dates = [days[0], days[-1], *rng.choices(days, k=7)]
    dates = [day + timedelta(rng.choice([0, 0, 0, -1, -2, 3])) for day in dates]
    rows = [
        {
            "ex_date": _maybe_corrupt(
                rng, day, 0.15, [None, days[-1] + timedelta(rng.randint(1, 9))]
            ),
            "cash_per_10": _maybe_corrupt(
                rng, rng.choice([0.1, 2.0, 3.5, 3.5, 900.0]), 0.25
            ),
            "shares_per_10": _maybe_corrupt(
                rng, rng.choice([None, None, None, 5.0, 10.0, -10.0]), 0.2
            ),
            "notice_date": _maybe_corrupt(
                rng, day - timedelta(rng.randint(-3, 90)), 0.2, [None]
            ),
            "plan_text": rng.choice(TEXTS),
        }
        for day in rng.choices(dates, k=12)
    ]
    return rows + rng.sample(rows, 2)


def _generate_price_series(
    rng: Random, days: list[date], actions: dict
) -> dict[str, list[dict]]:
    raw, hfq, qfq = [], [], []
    for ticker in TICKERS:
        ex_dates = [a["ex_date"] for a in actions.get(ticker, []) if a["ex_date"]]
        base_price = rng.uniform(3, 60)
        listed_days = days[rng.choice([0, 0, 20]) : rng.choice([None, None, -15])]
        for row_no, day in enumerate(day for day in listed_days if rng.random() < 0.93):
            base_price *= math.exp(rng.gauss(0, 0.02))
            close = round(
                base_price * 0.97 ** sum(ex_date <= day for ex_date in ex_dates), 2
            )
            raw += _generate_deliveries(rng, ticker, day, close, row_no)
            if ticker != "000008" and rng.random() < 0.95:
                hfq += _generate_deliveries(
                    rng, ticker, day, round(base_price * 2, 2), max(row_no, 3)
                )
            if rng.random() < 0.95:
                qfq += _generate_deliveries(
                    rng, ticker, day, round(base_price / 2, 2), row_no + (ticker == "1")
                )
    raw += [bar("flat", day, 5.0, volume_lots=1) for day in days]
    raw += [bar("one_bar", days[3], 8.0, vendor_pct=1.5), bar("undated", None, 1.0)]
    raw += [bar("no_close", day, None) for day in days[:3]]
    hfq += [bar("one_bar", days[5], 8.0), bar("vendor_only", days[5], 8.0)]
    qfq += [bar("one_bar", days[6], 8.0)]
    day_ranges = {
        "c1": (0, 20),
        "c2": (0, 20),
        "c3": (10, 32),
        "c0": (22, 45),
        "c9": (36, 50),
    }
    for ticker, (start, end) in day_ranges.items():
        raw += [
            bar(ticker, days[n], 9 + n % 7 / 4, volume_lots=n + 1)
            for n in range(start, end)
        ]
    return {"daily_bars": raw, "hfq_bars": hfq, "qfq_bars": qfq}


def _generate_deliveries(
    rng: Random, ticker: str, day: date, close: float, row_no: int
) -> list[dict]:
    rows = []
    for _ in range(rng.choice([1, 1, 1, 2, 4])):
        row = bar(
            ticker,
            day,
            _maybe_corrupt(rng, close, 0.03, [*EDGE_CASE_NUMBERS, close * 10]),
            row_no=_maybe_corrupt(rng, row_no, 0.03, [None]),
            vendor_pct=_maybe_corrupt(rng, 1.25, 0.3),
            open_price=_maybe_corrupt(rng, close * 0.995, 0.05),
            high_price=_maybe_corrupt(rng, close * 1.01, 0.05),
            low_price=_maybe_corrupt(rng, close * 0.99, 0.05),
            volume_lots=_maybe_corrupt(rng, rng.randint(1, 9999), 0.05, [None, 0, -1]),
        )
        row["loaded_at"] += timedelta(hours=rng.choice([0, 0, 0, 0.5, 7, 2000]))
        row["trade_date"] = _maybe_corrupt(rng, day, 0.01, [None])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_feed(
    rng: Random, days: list[date], actions: dict
) -> tuple[list[dict], list[dict]]:
    fetches, feed = [], []
    fetch_ids = iter(rng.sample(range(1000), 1000))
    for ticker in [*TICKERS[:-2], *(f"new{n}" for n in range(12))]:
        fetched_at = datetime(2024, rng.choice([3, 11, 12]), 10, 1, 45)
        records = (
            actions.get(ticker)
            or [{"cash_per_10": 1.0}] * 5 + _generate_actions(rng, days)[:2]
        )
        for _ in range(rng.randint(1, 7)):
            fetched_at += timedelta(
                seconds=rng.choice([0, 1, 1800, 1800.000001, 90000])
            )
            fetch_id = next(fetch_ids)
            fetch_ok = rng.random() < 0.8
            fetches.append(
                dict(
                    fetch_id=fetch_id,
                    ticker=ticker,
                    fetched_at=fetched_at,
                    fetch_ok=fetch_ok,
                )
            )
            for seq, record in enumerate(
                rng.sample(records, rng.choice([0, 1, 2, len(records)]))
            ):
                cash = _maybe_corrupt(
                    rng, record["cash_per_10"], 0.3, [None, 0.0, 4.25]
                )
                feed.append(
                    {**record, "fetch_id": fetch_id, "seq": seq, "cash_per_10": cash}
                )
    return fetches, [*feed, {"fetch_id": -1, "seq": 0, "ex_date": days[0]}]


def _generate_log_row(rng: Random, ticker: str, days: list[date]) -> dict:
    dates = [f"{day:%Y%m%d}" for day in rng.sample(days, 60)]
    missing = rng.choice([None, "", "|".join(dates), f" {'| '.join(dates * 2)}||soon|"])
    last_missing = rng.choice([None, "", dates[0]])
    return dict(
        ticker=ticker,
        last_missing_date=last_missing,
        missing_dates=missing,
        all_dates=missing,
    )


def _files(rng: Random, days: list[date]) -> dict[str, bytes]:
    def generate_date_cell(day: date) -> str:
        valid_dates = [
            f"{day}",
            f"{day:%Y%m%d}",
            f"{day.year}/{day.month}/{day.day}",
            f" {day} 00:00:00",
        ]
        invalid_dates = [
            "",
            "待定",
            "2023-02-30",
            "20231301",
            "2023-1/5",
            "2023-01",
            "0000-01-01",
        ]
        return _maybe_corrupt(
            rng, rng.choice(valid_dates), 0.08, [*invalid_dates, f"{day}T00:00"]
        )

    def generate_number_cell(number: float) -> str:
        edge_cases = [
            "",
            "--",
            "nan",
            "inf",
            "1d",
            "0x10",
            "1e999",
            " 7.5 ",
            "+.5",
            "2.",
            "1e1",
            "0",
        ]
        return _maybe_corrupt(rng, f"{number:.2f}", 0.15, edge_cases)

    files = {}
    for ticker in FILE_TICKERS:
        for folder in ("origin", "hfq", "qfq"):
            ex_date_factor = 0.9 if folder == "origin" else 1
            rows = [
                {
                    "日期": generate_date_cell(day),
                    "收盘": generate_number_cell(
                        (20 + n % 3) * ex_date_factor ** (n // 8)
                    ),
                    "涨跌幅": generate_number_cell(1.5),
                    "备注": rng.choice(["", "a,b", 'say "hi"']),
                }
                for n, day in enumerate(days)
            ]
            files[f"{folder}/{ticker}.csv"] = _generate_file(
                rng, rows[rng.choice([0, 0, 0, 2]) :]
            )
        for folder in ("fhps", "download"):
            rows = [
                {
                    "除权除息日": generate_date_cell(
                        day - timedelta(rng.choice([0, 0, 1]))
                    ),
                    "现金分红-现金分红比例": generate_number_cell(rng.randint(1, 9)),
                    "送转股份-送转总比例": rng.choice(["", "", "5", "-10"]),
                    "公告日期": generate_date_cell(day - timedelta(30)),
                    "方案说明": rng.choice(TEXTS) or "",
                    f"{folder}_only": rng.choice(["", "x"]),
                }
                for day in rng.choices(days[::4], k=6)
            ]
            files[f"{folder}/{ticker}.csv"] = _generate_file(rng, rows)
    files = {path: content for path, content in files.items() if rng.random() < 0.9}
    audit_log = "代码,所有调整日,未记录调整日,最后未记录调整日\n7,1,1,1\n7,2|3,3,3\n7,4\n090001,,,\n"
    action_csv = "\n\r\n,除权除息日,方案说明\n0,2023-01-05,".encode("gbk")
    return files | {
        "fhps/check_log.csv": audit_log.encode("gbk"),
        "fhps/090001.csv.bak": action_csv,
        "fhps/090001 (1).csv": action_csv,
        "old/fhps/090001.csv": action_csv,
        "fhps/091000.csv": b"",
        "download/091000.csv": action_csv + "半".encode("gbk")[:1],
        "download/091001.csv": action_csv + b'"left open, and cut',
        "origin/091002.csv": b"\r\n\n",
    }


def _generate_file(rng: Random, rows: list[dict]) -> bytes:
    columns = [name for name in rows[0] if rng.random() < 0.97]
    rng.shuffle(columns)
    lines = [
        [_maybe_corrupt(rng, row_no, 0.05, ["", "1.5", 3]), *map(row.get, columns)]
        for row_no, row in enumerate(rows)
    ]
    header = ["", *columns]
    body = rng.choice(
        [lines] * 8 + [lines[::-1], [*lines, [], header, *lines[-4:]], []]
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([header, *body])
    content = buffer.getvalue().encode(_maybe_corrupt(rng, "gbk", 0.04, ["utf-8"]))
    return _maybe_corrupt(rng, content, 0.15, [content[:-9], content[:-9], b""])
