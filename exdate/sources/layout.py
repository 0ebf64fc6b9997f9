"""The vendor's file names and column headers."""

from dataclasses import dataclass

# Folders of per-ticker files: raw and vendor-adjusted prices, stored and downloaded actions.
RAW_FOLDER = "origin"
PRICE_FOLDERS = (RAW_FOLDER, "hfq", "qfq")
HISTORY_FOLDER = "fhps"
DOWNLOAD_FOLDER = "download"
ACTION_FOLDERS = (HISTORY_FOLDER, DOWNLOAD_FOLDER)

# Ticker files are named after the six-digit ticker code. The audit log is in the history folder.
TICKER_PATTERN = "[0-9]" * 6
LOG_FILE = "check_log.csv"

# Column name to CSV header mappings for each file type, in output column order.
PRICE_HEADERS = {
    "trade_date": "日期",
    "close_price": "收盘",
    "vendor_pct": "涨跌幅",
}
ADJUSTED_HEADERS = {
    "prev_close": "前收盘价",
    "true_pct": "实际涨跌幅",
    "adj_factor": "复权因子",
}
ACTION_HEADERS = {
    "notice_date": "公告日期",
    "shares_per_10": "送转股份-送转总比例",
    "cash_per_10": "现金分红-现金分红比例",
    "plan_text": "方案说明",
    "ex_date": "除权除息日",
}
LOG_HEADERS = {
    "ticker": "代码",
    "last_missing_date": "最后未记录调整日",
    "missing_dates": "未记录调整日",
    "all_dates": "所有调整日",
}


@dataclass(frozen=True)
class Dialect:
    """CSV read options: a glob for ticker file ``names`` and whether records can span lines.

    Unless ``multiline`` is set, each line is a record, so an unmatched quote corrupts only its line.
    """

    names: str = TICKER_PATTERN
    multiline: bool = False


VENDOR_DIALECT = Dialect()
GENERIC_DIALECT = Dialect(names="?*", multiline=True)
