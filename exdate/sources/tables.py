"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from exdate.sources.drift import read_with_schema_drift

_BAR_FIELDS = (
    "bar_id BIGINT, ticker STRING, row_no BIGINT, trade_date DATE, close_price DOUBLE"
)
_ACTION_FIELDS = (
    "seq BIGINT, ex_date DATE, cash_per_10 DOUBLE, shares_per_10 DOUBLE, "
    "notice_date DATE, plan_text STRING"
)

SCHEMAS = {
    "daily_bars": (
        f"{_BAR_FIELDS}, vendor_pct DOUBLE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
        "volume_lots BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "hfq_bars": f"{_BAR_FIELDS}, loaded_at TIMESTAMP_NTZ",
    "qfq_bars": f"{_BAR_FIELDS}, loaded_at TIMESTAMP_NTZ",
    "local_actions": f"ticker STRING, {_ACTION_FIELDS}",
    "feed_fetches": (
        "fetch_id BIGINT, ticker STRING, fetched_at TIMESTAMP_NTZ, fetch_ok BOOLEAN, "
        "error_text STRING"
    ),
    "feed_actions": f"fetch_id BIGINT, {_ACTION_FIELDS}",
    "audit_log": "ticker STRING, last_missing_date STRING, missing_dates STRING, all_dates STRING",
    "ticker_lists": "list_id BIGINT, ticker STRING",
    "rights_issues": (
        "issue_id BIGINT, ticker STRING, ex_date DATE, rights_per_10 DOUBLE, "
        "subscription_price DOUBLE"
    ),
    "csv_files": "file_path STRING, file_bytes BINARY, modified_at TIMESTAMP_NTZ",
}

# The raw, backward-adjusted (hfq) and forward-adjusted (qfq) price series.
PRICE_TABLES = ("daily_bars", "hfq_bars", "qfq_bars")

# Tables whose rows pass through to the stored bars and action histories.
_PASSTHROUGH_TABLES = ("daily_bars", "local_actions", "feed_actions")


@dataclass(frozen=True)
class Market:
    """Reader for a folder of input tables, each stored as a ``<name>.parquet`` file or folder.

    With ``all_columns``, bars and actions include any extra columns found in their files. Jobs that
    persist these tables need this, at the cost of scanning the Parquet footers. Extra columns may
    have arbitrary names, and their types may differ between files.
    """

    spark: SparkSession
    folder: str
    all_columns: bool = False

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table; its declared columns come first and have their declared types."""
        return self._read(name, [self.path(name)])

    def part(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read a subset of the files in a table's folder."""
        return self._read(name, files, basePath=self.path(name))

    def _read(self, name: str, paths: Sequence[str], **options: str) -> DataFrame:
        if self.all_columns and name in _PASSTHROUGH_TABLES:
            return read_with_schema_drift(self.spark, paths, SCHEMAS[name], **options)
        return self.spark.read.options(**options).schema(SCHEMAS[name]).parquet(*paths)

    @property
    def deliveries(self) -> DataFrame:
        """All unadjusted bar deliveries, including replays and corrections."""
        return self.table("daily_bars")

    @property
    def price_series(self) -> list[DataFrame]:
        """Bar deliveries for the raw, hfq and qfq series."""
        return [self.table(name) for name in PRICE_TABLES]

    @property
    def actions(self) -> DataFrame:
        """Recorded dividends and bonus share issues, applied in ``seq`` order."""
        return self.table("local_actions")

    @property
    def rights(self) -> DataFrame:
        """Rights issues offered to existing shareholders."""
        return self.table("rights_issues")

    @property
    def fetches(self) -> DataFrame:
        """All attempts to download a ticker's corporate actions."""
        return self.table("feed_fetches")

    @property
    def feed(self) -> DataFrame:
        """Corporate actions returned by the fetches."""
        return self.table("feed_actions")

    @property
    def audit_log(self) -> DataFrame:
        """Results of previous audits, one row per ticker."""
        return self.table("audit_log")

    @property
    def lists(self) -> DataFrame:
        """User-requested tickers, one row per list entry."""
        return self.table("ticker_lists")

    @property
    def files(self) -> DataFrame:
        """An archive of landed CSV files, one row per file."""
        return self.table("csv_files")
