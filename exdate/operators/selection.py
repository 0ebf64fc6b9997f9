"""Filter a job's input to the requested tickers before any shuffle.

A request's statistics are computed once and reused to filter any number of DataFrames. Small
requests use a broadcast semi join. Larger ones use a Bloom filter to drop nearly all non-matching
rows, followed by a join to remove the false positives.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, string_literals
from exdate.operators.bars import current_bars
from exdate.operators.sizing import tasks_for_files
from exdate.session import checkpoint

# Maximum size of the request's hash table or Bloom filter sent to each executor.
BROADCAST_BYTES = 16 << 20

# Maximum ticker count for broadcasting a few date or numeric columns per ticker (about 32 MB).
BROADCAST_TICKERS = 500_000

# Parquet skips row groups using an IN filter up to this many tickers, and a range filter beyond it.
_MAX_PUSHDOWN_TICKERS = 64
_HASH_ENTRY_BYTES = 64
# Setting five bits of a 64-bit word per ticker gives a false positive rate of about 1 in 200.
_TICKERS_PER_WORD, _BITS_PER_TICKER = 4, 5


@dataclass(frozen=True)
class TickerRequest:
    """A request for ``count`` distinct ``tickers``, fixed for the whole run.

    ``condition`` is a predicate that matches all of them and can be pushed down to Parquet.
    """

    tickers: DataFrame
    count: int
    n_bytes: int
    condition: str

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows for the requested tickers, preserving duplicates."""
        return self.settle(self.prune(df))

    def prune(self, df: DataFrame) -> DataFrame:
        """Prefilter to the requested tickers without a shuffle; false positives may remain."""
        filtered_df = df.filter(self.condition)
        if self.count <= _MAX_PUSHDOWN_TICKERS:
            return filtered_df
        if self._fits_broadcast:
            return self._matched(filtered_df, F.broadcast(self.tickers), "left_semi")
        return filtered_df.filter(self._may_hold())

    def settle(self, pruned_df: DataFrame) -> DataFrame:
        """Remove false positives left by ``prune``, ideally once rows are partitioned by ticker."""
        if self.count <= _MAX_PUSHDOWN_TICKERS or self._fits_broadcast:
            return pruned_df
        # Spark would push a semi join down and shuffle a hot ticker's rows before deduplication.
        return self._matched(pruned_df, self.tickers.hint("merge"), "inner")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``select`` filters out."""
        if self.count <= _MAX_PUSHDOWN_TICKERS:
            return df.filter(f"({self.condition}) IS NOT TRUE")
        tickers = F.broadcast(self.tickers) if self._fits_broadcast else self.tickers
        return self._matched(df, tickers, "left_anti")

    @property
    def _fits_broadcast(self) -> bool:
        return self.n_bytes + self.count * _HASH_ENTRY_BYTES <= BROADCAST_BYTES

    @staticmethod
    def _matched(df: DataFrame, tickers: DataFrame, how: str) -> DataFrame:
        join_condition = F.expr("rows.ticker = wanted.ticker")
        return (
            df.alias("rows")
            .join(tickers.alias("wanted"), join_condition, how)
            .select("rows.*")
        )

    @property
    def _n_words(self) -> int:
        return min(
            math.ceil(self.count / _TICKERS_PER_WORD), max(BROADCAST_BYTES // 8, 1)
        )

    @cached_property
    def _bloom_filter(self) -> DataFrame:
        """The Bloom filter, built in parallel, as a single row with an array of 64-bit words."""
        word_index, bitmask = _bloom_bits(self._n_words)
        zero_words_df = self.tickers.sparkSession.range(self._n_words).selectExpr(
            "int(id)", "0L"
        )
        return checkpoint(
            self.tickers.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
            .union(zero_words_df)
            .groupBy("word")
            .agg(*exprs("bit_or(bits) AS bits"))
            .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
        )

    def _may_hold(self) -> Column:
        word_index, bitmask = exprs(*_bloom_bits(self._n_words))
        return (
            F.get(self._bloom_filter.scalar(), word_index).bitwiseAND(bitmask)
            == bitmask
        )


Tickers = TickerRequest | DataFrame | Collection[str] | None


def build_ticker_request(spark: SparkSession, tickers: Tickers) -> TickerRequest | None:
    """Build a request from a collection of names or a DataFrame's ``ticker`` column.

    ``None`` means all tickers and is returned unchanged. Names are matched exactly; duplicates
    and nulls are dropped.
    """
    if tickers is None or isinstance(tickers, TickerRequest):
        return tickers
    if isinstance(tickers, str):
        raise TypeError("tickers must be a collection of names, not one name")
    if isinstance(tickers, DataFrame):
        tickers_df = tickers.select("ticker").dropna().distinct()
        names = [name for (name,) in tickers_df.take(_MAX_PUSHDOWN_TICKERS + 1)]
        return (
            _request_from_table(tickers_df)
            if len(names) > _MAX_PUSHDOWN_TICKERS
            else _request_from_names(spark, names)
        )
    names = list(set(tickers) - {None})
    if len(names) > _MAX_PUSHDOWN_TICKERS:
        return _request_from_table(spark.createDataFrame(pa.table({"ticker": names})))
    return _request_from_names(spark, names)


def select_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter to the given tickers, or return all rows if ``tickers`` is ``None``."""
    return (
        df
        if tickers is None
        else build_ticker_request(df.sparkSession, tickers).select(df)
    )


def requested_bars(deliveries: DataFrame, tickers: Tickers) -> DataFrame:
    """Return current bars for the given tickers (all if ``None``), prefiltering at the scan."""
    if tickers is None:
        return current_bars(deliveries)
    request = build_ticker_request(deliveries.sparkSession, tickers)
    n_tasks = min(tasks_for_files(deliveries), request.count)
    return request.settle(current_bars(request.prune(deliveries), n_tasks))


def broadcast_if_small(df: DataFrame, n_tickers: int) -> DataFrame:
    """Add a broadcast hint to a narrow, one-row-per-ticker DataFrame if it is small enough."""
    return F.broadcast(df) if n_tickers <= BROADCAST_TICKERS else df


def _request_from_names(spark: SparkSession, names: Collection[str]) -> TickerRequest:
    literals = string_literals(sorted(names))
    tickers_df = spark.sql(
        f"SELECT explode(CAST(array({literals}) AS ARRAY<STRING>)) AS ticker"
    )
    condition = f"ticker IN ({literals})" if names else "false"
    return TickerRequest(tickers_df, len(names), len(literals.encode()), condition)


def _request_from_table(tickers: DataFrame) -> TickerRequest:
    tickers_df = checkpoint(tickers)
    count, n_bytes, min_ticker, max_ticker = tickers_df.selectExpr(
        "count(*)", "sum(octet_length(ticker))", "min(ticker)", "max(ticker)"
    ).first()
    condition = f"ticker >= {string_literals([min_ticker])} AND ticker <= {string_literals([max_ticker])}"
    return TickerRequest(tickers_df, count, n_bytes, condition)


def _bloom_bits(n_words: int) -> tuple[str, str]:
    """Return SQL expressions for a ticker's Bloom filter word index and bitmask.

    All of a ticker's bits are in one word, so each probe needs only one memory read.
    """
    bit_positions = (
        f"int(shiftright(xxhash64(ticker), {6 * i}) & 63)"
        for i in range(_BITS_PER_TICKER)
    )
    word_index = (
        f"int(shiftrightunsigned(xxhash64(ticker), {6 * _BITS_PER_TICKER}) % {n_words})"
    )
    return word_index, " | ".join(
        f"shiftleft(1L, {position})" for position in bit_positions
    )
