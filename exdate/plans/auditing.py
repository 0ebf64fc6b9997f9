"""Named queries that check the action records against the vendor's adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.jobs.audit import audit_tickers, store_findings
from exdate.operators import audit_reports, bars, summaries, vendor_terms
from exdate.operators.bars import BAR_KEY
from exdate.plans.common import (
    compared_bars,
    read_bars_with_divergence_flags,
    make_table_lookup,
    get_refreshed_actions,
)
from exdate.session import checkpoint
from exdate.sources.tables import Market


def audit_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the listed tickers' actions against vendor prices and store the updated log.

    One row per ticker in the log. Tickers that were not audited keep their previous row.
    """
    market = Market(spark, data_dir)
    log_table = make_table_lookup(spark, out_dir)("audit_log")
    findings = audit_tickers(market, market.actions, market.lists)
    return store_findings(log_table, findings, market.audit_log)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers can be audited and where their price series have gaps.

    One row per ticker present in any of the three series, with its day counts.
    """
    return bars.series_coverage(*Market(spark, data_dir).price_series)


def return_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily raw, hfq and qfq closes and returns with their divergence flags.

    One row per raw bar, for tickers that have all three series.
    """
    return (
        read_bars_with_divergence_flags(spark, data_dir)
        .filter("complete")
        .withColumnRenamed("close_price", "raw_close")
        .select(
            *BAR_KEY,
            *(
                f"{series}_{measure}"
                for measure in ("close", "ret")
                for series in bars.SERIES
            ),
            "hfq_flag",
            "qfq_flag",
            "detected",
        )
    )


def unrecorded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events detected by the audit that have no action record.

    One row per missing date. The nearest recorded ex-date often reveals a mistyped date.
    """
    actions = Market(spark, data_dir).actions
    return audit_reports.unrecorded_events(
        read_bars_with_divergence_flags(spark, data_dir), actions
    )


def audit_rolled_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit with weekend and holiday ex-dates rolled forward to the next bar.

    One log row per ticker with all three series, with the number of findings this resolves.
    """
    actions = Market(spark, data_dir).actions
    return audit_reports.audit_rolled_dates(
        read_bars_with_divergence_flags(spark, data_dir), actions
    )


def row_label_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of aligning series by row label, the default for file audits.

    One row per ticker with all three series, comparing its detections by label and by date.
    """
    return audit_reports.label_misalignment(*Market(spark, data_dir).price_series)


def audit_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between false positives and missed actions across tolerances.

    One row per candidate tolerance, from 5 to 200 basis points, with the resulting audit counts.
    """
    actions = Market(spark, data_dir).actions
    return audit_reports.tolerance_sweep(
        read_bars_with_divergence_flags(spark, data_dir), actions
    )


def audit_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous audit log with a new audit, so only changes need review.

    One row per audited ticker and date reported as missing in either.
    """
    market = Market(spark, data_dir)
    findings = audit_tickers(market, market.actions, market.lists)
    return audit_reports.log_changes(findings, market.audit_log)


def unconfirmed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find action records that are not confirmed by vendor prices and may be wrong.

    One row per action bar that the audit does not detect, with the likely reason.
    """
    return audit_reports.unconfirmed_actions(compared_bars(spark, data_dir))


def vendor_return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the adjusted returns with the vendor's hfq series.

    One row per ticker, with its mismatched days and their cumulative growth difference.
    """
    return audit_reports.reconcile_returns(compared_bars(spark, data_dir))


def recover_vendor_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the multiplier and cash offset of the vendor's hfq series from prices alone.

    One row per ticker and period in which both are constant. A new period indicates an action,
    however small, and a detection within a period is an audit false positive.
    """
    return vendor_terms.recover_terms(
        read_bars_with_divergence_flags(spark, data_dir).filter("complete")
    )


def repair_factors_from_vendor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store provisional adjustment factors for use until the missing records are entered.

    One row per bar. Falls back to the vendor's return only where both vendor series agree.
    """
    repaired = audit_reports.repair_factors(compared_bars(spark, data_dir))
    return make_table_lookup(spark, out_dir)("repaired_factors").replace(repaired)


def gaps_closed_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which audit findings a refresh would resolve.

    One row per missing date: whether the download explains it, and whether the factor then matches.
    """
    market = Market(spark, data_dir)
    refreshed_actions = checkpoint(
        get_refreshed_actions(market).drop("notice_date", "plan_text")
    )
    return audit_reports.gaps_closed(
        *market.price_series, market.actions, refreshed_actions
    )


def divergence_noise_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the rounding noise in vendor returns, which the tolerance must exceed.

    One row per vendor series and price band. Rounding to a cent affects low-priced stocks more.
    """
    return summaries.divergence_noise(compared_bars(spark, data_dir))
