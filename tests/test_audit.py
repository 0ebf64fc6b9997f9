"""Test the corporate action audit against hand-calculated results."""

import pytest

from exdate.operators.alignment import align_days, align_series, unstack_series
from exdate.operators.audit import audit_actions, upsert_audit_log
from exdate.operators.bars import stack_series
from tests.builders import make_df, history, series
from tests.comparing import assert_rows

DAYS = ["01-02", "01-03", "01-04", "01-08", "01-09"]
RAW = [10, 11, 5.5, 4.5, 4.95]
CLOSES_WITH_TWO_ACTIONS = (
    RAW,
    [10, 11, 12.1, 10.89, 11.979],
    [4.1322, 4.5455, 5, 4.5, 4.95],
)
BOTH_EX_DATES = "20240104|20240108"


def price_series(spark, **cases):
    """Build raw, hfq and qfq DataFrames from each ticker's closes; shorter series start later."""
    tables = [], [], []
    for ticker, close_series in cases.items():
        days = DAYS[: len(close_series[0])]
        for rows, closes in zip(tables, close_series, strict=True):
            rows += series(
                ticker, dict(zip(days[len(days) - len(closes) :], closes, strict=True))
            )
    return [make_df(spark, "hfq_bars", rows) for rows in tables]


@pytest.mark.parametrize(("match", "missed"), [("exact", "20240108"), ("rolled", "")])
def test_audit_log_lists_detected_and_unrecorded_ex_dates(spark, match, missed):
    tables = price_series(
        spark,
        recorded=CLOSES_WITH_TWO_ACTIONS,
        on_saturday=CLOSES_WITH_TWO_ACTIONS,
        no_history=CLOSES_WITH_TWO_ACTIONS,
        quiet=(RAW, RAW, RAW),
        no_qfq=(RAW, CLOSES_WITH_TWO_ACTIONS[1], []),
    )
    actions = history([("01-04", 1, 1), ("01-08", 1, 1)], ticker="recorded")
    actions += history(
        [("01-04", 1, 1), ("01-06", 1, 1), (None, 1, 1)], ticker="on_saturday"
    )
    existing_log = [
        {"ticker": ticker, "missing_dates": "19900101"}
        for ticker in ("quiet", "no_qfq")
    ]
    actions_df = make_df(spark, "local_actions", actions)
    findings = audit_actions(align_series(*tables), actions_df, match=match)
    assert_rows(
        upsert_audit_log(make_df(spark, "audit_log", existing_log), findings),
        [
            ("recorded", "", "", BOTH_EX_DATES),
            ("on_saturday", missed, missed, BOTH_EX_DATES),
            ("no_history", "20240108", BOTH_EX_DATES, BOTH_EX_DATES),
            ("quiet", "", "", ""),
            ("no_qfq", "", "19900101", ""),
        ],
    )


def test_both_adjusted_series_must_strictly_exceed_tolerance(spark):
    tables = price_series(
        spark,
        at_tolerance=([4, 4], [4, 5], [4, 5]),
        one_series=([4, 4], [4, 6], [4, 4]),
        opposite_ways=([4, 4], [4, 6], [4, 2]),
        from_zero=([0, 4], [4, 6], [4, 6]),
    )
    findings = audit_actions(
        align_series(*tables), make_df(spark, "local_actions", []), 0.25
    )
    assert_rows(
        findings.filter("all_dates != ''").select("ticker"), [("opposite_ways",)]
    )


@pytest.mark.parametrize(
    ("on", "detected"), [("trade_date", "20240104"), ("row_no", "20240103")]
)
def test_aligning_on_row_number_shifts_late_starting_series(spark, on, detected):
    stacked = stack_series(*price_series(spark, late=([4, 4, 4], [4, 6], [4, 6])))
    aligned = align_days(unstack_series(stacked), on)
    assert (
        audit_actions(aligned, make_df(spark, "local_actions", [])).first().all_dates
        == detected
    )
