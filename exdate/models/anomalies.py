"""Score raw bars by how likely they are to be data errors.

A real move or corporate action causes a persistent price shift, while a bad tick reverts the next
day. The score therefore measures how far a bar deviates from both adjacent bars: in its adjusted
close, relative to the ticker's typical move, and in its ratio to the vendor's series. Invalid
values also raise the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.numbers import double
from exdate.functions.windows import BY_ORDINAL, UNBOUNDED_FRAME
from exdate.operators.audit_reports import compare_with_vendor
from exdate.operators.bars import BAR_KEY, VENDOR_SERIES
from exdate.operators.factors import with_factors


def _evidence_weight(magnitude: str, midpoint: float) -> str:
    """Build SQL mapping a magnitude to a weight in [0, 1) that equals 0.5 at ``midpoint``."""
    return f"(1 - 1 / (1 + pow(({magnitude}) / {double(midpoint)}, 4)))"


_OUTSIDE_RANGE = """
    CASE WHEN low_price <= high_price
         THEN greatest(ln(close_price) - ln(high_price), ln(low_price) - ln(close_price), 0D)
    END"""

# Independent error signals, each between 0 and 1.
EVIDENCE = {
    "no_usable_close": "if(close_price > 0, 0D, 0.99D)",
    "close_outside_range": f"0.95D * {_evidence_weight(_OUTSIDE_RANGE, 0.005)}",
    "high_below_low": "if(high_price < low_price, 0.8D, 0D)",
    "bad_volume": "CASE WHEN volume_lots < 0 THEN 0.7D WHEN volume_lots = 0 THEN 0.3D END",
    "vendor_mismatch": f"0.9D * {_evidence_weight('vendor_blip', 0.02)}",
    "spike": f"if(vendor_blip < 0.005, 0.2D, 0.9D) * {_evidence_weight('own_blip / typical_move', 12)}",
}


def _spike_size(column: str) -> str:
    """Build SQL for how far a value lies beyond both non-null neighbours, or 0 if between them."""
    lag_diff = f"({column} - lag({column}) IGNORE NULLS OVER ({BY_ORDINAL}))"
    lead_diff = f"({column} - lead({column}) IGNORE NULLS OVER ({BY_ORDINAL}))"
    return (
        f"least(abs({lag_diff}), abs({lead_diff})) * int({lag_diff} * {lead_diff} > 0)"
    )


def score_bars(
    raw: DataFrame, hfq: DataFrame, qfq: DataFrame, actions: DataFrame
) -> DataFrame:
    """Assign each current raw bar a ``score`` in [0, 1] and its strongest signal as ``reason``."""
    passthrough_cols = ("high_price", "low_price", "volume_lots")
    median_abs_return = f"percentile_approx(abs(ln(adj_factor)), 0.5, 100) OVER ({BY_ORDINAL} {UNBOUNDED_FRAME})"
    vendor_spikes = ", ".join(_spike_size(f"{series}_gap") for series in VENDOR_SERIES)
    prob_valid = " * ".join(f"(1 - {name})" for name in EVIDENCE)
    signals = ", ".join(
        f"struct({name} AS weight, '{name}' AS name)" for name in EVIDENCE
    )
    return (
        with_factors(
            compare_with_vendor(raw, hfq, qfq, actions, carry=passthrough_cols)
        )
        .selectExpr(
            "*",
            "ln(close_price * back_factor) AS level",
            *(f"ln(close_price) - ln({s}_close) AS {s}_gap" for s in VENDOR_SERIES),
        )
        .selectExpr(
            "*",
            f"{_spike_size('level')} AS own_blip",
            f"least({vendor_spikes}) AS vendor_blip",
            f"greatest({median_abs_return}, 0.005D) AS typical_move",
        )
        .selectExpr(
            "*",
            *(f"coalesce({signal}, 0D) AS {name}" for name, signal in EVIDENCE.items()),
        )
        .selectExpr(
            *BAR_KEY,
            "bar_id",
            "close_price",
            f"1 - {prob_valid} AS score",
            f"greatest({signals}, struct(0.1D AS weight, 'none' AS name)).name AS reason",
        )
    )
