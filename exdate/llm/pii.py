"""PII detection and redaction using high-confidence patterns and a boosted-tree classifier.

High-recall patterns generate candidate spans, which may overlap. Gradient-boosted trees score each
candidate on its format and context, and thresholds calibrated on held-out examples select the spans
to redact. Only training collects data to the driver, as a bounded sample. Detection is a single SQL
projection over the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from exdate.functions.expressions import named_exprs, string_literals
from exdate.llm.boosting import Tree, fit_trees, predict_margins
from exdate.llm.calibration import fit_platt_slope, sigmoid
from exdate.llm.frames import materialize, unpack_row
from exdate.llm.pii_patterns import (
    CANDIDATE_PATTERNS,
    HIGH_CONFIDENCE_PATTERNS,
    KINDS,
    PREFILTERS,
    Pattern,
    features,
    matches,
)
from exdate.llm.sql_text import let, prefix_scan

_KIND_NAMES = f"array({string_literals(KINDS)})"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling ``slope``, and a probability threshold per PII kind."""

    trees: Sequence[Tree]
    slope: float
    thresholds: Sequence[float]

    def probability(self, span: str) -> str:
        """Return a SQL expression for the probability that a candidate span is PII."""
        margin = let(
            _feature_array(span),
            lambda f: " + ".join(tree.sql(f) for tree in self.trees),
        )
        return f"1 / (1 + exp(-{self.slope!r}D * {margin}))"


def fit_span_model(
    labelled_df: DataFrame, sample_rows: int = 20_000, precision: float = 0.98
) -> SpanModel:
    """Fit on ``text`` and its ground-truth ``spans`` (structs of ``kind``, ``start``, ``stop``).

    At most ``sample_rows`` candidates are used. A quarter are held out to calibrate probabilities
    and to choose, for each kind, the lowest threshold of at least 0.5 that achieves ``precision``.
    If no threshold does, all candidates of that kind are rejected.
    """
    label_expr = (
        f"exists(spans, s -> s.kind = {_KIND_NAMES}[c.kind] AND s.start = c.start "
        "AND s.stop = c.stop)"
    )
    sample_df = (
        _add_prefilter_flags(labelled_df, "spans")
        .selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode({_all_matches(CANDIDATE_PATTERNS)}) AS c",
        )
        .selectExpr(
            "draw",
            f"int({label_expr} <=> true)",
            "c.kind",
            f"{_feature_array('c')} AS f",
        )
        .orderBy("draw", "f")
        .limit(sample_rows)
    )
    rows = [
        [text_hash, label, kind, *f]
        for text_hash, label, kind, f in materialize(sample_df).collect()
    ]
    table = np.array(rows, np.int64).reshape(len(rows), 3 + len(features("c")))
    held_out, labels, kinds, feature_matrix = (
        table[:, 0] % 4 == 0,
        table[:, 1],
        table[:, 2],
        table[:, 3:],
    )
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        predict_margins(trees, feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope = fit_platt_slope(margins, labels == 1)
    probabilities = sigmoid(slope * margins)
    thresholds = [
        _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in range(len(KINDS))
    ]
    return SpanModel(trees, slope, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` detected in each full ``text``, and the ``redacted`` text.

    A span has a ``kind``, ``start`` and ``stop`` offsets in code points, and a ``probability``.
    High-confidence matches are flagged ``certain`` and always retained; a candidate contained in
    another span is dropped. Each group of overlapping spans becomes one tag such as ``<EMAIL>``.

    A null text has no spans and stays null. Rows are processed independently. Other columns are
    preserved, and existing output columns are overwritten.
    """

    def build_span_expr(is_candidate: bool, probability: str) -> str:
        return (
            f"struct(_c.start AS start, -_c.stop AS minus_stop, {is_candidate} AS is_candidate, "
            f"{probability} AS probability, _c.kind AS kind)"
        )

    thresholds = (
        f"array({', '.join(f'{threshold!r}D' for threshold in model.thresholds)})"
    )
    high_confidence = f"transform({_all_matches(HIGH_CONFIDENCE_PATTERNS)}, _c -> {build_span_expr(False, '1D')})"
    scored = f"transform({_all_matches(CANDIDATE_PATTERNS)}, _c -> {build_span_expr(True, model.probability('_c'))})"
    accepted = f"filter({scored}, _c -> _c.probability >= {thresholds}[_c.kind])"
    detections_df = (
        _add_prefilter_flags(documents, "struct(*) AS row")
        .selectExpr(
            "row", "text", f"sort_array(concat({high_confidence}, {accepted})) AS found"
        )
        .selectExpr(
            "*",
            f"{prefix_scan('transform(found, s -> -s.minus_stop)', _greatest)} AS covered",
        )
    )
    spans_expr = (
        "transform(filter(found, (s, i) -> NOT s.is_candidate OR "
        "-s.minus_stop > nvl(get(covered, i - 1), 0)), "
        f"s -> struct({_KIND_NAMES}[s.kind] AS kind, s.start AS start, -s.minus_stop AS stop, "
        "NOT s.is_candidate AS certain, s.probability AS probability))"
    )
    return unpack_row(
        detections_df,
        spans=spans_expr,
        redacted=f"if(size(found) = 0, row.text, {_redaction_expr()})",
    )


def _greatest(first: str, second: str) -> str:
    return f"greatest({first}, {second})"


def _add_prefilter_flags(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.selectExpr(*columns, "nvl(text, '') AS text").withColumns(
        named_exprs(**PREFILTERS)
    )


def _all_matches(patterns: Sequence[Pattern]) -> str:
    return f"concat({', '.join(map(matches, patterns))})"


def _feature_array(span: str) -> str:
    return f"array({', '.join(features(span))})"


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        accepted = labels[probabilities >= threshold]
        if len(accepted) and accepted.mean() >= precision:
            return float(threshold)
    return 2.0


def _redaction_expr() -> str:
    """Build SQL replacing ``found`` spans with tags. UTF-32 avoids scanning to each offset."""

    def build_redacted_text(utf32_text: str) -> str:
        def slice_text(start: str, stop: str) -> str:
            # The decoder strips one leading byte order mark, so prepend one to preserve the text.
            slice_bytes = (
                f"substr({utf32_text}, 4 * {start} + 1, 4 * ({stop} - {start}))"
            )
            return f"decode(concat(X'0000FEFF', {slice_bytes}), 'UTF-32')"

        prev_stop = "nvl(get(covered, i - 1), 0)"
        tagged = f"concat({slice_text(prev_stop, 's.start')}, '<', upper({_KIND_NAMES}[s.kind]), '>')"
        segments = (
            f"transform(found, (s, i) -> if(s.start < {prev_stop}, '', {tagged}))"
        )
        return f"concat(array_join({segments}, ''), {slice_text('array_max(covered)', 'length(text)')})"

    return let("encode(text, 'UTF-32')", build_redacted_text)
