"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of margin values. Raking rescales the cells'
sampling probabilities one margin at a time until all marginal targets are met, which preserves the
associations between margins in the corpus (Deming and Stephan, 1940).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, named_exprs, quoted
from exdate.llm.frames import adaptive_join, compacted, materialize, unpack_row
from exdate.llm.sql_text import nested_literal, string_literal, uniform

# Target token share per listed value, as a mapping or a DataFrame of ``value`` and ``share``.
Shares = Mapping[str, float] | DataFrame
# Target shares keyed by margin column.
Targets = Mapping[str, Shares]

_CELLS_PER_TASK = 100_000
# Key for all values not listed in a margin's targets; listed values are prefixed with "=".
_REMAINDER_KEY = "rest"
# Raking has stalled when a pass changes the fit by less than this fraction of the remaining error.
_STALL_THRESHOLD = 0.002

# Cells at probability 1 are saturated (``full``), so the other cells absorb the whole adjustment.
# When scaling down, this holds until the first saturated cell drops below 1.
_SCALE_FACTOR_EXPR = """
    CASE WHEN goal >= supply * (1 - 1E-9) THEN 1E3
         WHEN partial = 0 THEN nvl(try_divide(goal, full * least_full), 0)
         WHEN goal >= full + partial THEN (goal - full) / partial
         ELSE least(goal / (full + partial), greatest((goal - full) / partial, 1 / least_full))
    END"""


@dataclass(frozen=True)
class RakingResult:
    """The fitted ``cells`` and per-value fit diagnostics for the ``margins``.

    Each row of ``cells`` has the ``cell`` (its margin values as a string array), its ``tokens``,
    its ``probability``, and ``unmet``, the margins on which its value misses the target. Each row
    of ``margins`` has the ``margin``, a ``value`` (null for all unlisted values combined), its
    ``target`` and ``reached`` shares of the sample, and whether the target is ``met``.
    """

    cells: DataFrame
    margins: DataFrame


def tempered_targets(
    documents: DataFrame,
    margins: Sequence[str],
    tokens_expr: str,
    exponent: float = 0.7,
    budget: float = 0.5,
) -> dict[str, DataFrame]:
    """Compute temperature-scaled targets, proportional to token counts raised to ``exponent``.

    Every non-null ``value`` with tokens gets a ``share``, and null gets the remainder. Shares are
    capped at the tokens available for each value when sampling a ``budget`` fraction of the corpus.
    """
    cells = _count_tokens_per_cell(documents, margins, tokens_expr)
    return {
        margin: _temper_shares(
            cells.groupBy(*exprs(f"cell[{m}] AS value")).agg(
                *exprs("sum(tokens) AS tokens")
            ),
            exponent,
            budget,
        )
        for m, margin in enumerate(margins)
    }


def rake(
    documents: DataFrame,
    targets: Targets,
    tokens_expr: str,
    budget: float = 0.5,
    tolerance: float = 1e-4,
) -> RakingResult:
    """Fit sampling probabilities that meet all ``targets``, for any number of cells.

    ``budget`` is the fraction of the corpus's tokens to sample. If a margin's shares sum to less
    than 1, the remainder goes to its unlisted values and null combined. Shares of values absent
    from the data are redistributed. Probabilities are capped at 1, as there is no oversampling.

    ``tolerance`` bounds each margin's total shortfall or excess, as a share of the sample.
    Iteration stops on convergence, or when it stalls because the targets conflict or exceed the
    available tokens. In that case the result reports the unmet targets.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError("mixing needs a margin, and a budget above 0 and at most 1")
    margins = list(targets)
    share_tables = [
        _share_table(documents.sparkSession, shares) for shares in targets.values()
    ]
    remainders = list(map(_validate_remaining_share, margins, share_tables))
    cells = _count_tokens_per_cell(documents, margins, tokens_expr).selectExpr(
        "*", f"{budget}D AS factor"
    )
    n_cells, total_tokens = cells.selectExpr("count(*)", "nvl(sum(tokens), 1)").first()
    n_tasks = _task_count(n_cells)
    target_tokens = budget * total_tokens
    for m, (shares, remainder) in enumerate(zip(share_tables, remainders, strict=True)):
        cells = _with_share(cells, m, shares, remainder)
    cells = _with_goals(_materialize_cells(cells, n_tasks), len(margins), target_tokens)
    while True:
        cells = _run_raking_pass(cells, len(margins), n_tasks)
        error, delta = _convergence_metrics(
            _summarize_margins(cells, margins, target_tokens)
        )
        if error <= tolerance or delta <= _STALL_THRESHOLD * error:
            return _build_raking_result(
                cells, margins, target_tokens, tolerance, converged=error <= tolerance
            )


def sample_mixture(
    documents: DataFrame,
    targets: Targets,
    tokens_expr: str,
    identity: str = "doc_id",
    budget: float = 0.5,
    seed: int = 0,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add each document's raked sampling ``probability`` and a ``selected`` flag.

    ``tokens_expr`` and ``identity`` are SQL expressions. Null or negative token counts are treated
    as 0, and cells without tokens are never selected. Sampling hashes ``identity`` and ``seed``, so
    it is deterministic and duplicate rows get the same result. ``unmet`` lists any margins on which
    the target for the document's value cannot be met. Existing columns with the output names are
    overwritten.

    ``documents`` is scanned twice, or once if ``totals`` provides token counts pre-aggregated by
    the margin columns. Only when the cell table is too large to broadcast is ``documents``
    shuffled, with one extra scan to detect skewed cells.
    """
    raked = rake(
        documents if totals is None else totals, targets, tokens_expr, budget
    ).cells
    cells = compacted(raked.selectExpr("to_json(cell) AS cell", "probability", "unmet"))
    keyed_documents = documents.selectExpr(
        "struct(*) AS row",
        f"to_json({_cell_key(targets)}) AS cell",
        f"{uniform(str(seed), identity)} AS draw",
    )
    return unpack_row(
        adaptive_join(keyed_documents, cells, "cell", spread="draw", how="left"),
        probability="nvl(probability, 0)",
        selected="draw < nvl(probability, 0)",
        unmet="nvl(unmet, '')",
    )


def _share_table(spark: SparkSession, shares: Shares) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares
    map_literal = nested_literal(dict(shares), "MAP<STRING, DOUBLE>")
    return (
        spark.range(1)
        .coalesce(1)
        .selectExpr(f"explode({map_literal}) AS (value, share)")
    )


def _validate_remaining_share(margin: str, shares: DataFrame) -> float:
    """Validate a margin's shares and return the unallocated remainder (1 minus their sum)."""
    min_share, total_share, is_unique = shares.selectExpr(
        "nvl(min(share), 0)", "nvl(sum(share), 0)", "count(DISTINCT value) = count(*)"
    ).first()
    if not is_unique:
        raise ValueError(f"the values of {margin} must be distinct and not null")
    if min_share < 0 or total_share > 1 + 1e-9:
        raise ValueError(
            f"the shares of {margin} must be at least 0 and add up to at most 1"
        )
    return max(1 - float(total_share), 0.0)


def _cell_key(margins: Iterable[str]) -> str:
    return f"array({', '.join(f'string({quoted(margin)})' for margin in margins)})"


def _count_tokens_per_cell(
    documents: DataFrame, margins: Sequence[str], tokens_expr: str
) -> DataFrame:
    """Sum ``tokens`` per ``cell``, dropping cells with no tokens."""
    return _materialize_with_stats(
        documents.selectExpr(
            f"{_cell_key(margins)} AS cell", f"greatest({tokens_expr}, 0) AS tokens"
        )
        .groupBy("cell")
        .agg(*exprs("double(sum(tokens)) AS tokens"))
        .filter("tokens > 0")
    )


def _task_count(n_cells: int) -> int:
    return n_cells // _CELLS_PER_TASK + 1


def _materialize_cells(cells: DataFrame, n_tasks: int) -> DataFrame:
    return materialize(cells.coalesce(n_tasks)).coalesce(n_tasks)


def _materialize_with_stats(cells: DataFrame) -> DataFrame:
    """Materialize the cells, caching them first to get accurate size statistics.

    A checkpoint inherits its plan's size estimate. Each join of the cells with their own aggregates
    would square that estimate, until computing it took longer than the raking itself.
    """
    cached = cells.persist()
    try:
        return _materialize_cells(cached, _task_count(cached.count()))
    finally:
        cached.unpersist()


def _with_share(
    cells: DataFrame, m: int, shares: DataFrame, remainder: float
) -> DataFrame:
    """Add each cell's grouping ``key`` for margin ``m`` and that key's target ``share``."""
    lookup = shares.selectExpr("string(value) AS value", "double(share) AS share")
    return cells.join(lookup, F.expr(f"cell[{m}] = value"), "left").selectExpr(
        *cells.columns,
        f"nvl(concat('=', value), '{_REMAINDER_KEY}') AS key{m}",
        f"nvl(share, {remainder}D) AS share{m}",
    )


def _with_goals(cells: DataFrame, n_margins: int, target_tokens: float) -> DataFrame:
    """Convert each ``share`` to a ``goal`` by splitting ``target_tokens`` over the keys present."""
    stack_args = ", ".join(f"{m}, key{m}, share{m}" for m in range(n_margins))
    key_shares = cells.selectExpr(
        f"stack({n_margins}, {stack_args}) AS (margin, key, share)"
    ).distinct()
    share_totals = dict(key_shares.groupBy("margin").sum("share").collect())
    goal_exprs = {
        f"goal{m}": f"{target_tokens}D * nvl(try_divide(share{m}, {share_totals.get(m, 0)}D), 0)"
        for m in range(n_margins)
    }
    return cells.withColumns(named_exprs(**goal_exprs)).drop(
        *(f"share{m}" for m in range(n_margins))
    )


def _run_raking_pass(cells: DataFrame, n_margins: int, n_tasks: int) -> DataFrame:
    """Rescale factors to each margin's goals in turn, saving the old probabilities in ``before``.

    Aggregates are joined back to the cells so that a value with many cells is spread across tasks.
    If the cells fit in one task, window functions are used instead, so the pass runs as one job.
    Each extra job, broadcast and checkpoint would consume memory and threads even for few cells.
    """
    cells = cells.withColumns(named_exprs(before="least(factor, 1)"))
    if n_tasks == 1:
        for m in range(n_margins):
            cells = _rescale_factors(
                cells.selectExpr(
                    "*", *_margin_sum_exprs(m, f"OVER (PARTITION BY key{m})")
                ),
                cells,
            )
        return _materialize_cells(cells, n_tasks)
    for m in range(n_margins):
        margin_sums = cells.groupBy(f"key{m}").agg(*exprs(*_margin_sum_exprs(m)))
        cells = _materialize_cells(
            _rescale_factors(cells.join(margin_sums, f"key{m}"), cells), n_tasks
        )
    return _materialize_with_stats(cells)


def _margin_sum_exprs(m: int, window: str = "") -> list[str]:
    """Build the per-key aggregates that ``_SCALE_FACTOR_EXPR`` needs for margin ``m``."""
    return [
        f"max(goal{m}) {window} AS goal",
        f"sum(tokens) {window} AS supply",
        f"sum(if(factor >= 1, tokens, 0)) {window} AS full",
        f"sum(if(factor < 1, tokens * factor, 0)) {window} AS partial",
        f"min(if(factor >= 1, factor, NULL)) {window} AS least_full",
    ]


def _rescale_factors(cells_with_sums: DataFrame, cells: DataFrame) -> DataFrame:
    """Rescale each factor using its key's aggregates and select the columns of ``cells``."""
    return cells_with_sums.withColumns(
        named_exprs(factor=f"least(factor * {_SCALE_FACTOR_EXPR}, 1E9)")
    ).select(cells.columns)


def _summarize_margins(
    cells: DataFrame, margins: Sequence[str], target_tokens: float
) -> DataFrame:
    """Compute each margin key's target share, achieved share and change in the last pass."""
    stack_args = ", ".join(
        f"{string_literal(name)}, key{m}, goal{m}" for m, name in enumerate(margins)
    )
    return (
        cells.selectExpr(
            "*", f"stack({len(margins)}, {stack_args}) AS (margin, key, goal)"
        )
        .groupBy("margin", "key")
        .agg(
            *exprs(
                f"max(goal) / {target_tokens}D AS target",
                f"sum(tokens * least(factor, 1)) / {target_tokens}D AS reached",
                f"sum(tokens * abs(least(factor, 1) - before)) / {target_tokens}D AS moved",
            )
        )
    )


def _convergence_metrics(summary: DataFrame) -> tuple[float, float]:
    """Return the largest margin error and the total change in the last pass."""
    error_expr = "greatest(sum(greatest(reached - target, 0)), sum(greatest(target - reached, 0)))"
    rows = (
        summary.groupBy("margin")
        .agg(*exprs(error_expr, "sum(moved)"))
        .drop("margin")
        .collect()
    )
    return max(rows, default=(0.0, 0.0))


def _build_raking_result(
    cells: DataFrame,
    margins: Sequence[str],
    target_tokens: float,
    tolerance: float,
    converged: bool,
) -> RakingResult:
    met_expr = (
        "true" if converged else f"abs(reached - target) <= {tolerance}D * target"
    )
    summary = _summarize_margins(cells, margins, target_tokens).selectExpr(
        "*", f"{met_expr} AS met"
    )
    for m, name in enumerate(margins):
        unmet_keys = summary.filter(f"NOT met AND margin = {string_literal(name)}")
        cells = cells.join(
            unmet_keys.selectExpr(f"key key{m}", f"margin unmet{m}"), f"key{m}", "left"
        )
    unmet_expr = f"concat_ws(',', {', '.join(f'unmet{m}' for m in range(len(margins)))}) AS unmet"
    value_expr = f"if(key = '{_REMAINDER_KEY}', NULL, substr(key, 2)) AS value"
    return RakingResult(
        cells.selectExpr(
            "cell", "tokens", "least(factor, 1) AS probability", unmet_expr
        ),
        summary.selectExpr("margin", value_expr, "target", "reached", "met"),
    )


def _temper_shares(
    token_counts: DataFrame, exponent: float, budget: float
) -> DataFrame:
    """Compute shares proportional to ``tokens ** exponent``, capped at the available tokens.

    Redistributing the excess can cap further values, so the scale is raised until the set of capped
    values stops growing.
    """
    weight = f"pow(tokens, {exponent}D)"
    total_tokens, weight_sum = token_counts.selectExpr(
        "nvl(sum(tokens), 1)", f"nvl(sum({weight}), 1)"
    ).first()
    max_share = f"tokens / {total_tokens * budget}D"
    scale, prev_n_capped = 1 / weight_sum, 0
    while True:
        is_capped = f"{max_share} < {scale}D * {weight}"
        n_capped, capped_share, weight_sum = token_counts.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, {max_share}, 0))",
            f"sum(if({is_capped}, 0, {weight}))",
        ).first()
        if n_capped <= prev_n_capped or not weight_sum:
            break
        scale = (1 - capped_share) / weight_sum
        prev_n_capped = n_capped
    share_expr = f"least({max_share}, {scale}D * {weight}) AS share"
    return token_counts.filter("value IS NOT NULL").selectExpr("value", share_expr)
