"""Document fingerprints that support recovering the digests of changed paragraphs.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
digests of a text's distinct paragraphs. Each digest is inserted into three cells, each storing a
count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the
shared paragraphs, regardless of document length. The difference is decoded by *peeling*: reading
digests from pure cells (those with a single digest) and removing them, which exposes more pure
cells. If decoding stalls, both tables are rebuilt at a larger size.

Tables are stored sparsely, and all operations are row-level Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from exdate.functions.expressions import quoted
from exdate.llm.frames import unpack_row
from exdate.llm.sql_text import let

# Cells per subtable. With three subtables, a fingerprint decodes about 25 differing paragraphs.
SUBTABLE_WIDTH = 16

_NUM_SUBTABLES = 3
# Each retry grows the table 8x; the final width exceeds any possible paragraph count.
_GROWTH_BITS, _RETRIES = 3, 10
_PEELING_PASSES = 16
_FORMAT_TAG = f"iblt{_NUM_SUBTABLES}x{SUBTABLE_WIDTH}"
_ITEMS_TYPE = "ARRAY<STRUCT<digest: BIGINT, count: INT>>"


def fingerprint_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column, a string of at most 2 KB computed from the full text.

    Paragraphs are whitespace-trimmed lines; order and duplicates are ignored. Null text is treated
    as empty. Other columns are preserved, and an existing ``fingerprint`` column is overwritten.
    """
    sketches_df = documents.selectExpr(
        "struct(*) AS row", f"{sketch(quoted(text_col))} AS sketch"
    )
    return unpack_row(sketches_df, fingerprint=serialize_sketch("sketch"))


def compare_versions(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add a paragraph-level diff of the texts in ``old_col`` and ``new_col``.

    ``removed`` and ``added`` hold the ``xxhash64`` digests of paragraphs found in only one version,
    and ``attempts`` is the number of table sizes tried. ``likeness`` is the Jaccard similarity of
    the paragraph sets, or 1 if both texts are empty or null. Each row is compared independently,
    and existing columns with these names are overwritten.
    """
    sketches_df = pairs.selectExpr(
        "struct(*) AS row",
        f"{sketch(quoted(old_col))} AS old",
        f"{sketch(quoted(new_col))} AS new",
    )
    return _with_difference(sketches_df, diff_sketches("old", "new"))


def compare_fingerprints(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the same columns as ``compare_versions``, using stored fingerprints instead of texts.

    If either fingerprint is null or the difference is too large to decode, ``likeness``,
    ``removed`` and ``added`` are null. Fall back to ``compare_versions`` for those rows.
    """
    sketches_df = pairs.selectExpr(
        "struct(*) AS row",
        f"{_parse_fingerprint(quoted(old_col))} AS old",
        f"{_parse_fingerprint(quoted(new_col))} AS new",
    )
    return _with_difference(
        sketches_df,
        _decode_difference("old", "new", "old.cells", "new.cells", retries=0),
    )


def sketch(text: str) -> str:
    """Return SQL for a struct of paragraph ``digests``, their count ``n`` and IBLT ``cells``."""
    paragraphs = (
        rf"transform(split(nvl({text}, ''), '\n'), _line -> btrim(_line, ' \t\r'))"
    )
    digests = (
        f"array_distinct(transform(array_remove({paragraphs}, ''), _p -> xxhash64(_p)))"
    )
    return let(
        digests,
        lambda d: f"struct(size({d}) AS n, {_build_iblt(d, f'{SUBTABLE_WIDTH}L')} AS cells, {d} AS digests)",
    )


def serialize_sketch(sketch_col: str) -> str:
    """Return SQL that serializes a sketch as a format tag, paragraph count and non-empty cells."""
    cell = "concat_ws(':', string(_c.place), string(_c.count), hex(_c.digest), hex(_c.proof))"
    cells = f"transform({sketch_col}.cells, _c -> {cell})"
    return f"concat_ws(' ', '{_FORMAT_TAG}', string({sketch_col}.n), {cells})"


def diff_sketches(old_col: str, new_col: str) -> str:
    """Return SQL that diffs two sketch columns into a struct of the ``compare_versions`` fields."""
    old_cells, new_cells = (
        f"if(_attempt = 0, {sketch_col}.cells, {_build_iblt(f'{sketch_col}.digests', '_width')})"
        for sketch_col in (old_col, new_col)
    )
    return _decode_difference(old_col, new_col, old_cells, new_cells, _RETRIES)


def _with_difference(df: DataFrame, diff_expr: str) -> DataFrame:
    fields = {
        name: f"outcome.{name}" for name in ("likeness", "removed", "added", "attempts")
    }
    return unpack_row(df.selectExpr("row", f"{diff_expr} AS outcome"), **fields)


def _cell_struct(index: str, count: str, digest: str, checksum: str) -> str:
    return f"struct({index} AS place, {count} AS count, {digest} AS digest, {checksum} AS proof)"


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}), 24)"


def _parse_fingerprint(fingerprint: str) -> str:
    cell = _cell_struct(
        "bigint(_f[0])",
        "int(_f[1])",
        "bigint(conv(_f[2], 16, -10))",
        "bigint(conv(_f[3], 16, 10))",
    )
    return let(
        f"split({fingerprint}, ' ')",
        lambda tokens: (
            f"struct(int({tokens}[1]) AS n, transform(transform(slice({tokens}, 3, size({tokens})), "
            f"_w -> split(_w, ':')), _f -> {cell}) AS cells)"
        ),
    )


def _iblt_entries(digest: str, count: str, width: str) -> str:
    """Return SQL for the entries, one per subtable, that insert a digest with a given ``count``."""
    indices = (
        f"{i} * {width} + pmod(xxhash64({digest}, {i}), {width})"
        for i in range(_NUM_SUBTABLES)
    )
    return f"array({', '.join(_cell_struct(index, count, digest, _checksum(digest)) for index in indices)})"


def _build_iblt(digests: str, width: str) -> str:
    return _sum_cells(
        f"flatten(transform({digests}, _d -> {_iblt_entries('_d', '1', width)}))"
    )


def _sum_cells(entries: str) -> str:
    """Return SQL that aggregates entries by cell index and drops all-zero cells."""
    merged_cell = _cell_struct(
        "_a.place",
        "_a.count + _b.count",
        "_a.digest ^ _b.digest",
        "_a.proof ^ _b.proof",
    )

    def aggregate_runs(sorted_entries: str, run_ends: str) -> str:
        run_start = f"nvl(get({run_ends}, _k - 1), 0)"
        run_tail = f"slice({sorted_entries}, {run_start} + 2, _end - {run_start} - 1)"
        return (
            f"filter(transform({run_ends}, (_end, _k) -> aggregate({run_tail}, {sorted_entries}[{run_start}], "
            f"(_a, _b) -> {merged_cell})), _s -> _s.digest != 0 OR _s.count != 0 OR _s.proof != 0)"
        )

    def find_run_ends(sorted_entries: str) -> str:
        run_end = f"if(_e.place <=> get({sorted_entries}, _k + 1).place, 0, _k + 1)"
        return f"filter(transform({sorted_entries}, (_e, _k) -> {run_end}), _end -> _end > 0)"

    return let(
        f"sort_array({entries})",
        lambda arr: let(find_run_ends(arr), lambda ends: aggregate_runs(arr, ends)),
    )


def _peel_cells(cells: str) -> str:
    """Return SQL that iteratively peels pure cells into decoded items, or null if cells remain."""

    def extract_pure_items(count: int) -> str:
        is_pure = f"_c.count = {count} AND _c.proof = {_checksum('_c.digest')}"
        # Deduplicate on the digest: array_distinct hashes numbers but compares structs pairwise.
        pure_cells = f"filter(_state.cells, _c -> {is_pure})"
        item = f"struct(_d AS digest, {count} AS count)"
        return f"transform(array_distinct({pure_cells}.digest), _d -> {item})"

    def remove_items(items: str) -> str:
        inverse_entries = _iblt_entries("_i.digest", "-_i.count", "_width")
        deletions = f"flatten(transform({items}, _i -> {inverse_entries}))"
        return (
            f"struct({_sum_cells(f'concat(_state.cells, {deletions})')} AS cells, "
            f"concat(_state.found, {items}) AS found, size({items}) > 0 AS moving)"
        )

    next_state = let(
        f"concat({extract_pure_items(1)}, {extract_pure_items(-1)})", remove_items
    )
    return (
        f"aggregate(sequence(1, {_PEELING_PASSES}), "
        f"struct({cells} AS cells, CAST(array() AS {_ITEMS_TYPE}) AS found, true AS moving), "
        f"(_state, _pass) -> if(_state.moving AND size(_state.cells) > 0, {next_state}, _state), "
        "_state -> if(size(_state.cells) = 0, _state.found, NULL))"
    )


def _decode_difference(
    old_col: str, new_col: str, old_cells: str, new_cells: str, retries: int
) -> str:
    negated_cell = _cell_struct("_c.place", "-_c.count", "_c.digest", "_c.proof")
    decoded_items = _peel_cells(
        _sum_cells(f"concat({old_cells}, transform({new_cells}, _c -> {negated_cell}))")
    )
    width = f"shiftleft({SUBTABLE_WIDTH}L, {_GROWTH_BITS} * _attempt)"
    attempt = f"transform(array({width}), _width -> {decoded_items})[0]"
    removed, added = (
        f"sort_array(transform(filter(_last.found, _i -> _i.count = {sign}), _i -> _i.digest))"
        for sign in (1, -1)
    )
    n_total = f"{old_col}.n + {new_col}.n"
    n_changed = "array_size(_last.found)"
    similarity = (
        f"if({n_total} = 0, 1D, ({n_total} - {n_changed}) / ({n_total} + {n_changed}))"
    )
    return (
        f"aggregate(sequence(0, {retries}), "
        f"struct(CAST(NULL AS {_ITEMS_TYPE}) AS found, 0 AS attempts), "
        "(_last, _attempt) -> if(_last.found IS NULL, "
        f"struct({attempt} AS found, _attempt + 1 AS attempts), _last), "
        f"_last -> struct({similarity} AS likeness, {removed} AS removed, {added} AS added, "
        "_last.attempts AS attempts))"
    )
