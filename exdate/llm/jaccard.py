"""Exact, size-aware Jaccard self-join on word shingles, based on Deng, Tao and Li (SIGMOD 2018).

With shingles sorted rarest first, two similar sets must overlap within short prefixes. *Light*
(small) sets find candidates through posting lists keyed by their prefixes' two-element subsets,
which are selective even when every individual shingle is common. *Heavy* sets would have too many
subsets, so they scan the posting lists of single shingles instead. The size boundary minimizes the
cost estimated from the number of posting list entries and pairwise comparisons.

Similar sets are partitioned into the same few blocks. A set is replicated once to each block it
shares a posting list with, where candidate pairs are generated and verified. When only connected
components are needed, each set in a hot (very long) list is first compared with that list's centre,
which connects a large cluster of near-duplicates in one step.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from exdate.functions.expressions import exprs, named_exprs
from exdate.llm.buckets import choose_bucket_count
from exdate.llm.frames import (
    adaptive_join,
    compacted,
    salted_join,
    shuffle_partitions,
    unpack_row,
)
from exdate.llm.set_tiles import tile_forest, tile_links
from exdate.llm.shingles import (
    HASH_BITS,
    RANK_SCALE,
    ROW_KEY,
    build_shingle_sets,
    deduplicate_rows,
)
from exdate.operators.graph import find_component_roots
from exdate.session import register_module_by_value

register_module_by_value(__name__)

# Cost of a posting list entry, in pairwise comparisons within a tile. Each entry is a row that is
# shuffled several times, measured at 10 microseconds.
ENTRY_COST = 1000
# Posting lists with more entries than this are pre-clustered around their centre.
CROWDED_LIST = 256
# Maximum weight of a block; a set's weight is its shared shingle count plus a fixed overhead.
BLOCK_WEIGHT, _SET_WEIGHT = 1 << 18, 256

_EDGE_SCHEMA = "low BIGINT, high BIGINT"
# Costs are estimated per size class, with powers of two as upper bounds.
_SIZE_CLASS = "length(bin(size - 1))"
_SUBSET_ENTRIES = (
    "flatten(transform(slice(shared, 1, prefix + 1), (last, i) -> transform(slice(shared, 1, i), "
    "first -> struct(xxhash64(first, last) AS list, size(shared) - i + 1 AS reach, true scans))))"
)


def find_similar_pairs(
    documents: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the self-join, returning each row's ``set_id`` and all similar pairs of distinct sets.

    Duplicates share a set and are not paired. Pairs have ``low``, ``high`` and their exact
    ``similarity``. See ``similarity_components`` for shingling rules and edge cases.
    """
    members_df, sets_df, boundary = _prepare_sets(documents, words, percent, boundary)
    singletons_df = _listed(sets_df, boundary, percent).selectExpr(
        "*", "set_id AS root"
    )
    return members_df, _join_tiles(
        singletons_df,
        sets_df,
        percent,
        tile_links,
        f"{_EDGE_SCHEMA}, similarity DOUBLE",
    )


def similarity_components(
    documents: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Group documents into connected components at a Jaccard similarity threshold of ``percent``.

    A document's set holds its distinct shingles of ``words`` words, with A-Z lowercased. Shorter
    text is a single shingle; null or blank text has none and matches nothing. Shingles are compared
    by 48-bit hashes and whole sets by 128-bit hashes. ``boundary`` overrides the maximum size of a
    light set and does not affect the result.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id``, nulls last) and ``is_first``, which flags that
    document. Other columns are dropped.
    """
    doc_metadata_df, sets_df, boundary = _prepare_sets(
        documents, words, percent, boundary
    )
    roots_df = _find_set_roots(_find_connecting_edges(sets_df, percent, boundary))
    singleton_root = "xxhash64(doc_id, text_hash)"
    members_df = compacted(
        salted_join(doc_metadata_df, roots_df, "set_id", "doc_id", "left").withColumns(
            named_exprs(root=f"if(n_shingles = 0, {singleton_root}, nvl(root, set_id))")
        )
    )
    representatives_df = members_df.groupBy("root").agg(
        *exprs("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first")
    )
    return salted_join(members_df, representatives_df, "root", "doc_id").selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``, preserving all columns."""
    representatives_df = (
        similarity_components(documents, words, percent)
        .filter("is_first")
        .selectExpr(*ROW_KEY)
    )
    keyed_df = documents.selectExpr(
        "struct(*) AS row", "doc_id", "xxhash64(text) AS text_hash"
    )
    deduplicated_df = deduplicate_rows(keyed_df.selectExpr("row", *ROW_KEY))
    return unpack_row(
        deduplicated_df.join(
            compacted(representatives_df), ["id", "text_hash"], "left_semi"
        )
    )


def choose_size_boundary(sets_df: DataFrame) -> int:
    """Return the size boundary that maximizes the savings of subset indexing over shingle scans.

    Subsets are only enumerated for sizes where their entry cost alone does not exceed the scan cost.
    """
    scan_costs = _posting_list_costs(sets_df, _shingle_entries("true"))
    entry_cost_aggs = exprs(f"sum({ENTRY_COST}D * prefix * (prefix + 1) / 2)")
    min_subset_costs = dict(
        sets_df.groupBy(*exprs(_SIZE_CLASS)).agg(*entry_cost_aggs).collect()
    )
    max_boundary = max(
        size
        for saving, size in _savings_by_boundary(scan_costs, min_subset_costs)
        if saving >= 0
    )
    subset_costs = (
        _posting_list_costs(sets_df.filter(f"size <= {max_boundary}"), _SUBSET_ENTRIES)
        if max_boundary
        else {}
    )
    return max(_savings_by_boundary(scan_costs, subset_costs))[1]


def _posting_list_costs(sets_df: DataFrame, entries: str) -> dict[int, float]:
    """Estimate the cost of posting list entries and their comparisons for each size class."""
    n_comparisons = "sum(count) OVER (PARTITION BY list) - 1"
    costs_df = (
        sets_df.selectExpr(f"{_SIZE_CLASS} AS size_class", f"inline({entries})")
        .groupBy("list", "size_class")
        .count()
        .selectExpr("size_class", f"count * ({ENTRY_COST}D + {n_comparisons}) AS cost")
    )
    return dict(compacted(costs_df.groupBy("size_class").sum("cost")).collect())


def _savings_by_boundary(
    scan_costs: dict[int, float], subset_costs: dict[int, float]
) -> list[tuple[float, int]]:
    """Return ``(cumulative savings, boundary)`` for each candidate boundary."""
    size_classes = sorted(subset_costs)
    savings = accumulate(
        scan_costs[size_class] - subset_costs[size_class] for size_class in size_classes
    )
    return [
        (0, 0),
        *zip(savings, (1 << size_class for size_class in size_classes), strict=True),
    ]


def _prepare_sets(
    documents: DataFrame, words: int, percent: int, boundary: int | None
) -> tuple[DataFrame, DataFrame, int]:
    """Return the document-to-set mapping, candidate sets with ``prefix`` length, and boundary."""
    if not 50 < percent <= 100:
        raise ValueError(
            "percent must be above 50, so that similar sets share two shingles"
        )
    doc_metadata_df, sets_df = build_shingle_sets(documents, words, percent)
    min_overlap = f"({percent} * size + 99) DIV 100"
    sets_df = sets_df.selectExpr(
        "*", f"int(size(shared) - {min_overlap} + 1) AS prefix"
    )
    return (
        doc_metadata_df,
        sets_df,
        choose_size_boundary(sets_df) if boundary is None else boundary,
    )


def _find_connecting_edges(
    sets_df: DataFrame, percent: int, boundary: int
) -> DataFrame:
    """Return ``(low, high)`` edges with the same components as the full similarity graph."""
    indexed_df = _listed(sets_df, boundary, percent)
    roots_df = _precluster_hot_lists(indexed_df, sets_df, percent)
    preclustered_df = indexed_df.join(roots_df, "set_id", "left").withColumns(
        named_exprs(anchor="nvl(root, anchor)", root="nvl(root, set_id)")
    )
    remaining_edges_df = _join_tiles(
        preclustered_df, sets_df, percent, tile_forest, _EDGE_SCHEMA
    )
    return remaining_edges_df.unionByName(
        roots_df.selectExpr("root AS low", "set_id AS high")
    )


def _find_set_roots(edges_df: DataFrame) -> DataFrame:
    return find_component_roots(edges_df, compacted).withColumnRenamed("node", "set_id")


def _shingle_entries(scan_condition: str) -> str:
    return (
        "transform(slice(shared, 1, prefix), (shingle, i) -> "
        f"struct(shingle AS list, size(shared) - i AS reach, {scan_condition} AS scans))"
    )


def _listed(sets_df: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Build each set's posting list ``entries`` and ``anchor``, a key similar sets usually share.

    An entry's ``reach`` is an upper bound on the overlap with any set whose first common shingles
    are the list's key. A light set large enough to match a heavy one is also indexed in the
    single-shingle lists, but does not scan them.
    """
    is_heavy = f"size > {boundary}"
    can_match_heavy = f"100 * size > {percent}L * {boundary}"
    shingle_entries = f"if({can_match_heavy}, {_shingle_entries(is_heavy)}, array())"
    rank_sum = f"total + shiftright(shingle, {HASH_BITS}) / {RANK_SCALE}"
    return compacted(
        sets_df.selectExpr(
            "set_id",
            "size",
            f"size(shared) + {_SET_WEIGHT} AS weight",
            f"array_min(transform(shared, shingle -> shingle & {2**HASH_BITS - 1})) AS anchor",
            f"aggregate(shared, 0D, (total, shingle) -> {rank_sum}) / size AS centrality",
            f"concat({shingle_entries}, if({is_heavy}, array(), {_SUBSET_ENTRIES})) AS entries",
        )
    )


def _overlap_filter(other: str, percent: int) -> str:
    """Return a SQL predicate for whether an entry's overlap bound allows a match with ``other``."""
    return f"{100 + percent}L * least(reach, {other}.reach) >= {percent} * (size + {other}.size)"


def _precluster_hot_lists(
    indexed_df: DataFrame, sets_df: DataFrame, percent: int
) -> DataFrame:
    """Compare each set with the best centre of its hot posting lists and return cluster roots."""
    entries_df = indexed_df.selectExpr(
        "set_id", "size", "centrality", "inline(entries)"
    )
    hot_lists_df = compacted(
        entries_df.groupBy("list").count().filter(f"count > {CROWDED_LIST}")
    )
    if hot_lists_df.isEmpty():
        return indexed_df.selectExpr("set_id", "set_id AS root").limit(0)
    entries_df = compacted(
        adaptive_join(entries_df, hot_lists_df.select("list"), "list", "set_id")
    )
    centres_df = entries_df.groupBy("list").agg(
        *exprs("max(struct(centrality, set_id, size, reach)) AS centre")
    )
    pairs_df = compacted(
        salted_join(entries_df, centres_df, "list", "set_id", counts=hot_lists_df)
        .filter(f"set_id != centre.set_id AND {_overlap_filter('centre', percent)}")
        .groupBy("set_id")
        .agg(*exprs("max(centre).set_id AS centre"))
    )
    centre_sets_df = sets_df.selectExpr(
        "set_id AS centre", "struct(size, shared) AS other"
    )
    centre_counts_df = compacted(pairs_df.groupBy("centre").count())
    centre_sets_df = adaptive_join(centre_sets_df, centre_counts_df, "centre", "centre")
    edges_df = (
        salted_join(
            adaptive_join(sets_df, pairs_df, "set_id", "set_id"),
            centre_sets_df,
            "centre",
            "set_id",
            counts=centre_counts_df,
        )
        .selectExpr(
            "*", "explode(array(size(array_intersect(shared, other.shared)))) AS common"
        )
        .filter(f"100L * common >= {percent} * (size + other.size - common)")
        .selectExpr("least(set_id, centre) AS low", "greatest(set_id, centre) AS high")
    )
    return _find_set_roots(compacted(edges_df))


def _join_tiles(
    indexed_df: DataFrame,
    sets_df: DataFrame,
    percent: int,
    verify: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``verify`` to each tile, which holds the candidate sets for one pair of blocks."""
    tile_keys = [
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
    ]
    return compacted(
        _visits(_assign_blocks(indexed_df), percent)
        .join(sets_df.drop("prefix"), "set_id")
        .selectExpr("*", *tile_keys)
        .repartition(shuffle_partitions(sets_df), "low_block", "high_block")
        .groupBy("low_block", "high_block")
        .applyInArrow(lambda tile: verify(tile, percent), schema)
    )


def _assign_blocks(indexed_df: DataFrame) -> DataFrame:
    """Assign each set a ``block``. Low-load anchors share blocks; hot ones get dedicated blocks."""
    anchor_loads_df = compacted(
        indexed_df.groupBy("anchor").agg(*exprs("sum(weight) AS load"))
    )
    total_load = anchor_loads_df.selectExpr("nvl(sum(load), 0)").first()[0]
    shared_block = f"pmod(xxhash64(anchor), {choose_bucket_count(indexed_df, total_load, BLOCK_WEIGHT // 2)})"
    dedicated_block = (
        f"xxhash64(anchor, pmod(xxhash64(set_id), ceil(load / {BLOCK_WEIGHT})))"
    )
    hot_anchors_df = anchor_loads_df.filter(f"load > {BLOCK_WEIGHT // 8}")
    joined_df = adaptive_join(indexed_df, hot_anchors_df, "anchor", "set_id", "left")
    block_expr = f"nvl2(load, {dedicated_block}, {shared_block}) AS block"
    return compacted(
        joined_df.selectExpr("set_id", "size", "root", block_expr, "entries")
    )


def _visits(blocked: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and candidate ``other_block``, with the ``lists`` that may match.

    Most sets in a long posting list often share a root already. Those sets only probe for entries
    with a different root.
    """
    bounds = "struct(min(size) AS size, max(reach) AS reach)"
    count_aggs = ["sum(n) AS count", "count(*) AS n_roots"]
    entries_df = blocked.selectExpr("* EXCEPT (entries)", "inline(entries)")
    multi_root_lists_df = compacted(
        entries_df.groupBy("list", "root")
        .agg(*exprs("count(*) AS n", "min(size) AS size", "max(reach) AS reach"))
        .groupBy("list")
        .agg(*exprs("max_by(root, n) AS main_root", f"{bounds} AS best", *count_aggs))
        .filter("n_roots > 1")
    )
    candidates_df = compacted(
        salted_join(
            entries_df,
            multi_root_lists_df,
            "list",
            "set_id",
            counts=multi_root_lists_df,
        )
        .filter(_overlap_filter("best", percent))
        .selectExpr(*entries_df.columns, "root = main_root AS is_main")
    )
    target_blocks_df = compacted(
        candidates_df.groupBy("list", "block", "is_main")
        .agg(*exprs(f"{bounds} AS best", "bool_or(scans) AS scanned", "count(*) AS n"))
        .selectExpr(
            "*", "explode(if(is_main, array(false), array(false, true))) AS to_main"
        )
        .selectExpr(
            "xxhash64(list, to_main) AS side",
            "block AS other_block",
            "best",
            "scanned",
            "if(to_main = is_main, n, 0) AS n_askers",
        )
    )
    join_counts_df = target_blocks_df.groupBy("side").agg(
        *exprs("sum(n_askers) * count(*) AS count")
    )
    probes_df = candidates_df.selectExpr("*", "xxhash64(list, is_main) AS side")
    return (
        salted_join(
            probes_df, target_blocks_df, "side", "set_id", counts=join_counts_df
        )
        .filter(f"(scans OR scanned) AND {_overlap_filter('best', percent)}")
        .filter("other_block != block OR n_askers != 1")
        .groupBy("set_id", "root", "block", "other_block")
        .agg(*exprs("collect_set(struct(list, scans)) AS lists"))
    )
