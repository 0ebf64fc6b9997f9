import random
import re
from itertools import combinations

import numpy as np
import pytest

from exdate.llm import jaccard, parcels
from exdate.llm import shingles as shingling
from exdate.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[i : i + size]) for i in starts)


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and labels[i] != labels[j] and 100 * len(a & b) >= percent * len(a | b):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (row[0], len(s), min_doc_ids.get(x))
        for row, s, x in zip(rows, sets, labels, strict=True)
    ]


def corpus():
    """Build rows with exact and near duplicates, an edit chain, a shared passage and short texts."""
    rng = random.Random(5)
    base = generate_text(rng, 90)
    passage = generate_text(rng, 50)
    edit_chain = [generate_text(rng, 70)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [base.upper()] * 140 + [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(160)
    ]
    texts += edit_chain
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(30)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(80)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(rng)]


@pytest.mark.parametrize(
    ("words", "percent", "boundary", "crowded"),
    [(4, 85, None, 30), (5, 80, 52, 256), (3, 60, 99, 9)],
)
def test_components_match_brute_force_at_any_boundary(
    spark, monkeypatch, words, percent, boundary, crowded
):
    monkeypatch.setattr(jaccard, "CROWDED_LIST", crowded)
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 20_000)
    rows = corpus()
    documents_df = make_df(spark, rows, clashing="set_id root size")
    components_df = similarity_components(documents_df, words, percent, boundary)
    assert sort_rows(
        components_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == sort_rows(brute_force(rows, words, percent))


def test_similarity_join_finds_all_pairs_across_small_and_large_sets(spark):
    texts = [text for _, text in corpus()]
    members_df, pairs_df = find_similar_pairs(
        make_df(spark, list(enumerate(texts))), 3, 80, boundary=54
    )
    sets = {row.set_id: shingles(texts[row.doc_id], 3) for row in members_df.collect()}
    assert set(sets.values()) == {shingles(text, 3) for text in texts}
    assert sorted(pairs_df.collect()) == [
        (low_id, high_id, len(a & b) / len(a | b))
        for (low_id, a), (high_id, b) in combinations(sorted(sets.items()), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]


def all_links(sets, percent):
    """Find all similar pairs by multiplying the membership matrix by its transpose."""
    ids = sorted(sets)
    columns = {s: n for n, s in enumerate(set().union(*sets.values()))}
    membership = np.zeros((len(ids), len(columns)), np.float32)
    for row, set_id in enumerate(ids):
        membership[row, [columns[shingle] for shingle in sets[set_id]]] = 1
    intersection = (membership @ membership.T).astype(int)
    union = (
        np.add.outer(intersection.diagonal(), intersection.diagonal()) - intersection
    )
    matches = np.triu(100 * intersection >= percent * union, 1).nonzero()
    return [
        (ids[a], ids[b], intersection[a, b] / union[a, b])
        for a, b in zip(*matches, strict=True)
    ]


def test_cost_model_separates_short_texts_and_both_join_paths_find_pairs(spark):
    rng = random.Random(6)
    tags = [f"tag{n}" for n in range(20)]
    texts = [" ".join(rng.sample(tags, rng.randint(5, 8))) for _ in range(6000)]
    for n in range(20):
        words = [f"w{n}-{i}" for i in range(100)]
        texts += [" ".join(words), " ".join(words[rng.randint(1, 30) :])]
    members_df, sets_df, boundary = jaccard._prepare_sets(
        make_df(spark, list(enumerate(texts))), 1, 80, None
    )
    assert 8 <= boundary < 70
    shingles_by_id = {
        row.set_id: shingles(texts[row.doc_id], 1) for row in members_df.collect()
    }
    expected = all_links(shingles_by_id, 80)
    postings_df = jaccard._listed(sets_df, boundary, 80).join(
        sets_df["set_id", "shared"], "set_id"
    )
    for is_small in (True, False):
        entries_expr = f"filter(entries, entry -> array_contains(shared, entry.list) != {is_small}) AS entries"
        filtered_df = postings_df.selectExpr(
            "* EXCEPT (entries, shared)", entries_expr, "set_id AS root"
        )
        schema = "low BIGINT, high BIGINT, similarity DOUBLE"
        actual = sorted(
            jaccard._join_tiles(
                filtered_df, sets_df, 80, jaccard.tile_links, schema
            ).collect()
        )
        assert (
            actual
            == [
                pair
                for pair in expected
                if (len(shingles_by_id[pair[0]]) <= 8) == is_small
            ]
            != []
        )


def test_templated_pages_are_shuffled_once_per_block_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(7)
    visit_dfs = []
    original_visits = jaccard._visits
    texts = [
        " ".join(
            f"w{i}" + (rng.choice("ab") if i % 10 == 5 else "") for i in range(200)
        )
        for _ in range(1600)
    ]

    def record_visits(*args):
        visit_dfs.append(original_visits(*args))
        return visit_dfs[-1]

    monkeypatch.setattr(jaccard, "_visits", record_visits)
    members_df, pairs_df = find_similar_pairs(
        make_df(spark, list(enumerate(texts))), 4, 85
    )
    sets = {row.set_id: shingles(texts[row.doc_id], 4) for row in members_df.collect()}
    assert sorted(pairs_df.collect()) == all_links(sets, 85) != []
    assert visit_dfs[0].count() <= 5 * len(texts)


def test_sets_stay_distinct_with_partial_hash_collisions_and_many_buckets(
    spark, monkeypatch
):
    original_digests = shingling._digests
    monkeypatch.setattr(
        shingling,
        "_digests",
        lambda *args: original_digests(*args) >> np.uint64([58, 0]),
    )
    monkeypatch.setattr(shingling, "POSTINGS_PER_BUCKET", 500)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    texts = [text for _, text in corpus()[:400]]
    members_df, candidates_df = shingling.build_shingle_sets(
        make_df(spark, list(enumerate(texts))), 4, 85
    )
    pairs = {
        (row.set_id, shingles(texts[row.doc_id], 4)) for row in members_df.collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({shingle_set for _, shingle_set in pairs})
    )
    assert all(
        row.size == len(dict(pairs)[row.set_id]) for row in candidates_df.collect()
    )
    assert candidates_df.count() > 150 and candidates_df.rdd.getNumPartitions() == 4


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (2, "x"),
        (4, None),
        (5, ""),
    ]
    rows += [(None, "A B C D"), (None, "y"), (6, "a b c f")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, clashing="id"), words=1, percent=80
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, "own") for row in [*rows[2:6], *rows[7:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(make_df(spark, [])).collect() == []
