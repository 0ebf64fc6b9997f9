import random

import pyarrow as pa
import pytest
import xxhash

from exdate.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text

PAIR_SCHEMA = pa.schema({"old": pa.string(), "new": pa.string()})


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    hashes = (xxhash.xxh64_digest(line.encode(), 42) for line in lines)
    return {int.from_bytes(value, signed=True) for value in hashes}


def make_version_pair(rng, n_shared, n_removed, n_added):
    shared = [generate_text(rng, 6) for _ in range(n_shared)]
    return tuple(
        "\n".join(shared + [generate_text(rng, 6) for _ in range(n)])
        for n in (n_removed, n_added)
    )


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [make_version_pair(rng, *rng.choices(range(25), k=3)) for _ in range(60)]
    edge_cases = [text for _, text in make_edge_case_rows(rng)]
    pairs += [
        *zip(edge_cases, edge_cases[1:], strict=False),
        ("a\n\n b\r\na", "b\na"),
        make_version_pair(rng, 900, 2, 1),
    ]
    rows = compare_versions(
        make_df(spark, pairs, PAIR_SCHEMA, "row added _c"), "old", "new"
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert row.row == "own"
        if len(old ^ new) > 48:
            assert row.attempts > 1
    assert rows[-1].attempts == 1


def test_stored_fingerprints_decode_small_diff_and_return_null_for_large_diff(spark):
    rng = random.Random(2)
    pairs_df = make_df(
        spark,
        [
            make_version_pair(rng, 300, 3, 2),
            make_version_pair(rng, 0, 90, 90),
            (None, ""),
        ],
        PAIR_SCHEMA,
    )
    for side in PAIR_SCHEMA.names:
        pairs_df = fingerprint_documents(pairs_df, side).withColumnRenamed(
            "fingerprint", f"{side}_print"
        )
    small_diff, large_diff, blank = compare_fingerprints(
        pairs_df, "old_print", "new_print"
    ).collect()
    assert small_diff.removed == sorted(
        digests(small_diff.old) - digests(small_diff.new)
    )
    assert small_diff.likeness == pytest.approx(300 / 305)
    assert len(small_diff.old_print) < 2048
    assert (large_diff.likeness, large_diff.removed) == (None, None)
    assert (blank.old_print, blank.likeness) == (blank.new_print, 1)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_df(spark, [])).collect() == []
