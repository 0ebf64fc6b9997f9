"""Tests for the full-table reports, using a corpus small enough to verify by hand."""

import base64
import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from exdate.llm import queries
from tests.llm.corpora import generate_text

ENGLISH, GERMAN = (generate_text(random.Random(13), 90, lang) for lang in ("en", "de"))
# The addresses are synthetic test data.
TEXTS = [
    ENGLISH,
    f"{ENGLISH} x",
    GERMAN,
    None,
    "é 10.0.0.1 jo@example.org (212) 555-0143",
]
PAYLOADS = [(text or "").encode() for text in TEXTS]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids = range(len(TEXTS))
    labels = {
        "lang": ["en", "en", "de", None, None],
        "source": ["a", "a", "b", "b", None],
    }
    tables = {
        "documents": {"doc_id": ids, "text": TEXTS} | labels,
        "pages": {
            "page_id": [7, 3, 5, 4],
            "url": ["u"] * 4,
            "html": ["é", "é", "", None],
        },
        "embeddings": {
            "vec_id": [50, 2, 1],
            "embedding": [[3.0, 4.0], [0.0, 1.0], [1.0, 0.0]],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def rows_of(spark, corpus):
    def run_report(report, sql_only=False):
        df = report(spark, corpus)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not (
            sql_only and any(node in plan for node in ("Python", "Arrow", "Pandas"))
        )
        return sorted(df.collect(), key=lambda row: row[:2])

    return run_report


def test_similar_embeddings(rows_of):
    assert rows_of(queries.similar_embeddings) == [(50, 1, 2, 0.8), (50, 2, 1, 0.6)]


def test_personal_data(rows_of):
    rule_spans = "email:11:25,ip:2:10"
    assert rows_of(queries.personal_data, sql_only=True)[3:] == [
        (3, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            4,
            1,
            1,
            0,
            0,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},phone:26:40",
        ),
    ]


def test_archived_pages(rows_of):
    content_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(b).digest()).decode() for b in ("é".encode(), b"")
    )
    assert rows_of(queries.archived_pages) == [
        (3, 2, content_digest, "response", None),
        (4, 0, empty_digest, "response", None),
        (5, 0, empty_digest, "revisit", 4),
        (7, 2, content_digest, "revisit", 3),
    ]


def test_similar_documents(rows_of):
    expected = [(0, 87, 0), (1, 88, 0), (2, 87, 2), (3, 0, 3), (4, 2, 4)]
    assert rows_of(queries.similar_documents) == expected


def test_document_languages(rows_of):
    rows = rows_of(queries.document_languages)
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in range(5)
    ]
    assert [row.lang_pred for row in rows[:4]] == ["en", "en", "de", "und"]


def test_deduplicated_passages(rows_of):
    deduplicated = [b"", b" x", *PAYLOADS[2:]]
    assert rows_of(queries.deduplicated_passages) == [
        (
            i,
            len(text),
            len(text) - len(retained),
            int(i < 2),
            hashlib.sha256(retained).hexdigest(),
        )
        for i, (text, retained) in enumerate(zip(PAYLOADS, deduplicated, strict=True))
    ]


def test_packed_documents(rows_of):
    rows = rows_of(queries.packed_documents)
    assert [(row.doc_id, row.sequence_id) for row in rows] == [(i, 0) for i in range(5)]
    assert rows[3][1:5] == (0, 0, 1, zlib.crc32(b"\x01\0\0\0"))


def test_document_shards(rows_of):
    rows = rows_of(queries.document_shards, sql_only=True)
    assert [row[1:4] for row in rows] == [
        (len(b) + 1, zlib.crc32(b), "bytes") for b in PAYLOADS
    ]
    assert (
        len({row.shard for row in rows[:3]}) == 3
        and max(row.shard for row in rows) < 16
    )


def test_mixed_documents(rows_of):
    rows = rows_of(queries.mixed_documents, sql_only=True)
    assert [row.n_tokens for row in rows] == [90, 91, 90, 0, 5]
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        276 / 2, rel=1e-3
    )
