import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["row", "score", "topic", "redacted", "selected"], pa.string())
)


def write_documents(corpus_dir, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(12)
    rows = [
        {
            "doc_id": i,
            "text": generate_text(rng, 120, lang),
            "lang": lang,
            "source": f"s{i % 5 // 3}",
        }
        for i, lang in enumerate(["en", "en", "de", "fr"] * 50)
    ]
    # The email address is synthetic test data.
    rows[7]["text"] += " jo@example.org"
    rows[8]["lang"] = None
    rows += [
        rows[0] | {"doc_id": 200},
        rows[1] | {"doc_id": 201},
        {"doc_id": 202, "text": "1 2"},
    ]
    rows[201]["text"] = apply_random_edits(rng, rows[1]["text"], 1)
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows(rng)
    ]
    return write_documents(
        tmp_path_factory.mktemp("corpus"), [r | {"row": "own"} for r in rows]
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    packed = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    outputs = [pq.read_table(tmp_path / f"{name}.parquet") for name in stage_names]
    assert all(table.schema.equals(DOCUMENT_SCHEMA) for table in outputs)
    identified, deduplicated, redacted, mixed = (
        table["doc_id"].to_pylist() for table in outputs
    )
    assert set(range(202)) <= set(identified) and not {202, -1, -2, -3} & set(
        identified
    )
    assert set(identified) - set(deduplicated) == {200, 201}
    assert (identified.count(-6), deduplicated.count(-6), deduplicated.count(-7)) == (
        2,
        1,
        2,
    )
    assert len(redacted) == len(deduplicated)
    rows = {row["doc_id"]: row for row in outputs[2].to_pylist()}
    assert rows[7]["text"].endswith(" <EMAIL>") and rows[7]["n_chars"] == len(
        rows[7]["text"]
    )
    assert (rows[8]["lang"], rows[8]["row"]) == ("en", "own")
    assert set() < set(mixed) < set(redacted)
    assert {chunk.doc_id for chunk in packed} == set(mixed)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """Edge-case rows with null labels and lengths, including ones the first stage would drop."""
    rows = [
        {"doc_id": i, "text": text, "row": "own"}
        for i, text in make_edge_case_rows(random.Random(3))
    ]
    corpus_dir = write_documents(tmp_path_factory.mktemp("odd"), rows)
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, odd_documents
):
    with pytest.warns(UserWarning, match="no language was learned"):
        actual = corpus_pipeline.keep_identified(spark, odd_documents, "").collect()
    assert actual == [
        row for row in odd_documents.collect() if (row.text or "").strip()
    ]


def test_language_code_variants_do_not_drop_documents(spark, tmp_path):
    rng = random.Random(4)
    labels = ["en", "en-US", "EN", "de"] * 30
    rows = [
        {"text": generate_text(rng, 80, label[:2].lower()), "lang": label}
        for label in labels
    ]
    df = spark.read.parquet(f"{write_documents(tmp_path, rows)}/documents.parquet")
    assert corpus_pipeline.keep_identified(spark, df, "").collect() == df.collect()


def test_redaction_preserves_null_blank_and_duplicate_rows(spark, odd_documents):
    redacted_df = corpus_pipeline.redact_personal_data(spark, odd_documents, "")
    assert redacted_df.columns == DOCUMENT_SCHEMA.names
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars", "row").collect()
    ) == sort_rows(
        (row.doc_id, row.text, None if row.text is None else len(row.text), "own")
        for row in odd_documents.collect()
    )


def test_mixing_samples_rows_with_null_source_and_language_unchanged(
    spark, odd_documents
):
    input_rows = odd_documents.collect()
    mixed = corpus_pipeline.mix_sources(spark, odd_documents, "").collect()
    assert 0 < len(mixed) < len(input_rows)
    assert sort_rows(mixed) == sort_rows(row for row in input_rows if row in mixed)


def test_packing_handles_null_blank_long_and_duplicate_rows(spark, odd_documents):
    chunks = corpus_pipeline.pack_sequences(spark, odd_documents, "").collect()
    first_chunk_doc_ids = [(chunk.doc_id,) for chunk in chunks if chunk.piece == 0]
    assert sort_rows(first_chunk_doc_ids) == sort_rows(
        odd_documents.select("doc_id").collect()
    )
    assert [chunk.length for chunk in chunks if chunk.doc_id in (-1, -2, -3)] == [
        1,
        1,
        1,
    ]
    *full_chunks, _ = sorted(
        (chunk.piece, chunk.length) for chunk in chunks if chunk.doc_id == -4
    )
    assert {length for _, length in full_chunks} == {4096}


def test_mixing_samples_same_documents_when_rows_are_replicated(spark):
    rng = random.Random(13)
    rows = [(n, generate_text(rng, 40), "en", "web") for n in range(300)]
    df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING, source STRING"
    )

    def sample_doc_ids(n_copies):
        replicated_df = df.selectExpr("*", f"explode(sequence(1, {n_copies})) AS copy")
        return set(
            corpus_pipeline.mix_sources(spark, replicated_df, "")
            .select("doc_id")
            .collect()
        )

    baseline = sample_doc_ids(1)
    assert 100 < len(baseline) < 200
    assert sample_doc_ids(40) == baseline
