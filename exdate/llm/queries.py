"""Queries that run each operator on a full corpus table, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from exdate.functions.expressions import exprs, string_literals
from exdate.llm import (
    importance,
    jaccard,
    language,
    mixing,
    neighbours,
    ngram_model,
    packing,
    periodic_runs,
    pii,
    repeats,
    sharding,
    tokens,
    topics,
    warc_reader,
    warc_writer,
)
from exdate.llm.frames import compacted, materialize
from exdate.llm.pii_examples import generate_examples
from exdate.llm.pii_patterns import HIGH_CONFIDENCE_PATTERNS, KINDS
from exdate.session import resolve_output_folder

SEQUENCE_TOKENS = 4096
MARGINS = ("source", "lang", "topic")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, k=5)
    results = neighbours.nearest_neighbours(index, embeddings.filter("vec_id % 50 = 0"))
    return results.drop("n_compared")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the high-confidence spans."""
    model = pii.fit_span_model(generate_examples(spark))
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"), model)

    def format_spans(spans: str) -> str:
        by_kind = f"transform(array({string_literals(KINDS)}), k -> filter({spans}, s -> s.kind = k))"
        entry = "concat(s.kind, ':', s.start, ':', s.stop)"
        return f"array_join(transform(flatten({by_kind}), s -> {entry}), ',')"

    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{p.kind}'))) AS n_{p.kind}"
            for p in HIGH_CONFIDENCE_PATTERNS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ZIP packages, then read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = warc_writer.write_packages(pages, resolve_output_folder(spark, out_dir))
    return warc_reader.read_records(warc_reader.read_index(packages)).selectExpr(
        "nvl2(error, raise_error(error), bigint(headers['warc-page-id'])) AS page_id",
        "if(headers['warc-type'] = 'revisit', bigint(http_headers['content-length']), "
        "length(payload)) AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    components = jaccard.similarity_components(documents, words=4, percent=85)
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family_pred"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and an output hash."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token ID checksum."""
    chunks = tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    return packing.pack_best_two_fit(chunks.drop("ids"), SEQUENCE_TOKENS)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, with token ``ids`` and a checksum."""
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    chunks = tokens.tokenize_and_chunk(documents, path, SEQUENCE_TOKENS)
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 16 byte-balanced shards, clustered by size, layout and script.

    All three features are derived from the text, so identical texts share a shard unless that
    would unbalance it.
    """
    doc_stats = (
        read_table(spark, data_dir, "documents")
        .selectExpr("doc_id", "nvl(text, '') AS text")
        .selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "length(text) + 1 AS characters",
            r"size(split(text, '\n')) AS lines",
        )
    )
    sharded = sharding.shard_by_kd_tree(
        materialize(doc_stats),
        dimensions=["ln(size)", "ln(size / lines)", "characters / size"],
        size="size",
        identity="doc_id",
        group="text_crc32",
        shards=16,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a tempered mixture.

    The mixture targets half of the tokens, with flatter distributions over ``MARGINS``.
    """
    return sample_tempered_mixture(read_table(spark, data_dir, "documents")).drop(
        "content"
    )


def sample_tempered_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents to tempered source, language and topic shares, counting words as tokens.

    Uses the input's ``topic`` column if present; otherwise topics are learned from the text.
    Output rows are identified by ``doc_id`` and ``content_key`` and do not include the text.
    """
    input_labels = [
        f"string({name}) AS {name}" for name in _available_margins(documents)
    ]
    feature_exprs = [
        "bigint(size(words)) AS n_tokens",
        f"{topics.term_profile_expr('words')} AS profile",
    ]
    features = documents.selectExpr(
        "doc_id",
        *input_labels,
        content_key(documents),
        f"{topics.split_words_expr('text')} AS words",
    ).selectExpr("* EXCEPT (words)", *feature_exprs)
    if "topic" not in features.columns:
        features = topics.learn_topics(materialize(features))
    labels = [f"string({name}) AS {name}" for name in MARGINS]
    features = materialize(
        features.selectExpr("doc_id", "content", *labels, "n_tokens")
    )
    totals = compacted(
        features.groupBy(*MARGINS).agg(*exprs("sum(n_tokens) AS n_tokens"))
    )
    targets = mixing.tempered_targets(totals, MARGINS, "n_tokens")
    return mixing.sample_mixture(
        features, targets, "n_tokens", identity="doc_id, n_tokens", totals=totals
    )


def content_key(documents: DataFrame) -> str:
    """Return SQL for ``content``, a hash of every column ``sample_tempered_mixture`` depends on."""
    labels = ", ".join(
        f"string({name})" for name in ["doc_id", *_available_margins(documents)]
    )
    return f"xxhash64(to_json(array({labels})), text) AS content"


def _available_margins(documents: DataFrame) -> list[str]:
    return [name for name in MARGINS if name in map(str.lower, documents.columns)]


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and result hashes."""
    most_repeated = "if(run.length * best.period > best.length * run.period, run, best)"
    line = r"concat(run.start, ',', run.length, ',', run.period, '\n')"
    return (
        periodic_runs.collapse_periodic_runs(documents.select("doc_id", "text"))
        .selectExpr(
            "*",
            f"aggregate(runs, get(runs, 0), (best, run) -> {most_repeated}) AS strongest",
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length DIV strongest.period AS exponent_milli",
            f"sha2(array_join(transform(runs, run -> {line}), ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in the 5% sample."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = importance.fit_importance_model(
        documents, read_table(spark, data_dir, "benchmark")
    )
    sampled = importance.sample_by_importance(
        importance.add_importance_weights(documents, model).drop("text")
    )
    return sampled.selectExpr(
        "bigint(doc_id) AS doc_id", "n_features", "weight", "score", "rank"
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all but the ``held_out`` seventh."""
    documents = read_table(spark, data_dir, "documents")
    model, scores = ngram_model.fit_and_score(
        documents, "NOT crc32(string(doc_id)) % 7 <=> 2"
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
