"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exdate.llm import jaccard, language, packing, pii, queries
from exdate.llm.frames import unpack_row
from exdate.llm.pii_examples import generate_examples
from exdate.session import resolve_output_folder

MIN_LANGUAGE_SCORE = 0.65

# Lowercase the language label and strip its region suffix (two letters or three digits).
_NORMALIZED_LANG_EXPR = (
    "regexp_replace(lower(lang), '[-_]([a-z]{2}|[0-9]{3})$', '') AS lang"
)


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Keep documents whose language is confidently identified, and fill in null ``lang`` values.

    If no ``model`` is given, one is trained on the labels in ``docs``, treating ``en``, ``EN`` and
    ``en-US`` as the same language. Texts that are null or contain no letters are dropped. If there
    are no training labels, all other rows are kept and a warning is issued. Duplicate rows are
    kept or dropped together.
    """
    model = model or language.fit_language_model(
        docs.selectExpr(_NORMALIZED_LANG_EXPR, "text")
    )
    if not model.families:
        warnings.warn(
            "no language was learned, so every text with a letter is kept", stacklevel=2
        )
        return docs.filter(language.HAS_LETTER)
    predictions = language.identify_languages(
        docs.selectExpr("struct(*) AS row", "text"), model
    )
    confident = predictions.filter(f"score >= {MIN_LANGUAGE_SCORE}")
    return _replace_column(confident, "lang", "nvl(row.lang, lang_pred)")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each group keeps its smallest ``doc_id``, with nulls last and ties broken by text hash.
    Duplicate rows are kept once. Null and blank texts never match other texts, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, without dropping any documents.

    Rows are processed independently, including duplicates. A null text stays null and gets a null
    ``n_chars``.
    """
    model = pii.fit_span_model(generate_examples(spark))
    detections = pii.find_personal_data(
        docs.selectExpr("struct(*) AS row", "text"), model
    )
    redacted = _replace_column(detections, "text", "redacted")
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    Topics are inferred from the texts unless ``docs`` has a ``topic`` column. Every value,
    including null, has its own target share, and null or blank texts count as zero tokens. Sampling
    hashes ``doc_id`` and the word count, so duplicate rows are kept or dropped together.
    """
    key_exprs = ["nvl(string(doc_id), '') AS id", "content"]
    sampled = (
        queries.sample_tempered_mixture(docs).filter("selected").selectExpr(*key_exprs)
    )
    df = docs.selectExpr("struct(*) AS row", "doc_id", queries.content_key(docs))
    return unpack_row(
        df.selectExpr("row", *key_exprs).join(sampled, ["id", "content"], "left_semi")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack each chunk's ``ids`` into sequences of up to 4096 tokens.

    Every row is packed, including duplicates and rows with a null ID. A null or blank text yields
    only the end token, and long texts are split into chunks. Input columns other than ``doc_id``
    are dropped.
    """
    return packing.pack_best_two_fit(
        queries.tokenize_into_chunks(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``out_dir``."""
    folder = resolve_output_folder(spark, out_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = queries.read_table(spark, folder, name)
    return docs


def _replace_column(df: DataFrame, column: str, value_expr: str) -> DataFrame:
    """Replace one field of the ``row`` struct and unpack it, preserving column order."""
    return unpack_row(
        df.select(F.col("row").withField(column, F.expr(value_expr)).alias("row"))
    )
