"""Helpers for small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly",
    "de": "en er ch ge ein ung sch ie be au zu ß",
    "nl": "en er ij ge aa oe sch ie be ui het oo",
    "fr": "é eau oi ment que ç è tre ier aux le",
    "es": "os as ción ñ que mente do ez ll rr ja",
    "ru": "ст но то на ен ов ни ра во ко",
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, a very long text, and duplicate rows and IDs. Non-null IDs are negative."""
    duplicate_row = (-6, generate_text(rng, 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n "),
        (-4, "\n".join(generate_text(rng, 20) for _ in range(1500))),
        (-5, "ÉTÉ 😀 \ufeff日本語\u00a0x\x00y"),
        duplicate_row,
        duplicate_row,
        (-7, generate_text(rng, 30)),
        (-7, generate_text(rng, 40)),
        (None, generate_text(rng, 25)),
        (None, None),
    ]


def make_df(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA, clashing: str = ""):
    """Create a DataFrame, adding a constant column per ``clashing`` name to test name collisions."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(clashing.split(), F.lit("own"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
