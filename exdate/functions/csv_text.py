"""SQL expressions for parsing and writing GBK-encoded CSV.

Spark's CSV source binds columns by position and applies one schema to a whole folder. Vendor
files vary in their columns and column order, so their lines are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ENCODING = "GBK"

# One cell and its trailing comma. Possessive quantifiers avoid stack overflow on long quoted cells.
_CELL = r'("(?:[^"]++|"")*+(?:"[^,]*+,|\z)|[^,]*+,)'

# Captures a cell's quoted content and any malformed text after the closing quote.
_QUOTED_CELL = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'

# A record up to the next unquoted line ending. A quote only opens at the start of a cell.
_RECORD = r'(?:(?<![^,\n])"(?:[^"]++|"")*+"?|[^\r\n,"]++|\r(?!\n)|[,"])++'

# A record whose last cell has an unclosed quote.
_UNCLOSED_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# The JVM encodes these characters, but they are not standard GBK and other programs reject them.
_JVM_ONLY_CHARACTERS = r"[\x{20AC}\x{2641}\x{E000}-\x{F8FF}]"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def enable_gbk(spark: SparkSession) -> None:
    """Enable GBK for ``decode`` and ``encode`` in this session, replacing unmappable input."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def decode_text(content: str) -> str:
    """Decode bytes and strip trailing carriage returns. Undecodable bytes become U+FFFD."""
    return rf"trim(TRAILING '\r' FROM decode({content}, '{ENCODING}'))"


def split_lines(content: str) -> str:
    """Split a file's bytes into lines, including empty ones."""
    return rf"split({decode_text(content)}, r'\r?\n')"


def split_records(content: str) -> str:
    """Split a file's bytes into non-empty records, preserving line breaks inside quotes."""
    return f"regexp_extract_all(decode({content}, '{ENCODING}'), r'{_RECORD}', 0)"


def has_unclosed_quote(record: str) -> str:
    """Check whether a record ends inside a quoted cell."""
    return f"""(contains({record}, '"') AND {record} RLIKE r'{_UNCLOSED_QUOTE}')"""


def encode_line(line: str) -> str:
    """Encode a line as bytes with a trailing newline.

    U+FFFD is written as an undecodable byte so that corrupt text round-trips unchanged.
    """
    text = rf"concat({line}, '\n')"
    encode_fn = f"piece -> string(encode(piece, '{ENCODING}'))"
    segments = f"transform(split({text}, '{_REPLACEMENT_CHAR}'), {encode_fn})"
    return f"""
        CASE WHEN contains({line}, '{_REPLACEMENT_CHAR}')
             THEN binary(array_join({segments}, string(X'FF')))
             ELSE encode({text}, '{ENCODING}')
        END"""


def is_encodable(text: str) -> str:
    """Check whether every character can be encoded in GBK; true for null."""
    round_trips = f"decode(encode({text}, '{ENCODING}'), '{ENCODING}') = {text}"
    return (
        f"coalesce({round_trips} AND NOT {text} RLIKE r'{_JVM_ONLY_CHARACTERS}', true)"
    )


def split_cells(line: str) -> str:
    """Split a line into unquoted cells. An unclosed quote extends to the end of the line."""
    cell = "left(cell, length(cell) - 1)"
    content, suffix = (
        f"regexp_extract({cell}, r'{_QUOTED_CELL}', {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({content}, '""', '"'), {suffix})"""
    return f"""
        CASE WHEN contains({line}, '"')
             THEN transform(regexp_extract_all(concat({line}, ','), r'{_CELL}'),
                            cell -> if(startswith(cell, '"'), {unquoted}, {cell}))
             ELSE split({line}, ',')
        END"""


def join_cells(cells: str) -> str:
    """Join an array of cells into a CSV line, quoting as needed. Nulls become empty cells."""
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    escaped = (
        rf"""transform({cells}, cell -> if(cell RLIKE r'[",\r\n]', {quoted}, cell))"""
    )
    return f"array_join({escaped}, ',', '')"
