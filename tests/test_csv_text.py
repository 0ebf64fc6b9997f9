"""Test the SQL text expressions against Python's parsers using random synthetic input."""

import csv
from random import Random

import pyarrow as pa

from exdate.functions.csv_text import (
    enable_gbk,
    encode_line,
    join_cells,
    split_cells,
    split_lines,
)
from exdate.functions.dates import parse_date
from exdate.functions.numbers import parse_decimal, parse_integer
from tests import by_hand


def random_texts(tokens, max_tokens, count=5000):
    rng = Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def evaluate(spark, expression, values):
    enable_gbk(spark)
    results = spark.createDataFrame(pa.table({"x": values})).selectExpr("x", expression)
    return dict(zip(*results.toArrow().to_pydict().values(), strict=True))


def test_split_cells_matches_csv_module_including_malformed_quotes(spark):
    lines = random_texts(['"', '"', ",", ",", " ", "a", "派", "\\", "$1"], 9)
    expected = {line: next(csv.reader([line])) for line in lines}
    assert evaluate(spark, split_cells("x"), lines) == expected


def test_join_cells_round_trips_through_csv_reader(spark):
    texts = random_texts(['"', ",", " ", "a", "派", "\r", "\n", ";"], 9)
    lines = evaluate(spark, join_cells("split(concat('0;', x), ';')"), texts)
    assert all(
        next(csv.reader([lines[text]])) == ["0", *text.split(";")] for text in texts
    )


def test_gbk_file_truncated_at_any_byte_decodes_and_reencodes(spark):
    encoded = "0,每10股派1元\r\n1,含税".encode("gbk")
    files = [
        encoded[:end] + suffix
        for end in range(1, len(encoded))
        for suffix in (b"", b",x", b"\n2")
    ]
    lines = evaluate(spark, split_lines("x"), files)
    for content in files:
        text = content.decode("gbk", "replace")
        assert lines[content] == [line.removesuffix("\r") for line in text.split("\n")]
    reencoded = evaluate(spark, encode_line("x"), sum(lines.values(), []))
    assert all(
        content.decode("gbk", "replace") == f"{line}\n"
        for line, content in reencoded.items()
    )


def test_date_parsing_matches_reference(spark):
    tokens = [
        "2024-",
        "2023/",
        "2024",
        "0000",
        "02",
        "29",
        "30",
        "1",
        "2-",
        "2/",
        "13-",
        " ",
        "T",
    ]
    texts = random_texts(tokens, 4, 20000)
    assert evaluate(spark, parse_date("x"), texts) == {
        t: by_hand.to_date(t) for t in texts
    }


def test_number_parsing_matches_reference(spark):
    texts = random_texts([*"019.-+e dfx", "nan", "Infinity"], 5, 20000)
    assert evaluate(spark, parse_decimal("x"), texts) == {
        t: by_hand.to_number(t) for t in texts
    }
    expected_integers = {text: by_hand.to_number(text, int) for text in texts}
    assert evaluate(spark, parse_integer("x"), texts) == expected_integers
