"""Synthetic training examples for the PII classifier, for use with unlabelled corpora.

Every value is randomly generated from the templates below. In a template, ``#`` is a digit, ``~``
a lowercase letter, ``%`` a hexadecimal digit and ``*`` an alphanumeric character. ``!`` is a valid
Luhn check digit and ``?`` an invalid one.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession

from exdate.llm.pii_patterns import CUES, NON_PII_CUES, passes_luhn
from exdate.llm.sql_text import nested_literal

# Templates labelled as PII in any context, unless preceded by a non-PII cue.
UNAMBIGUOUS_TEMPLATES = {
    "email": "~~~~ [at] ~~~~ [dot] ~~~|~~.~~~(at)~~~~~~.~~|~~~## (at) ~~~~ (dot) ~~|~~~[at]~~~.~~~",
    "ip": "2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%|2%%%:%%%%::%%%:%|fe80::%%%%:%%%%:%%%%:%%%%|2%%%:%%%::#",
    "card": "###############!|#### #### #### ###!|####-####-####-###!|3#############!",
    "phone": "+# (###) ###-####|(###) ###-####|###-###-####|+## ### ### ####|###.###.####",
    "iban": "DE## #### #### #### #### ##|FR## #### #### #### #### #### ###|GB##BANK##############",
    "ssn": "###-##-####",
    "secret": f"sk-#{'*' * 31}|ghp_#{'*' * 35}|xoxb-############-{'*' * 24}|AKIA####EXAMPLE#####",
}
# Templates labelled as PII only when preceded by a cue for their kind.
AMBIGUOUS_TEMPLATES = {
    "card": "###############?|#### #### #### ###?|####-####-####-###?",
    "phone": "##########|0### #######|0# ## ## ## ##|###-####|### ### ###|0##/#######",
    "ssn": "#########|### ## ####",
    "secret": f"#{'%' * 31}|#{'%' * 39}|#{'%' * 63}|#{'*' * 23}|#{'*' * 39}",
}
# Hard negatives that resemble PII: dates, times, ISBNs, amounts, versions, slugs.
NON_PII_TEMPLATES = (
    "20##-0#-1#|1#.0#.20##|0#/2#/19##|20##-0#-2# 1#:3#:0#|1#:4#:2#|19##-20##|978-#-###-#####-#|"
    "#.#########|## ### ###|#.###.###|#.##.###.####|3##.##.###.##|9##.###.###.###|# ## ## # ## ##|"
    "1###########?|+## ### ###|~~~~-~~~~~~-~~~-20##|~~~~~_~~~~~~_~~~_v#|~~~~ (at) ~~~~~|"
    "AB## CDEF GHIJ|######################"
)

_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "*": digits + ascii_letters,
}
_CUE_SEPARATORS = [
    " ",
    ": ",
    " = ",
    ' = "',
    "=",
    " is ",
    " no. ",
    " number: ",
    " me at ",
]
_NO_CUE_SEPARATORS = [" ", " ", " ", ", ", ".\n", " (", ": ", ' = "']
_ENDINGS = [" ", " ", ". ", ", ", "\n", '" ', ") "]


def generate_examples(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate short texts with one synthetic value each, labelled in ``spans`` if it is PII."""
    cases = nested_literal(
        _build_example_cases(),
        "ARRAY<STRUCT<kind: STRING, shapes: STRING, cues: STRING>>",
    )
    charset = f"{nested_literal(_PLACEHOLDER_CHARSETS, 'MAP<STRING, STRING>')}[c]"
    template = _random_element("split(recipe.shapes, '[|]')", 1)
    cue = _random_element("split(recipe.cues, '[|]')", 2)
    random_char = (
        f"nvl(substr({charset}, pmod(hash(id, i), length({charset})) + 1, 1), c)"
    )
    valid_check_digits = f"filter(sequence(0, 9), d -> {passes_luhn("translate(v, '!?', concat(d, d))")})"
    cue_prefix = f"nvl(concat(' ', {cue}, {_random_literal(_CUE_SEPARATORS, 3)}), {_random_literal(_NO_CUE_SEPARATORS, 3)})"
    # Put a number next to some values so that the high-confidence patterns miss them.
    prefix = f"if(pmod(hash(id, 4), 8) = 0 AND recipe.cues IS NULL, concat(' ', id, ' '), {cue_prefix})"
    suffix = f"if(pmod(hash(id, 5), 8) = 0, concat(' ', id, ' '), {_random_literal(_ENDINGS, 6)})"
    span = (
        "struct(kind, length(before) AS start, length(before) + length(value) AS stop)"
    )
    return (
        spark.range(n_rows)
        .selectExpr("id", f"{_random_element(cases, 0)} AS recipe")
        .selectExpr(
            "recipe.kind",
            f"concat('some words', {prefix}) AS before",
            f"array_join(transform(split({template}, ''), (c, i) -> {random_char}), '') AS v",
            f"concat({suffix}, 'and more') AS after",
        )
        .selectExpr("*", f"if(v RLIKE '[!?]', {valid_check_digits}[0], 0) AS d")
        .selectExpr("*", "translate(v, '!?', concat(d, (d + 3) % 10)) AS value")
        .selectExpr(
            "concat(before, value, after) AS text",
            f"nvl2(kind, array({span}), array()) AS spans",
        )
    )


def _build_example_cases() -> list[dict]:
    """Build the combinations of PII kind, templates and cues; entries are sampled uniformly."""
    cases = [
        (None, NON_PII_TEMPLATES, cues) for cues in [None] * 6 + [NON_PII_CUES] * 2
    ]
    for kind, templates in UNAMBIGUOUS_TEMPLATES.items():
        cases += [(kind, templates, None)] * 2 + [(kind, templates, CUES[kind])]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        cases += [(kind, templates, CUES[kind]), (None, templates, None)] * 2
        cases += [(None, f"{templates}|{UNAMBIGUOUS_TEMPLATES[kind]}", NON_PII_CUES)]
    return [dict(zip(("kind", "shapes", "cues"), case, strict=True)) for case in cases]


def _random_element(array: str, seed: int) -> str:
    return f"{array}[int(pmod(xxhash64(id, {seed}), size({array})))]"


def _random_literal(values: list[str], seed: int) -> str:
    return _random_element(nested_literal(values, "ARRAY<STRING>"), seed)
