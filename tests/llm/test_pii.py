import random
import re

import numpy as np
import pytest

from exdate.llm.boosting import fit_trees, predict_margins
from exdate.llm.pii import find_personal_data, fit_span_model
from exdate.llm.pii_examples import generate_examples
from tests.llm.corpora import make_df, make_edge_case_rows

# All addresses, numbers and keys in this file are synthetic test data.
REDACTIONS = {
    "😀 \ufeffa.b@example.org\ufeff, 10.0.0.1!": "😀 \ufeff<EMAIL>\ufeff, <IP>!",
    "pay 4111 1111 1111 1111 or +1 (555) 555-0100.": "pay <CARD> or <PHONE>.",
    "so 4111111111111111 4111111111111111 twice": "so <CARD> <CARD> twice",
    "at +1 (826) 555-0181 192.168.223.204 now": "at <PHONE> <IP> now",
    "ask (212) 555-0143 or jo [at] example [dot] org": "ask <PHONE> or <EMAIL>",
    "my phone: 2125550143, my ssn is 900-12-3456": "my phone: <PHONE>, my ssn is <SSN>",
    'the token = "0123456789abcdef0123456789abcdef01234567" here': 'the token = "<SECRET>" here',
    "from 2001:db8::8a2e:7334 to x1.2.3.4@example.org": "from <IP> to <EMAIL>",
}
NON_PII_TEXTS = [
    "order 2125550143 left on 2024-03-17 12:30:05",
    "commit 0123456789abcdef0123456789abcdef01234567 is Version 2.0.",
    "the number 4111111111111112 and 999.1.1.1 and 3.14159265358",
    "ISBN 978-3-161-48410-0, from 1999-2004",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_examples(spark))


def find_rule_based_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(d << i % 2, 10))
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return sorted(
        (kind, *match.span())
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.array([[a, b] for a in range(8) for b in range(8)] * 5)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features, labels)
    assert ((predict_margins(trees, features) > 0) == labels).all()
    grid_df = spark.range(64).selectExpr("array(id DIV 8, id % 8) AS f")
    sql_margins = grid_df.selectExpr(
        " + ".join(tree.sql("f") for tree in trees)
    ).collect()
    assert [margin for (margin,) in sql_margins] == pytest.approx(
        predict_margins(trees, features[:64])
    )


def test_spans_flagged_certain_match_reference_rules(spark, model):
    rng = random.Random(3)
    parts = [*"@.. -+(é😀\na", "1", "25", "007", "256", "4111111111111111"]
    parts += ["x@y.z", "1.2.3", "+49 30"]
    rows = [
        (i, "".join(rng.choices(parts, k=40))) for i in range(400)
    ] + make_edge_case_rows(rng)
    documents_df = make_df(spark, rows, clashing="row found spans has_at")
    actual = find_personal_data(documents_df, model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert sorted(s[:3] for s in row.spans if s.certain) == find_rule_based_spans(
            row.text
        )
        assert row.found == "own" and (row.spans or row.redacted == row.text)
    assert {s.kind for row in actual for s in row.spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redaction_uses_context_and_handles_long_repetitive_text(spark, model):
    long_texts = ["1" * 100_000, "a" * 100_000 + "@", "1." * 3 + "x." * 50_000]
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS + long_texts}
    expected["é a@b.cc " * 5000] = "é <EMAIL> " * 5000
    result_df = find_personal_data(make_df(spark, list(enumerate(expected))), model)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = (
        generate_examples(spark, 7000).offset(6000).withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(held_out_df, model).collect()
    assert np.mean([bool(row.spans) for row in rows if row.truth]) >= 0.95
    negatives = [row for row in rows if not row.truth]
    assert (
        np.mean([any(not span.certain for span in row.spans) for row in negatives])
        <= 0.03
    )


# Sentences that differ from the generated examples, with PII marked by braces. All PII is synthetic.
UNSEEN_CONTEXTS = [
    "Reach the night desk on {(415) 555-0132}; nobody answers before nine!",
    "Für Rückfragen: {+49 30 5550 1234}? Danke.",
    "<td>{212-555-0187}</td><td>room 12</td>",
    "Her mobile, which she rarely picks up, is {646.555.0119}.",
    "Wire it to {DE89 3704 0044 0532 0130 00}\tby Friday",
    "[iban={GB29NWBK60161331926819}]",
    "Applicant's SSN reads {219-09-9999}; verify twice",
    "Paid with {4111 1111 1111 1111} (expires 09/27)",
    "mail -> {ann.lee [at] example [dot] org} <- no spam",
    "peer {2001:db8:85a3::8a2e:370:7334} closed the connection",
    "export API_TOKEN='{ghp_4kQ9zXw2Lm8Rt5Vb1Nc7Hd3Jf6Gs0Ya2Pe9U}'",
    "Write to «{jo@example.org}» or ping {192.0.2.17}!",
    "The 2019-2021 survey counted 1 234 567 households; see pp. 101-117.",
    "Released as 10.15.7 on 2020-09-24 at 17:05:31, ISBN 978-3-16-148410-0.",
    "Parcel 4006381333931 weighs 12.375 kg",
    "see docs/getting-started-with-the-new-build-system-2024 for details",
]


def test_detects_exact_spans_in_unseen_contexts(spark, model):
    rows, expected = [], set()
    for doc_id, annotated_text in enumerate(UNSEEN_CONTEXTS):
        rows.append((doc_id, re.sub("[{}]", "", annotated_text)))
        for n, match in enumerate(re.finditer("{.*?}", annotated_text)):
            expected.add((doc_id, match.start() - 2 * n, match.end() - 2 * n - 2))
    rows = find_personal_data(make_df(spark, rows), model).collect()
    actual = {(row.doc_id, span.start, span.stop) for row in rows for span in row.spans}
    assert len(actual & expected) >= 0.85 * max(len(actual), len(expected)), (
        actual ^ expected
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_span_model(generate_examples(spark, 0))
    assert find_personal_data(make_df(spark, []), model).collect() == []
