"""Regex patterns for PII detection and the features used to classify candidate matches.

The patterns use possessive quantifiers and only start matching at the beginning of a character
run. This does not change the results, but keeps matching linear and avoids stack overflows on
very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from exdate.llm.sql_text import let, prefix_scan, string_literal

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

_CONTEXT_CHARS = 40


class Pattern(NamedTuple):
    """A regex for one ``kind`` of PII, applied only to texts that pass the ``needs`` prefilter."""

    kind: str
    regex: str
    needs: str = "has_digit"
    check: Callable[[str], str] | None = None


def extract_digits(text: str) -> str:
    """Return a SQL expression that strips all non-digit characters from ``text``."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def passes_luhn(digits: str) -> str:
    """Return a SQL expression that validates the Luhn checksum of a payment card number."""
    # Lookup table for the checksum contribution of every second digit from the right.
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    terms = (
        f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), "
        f"(_digit, _place) -> if(_place % 2 = 0, int(_digit), {doubled}[int(_digit)]))"
    )
    return f"aggregate({terms}, 0, (_sum, _term) -> _sum + _term) % 10 = 0"


def _is_ip(text: str) -> str:
    return f"forall(split({text}, '[.]'), _part -> nvl(try_cast(_part AS INT) <= 255, false))"


def _is_card(text: str) -> str:
    return f"length({extract_digits(text)}) BETWEEN 13 AND 19 AND {passes_luhn(text)}"


def _is_phone(text: str) -> str:
    return f"length({extract_digits(text)}) BETWEEN 9 AND 15"


# Cheap checks on the full text that let most documents skip most patterns.
PREFILTERS = {
    "has_digit": "text RLIKE '[0-9]'",
    "has_at": "contains(text, '@')",
    "has_spelled_at": "text RLIKE " + string_literal(r"[\[(][Aa][Tt][\])]"),
}

# Matches of these patterns are always redacted if they pass validation.
HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has_at",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone),
)

# High-recall patterns. Matches may overlap and are kept only if the tree model accepts them.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        "has_spelled_at",
    ),
    Pattern(
        "ip",
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}\b",
    ),
    Pattern("card", r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}+(?![0-9])"),
    Pattern(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    Pattern("phone", r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){6,13}+(?![0-9])"),
    Pattern(
        "iban", r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    Pattern("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    Pattern("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"),
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    "email": "mail|email|contact|write",
    "ip": "ip|ipv6|host|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security|taxpayer",
    "secret": "token|secret|key|apikey|password|passwd|bearer",
}
NON_PII_CUES = (
    "order|invoice|isbn|ean|sku|serial|tracking|ref|version|build|commit|checksum|date"
)


def matches(pattern: Pattern) -> str:
    """Return a SQL expression for a pattern's leftmost matches in ``text`` and their context.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """
    regex = string_literal(pattern.regex)

    def build_spans(values: str, gaps: str) -> str:
        deltas = f"transform({values}, (_m, _n) -> length({gaps}[_n]) + length(_m))"
        return (
            f"transform({prefix_scan(deltas, '{} + {}'.format)}, (_stop, _n) -> struct("
            f"{KINDS.index(pattern.kind)} AS kind, _stop - length({values}[_n]) AS start, "
            f"_stop AS stop, {values}[_n] AS value, substr({gaps}[_n], -{_CONTEXT_CHARS}) AS before, "
            f"substr({gaps}[_n + 1], 1, {_CONTEXT_CHARS}) AS after))"
        )

    def build_spans_if_matched(values: str) -> str:
        spans = let(f"split(text, {regex})", lambda gaps: build_spans(values, gaps))
        return f"if(size({values}) = 0, array(), {spans})"

    spans = let(
        f"if({pattern.needs}, regexp_extract_all(text, {regex}, 0), array())",
        build_spans_if_matched,
    )
    return (
        f"filter({spans}, _s -> {pattern.check('_s.value')})"
        if pattern.check
        else spans
    )


def features(span: str) -> list[str]:
    """Return SQL expressions for a candidate's model features, all small non-negative integers."""
    value, before, after = (f"{span}.{field}" for field in ("value", "before", "after"))

    def count_chars(char_class: str) -> str:
        return f"least(regexp_count({value}, {string_literal(char_class)}), 64)"

    def has_match(text: str, regex: str) -> str:
        return f"int({text} RLIKE {string_literal(regex)})"

    def follows_cue(cues: str) -> str:
        return has_match(
            before, rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\n0-9]{{0,16}}\z"
        )

    cue_cases = " ".join(
        f"WHEN {KINDS.index(k)} THEN {follows_cue(cues)}" for k, cues in CUES.items()
    )
    return [
        *(f"int({span}.kind = {kind})" for kind in range(len(KINDS))),
        f"least(length({value}), 64)",
        *map(
            count_chars,
            ("[0-9]", "[a-z]", "[A-Z]", "[G-Zg-z]", " ", "[.]", "-", "[:/]", "[(+]"),
        ),
        f"int(length({value}) < 64 AND {passes_luhn(value)})",
        has_match(
            value,
            r"^(?:[12][0-9]{3}[./-][01][0-9][./-]|[0-3][0-9][./-][0-3][0-9][./-])",
        ),
        has_match(
            value, r"[0-9]{3}[) .-]+[0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
        ),
        has_match(value, r"^(?:sk-|ghp_|xoxb-|AKIA)|::|(?i:[\[(]dot[\])])"),
        f"CASE {span}.kind {cue_cases} END",
        follows_cue(NON_PII_CUES),
        has_match(before, r"[=:] ?[\"']?\z"),
        has_match(before, r"(?:\w|\w[./:-]|[0-9]\)? ?|\+)\z"),
        has_match(after, r"^(?:\w|[./:-]\w)"),
        has_match(after, r"^ [0-9]"),
    ]
