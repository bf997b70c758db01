"""Tests for secret scanning. All keys, tokens and passwords are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.automata import compile_patterns
from orderlake.llm.secret_scan import BASE_RULES, RULES, Rule, Scanner, find_secrets
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)

SCANNER = Scanner(RULES)
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "apikey",
    "ſecret",
    "toKen",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
]
FRAGMENTS += [*"=:'\" \n.-é🙂a@", "eyJ", "ghp_", "://", " " * 300, "f" * 300]


def reference_spans(text: str | None, rules=RULES) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(texts: list[str], scanner: Scanner = SCANNER) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.spans(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_automaton_matches_per_rule_regex_results(texts):
    assert scan_texts(texts) == [reference_spans(text) for text in texts]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é🙂 Token = '" + "ab" * 16, [("assign", 3, 44), ("hex", 12, 44)]),
        ("token=token: abcdefghij", []),
        ("secret==1234567 secret=1234567", [("assign", 0, 15)]),
        ("AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " " + "a" * 31, [("access", 16, 32)]),
        (
            "-----BEGIN TEST PRIVATE KEY----- db://me:made-up@host",
            [("private_key", 0, 32), ("url_login", 35, 49)],
        ),
        (
            "ghp_" + "X" * 36 + " xoxb-" + "1-" * 8,
            [("github", 0, 40), ("slack", 41, 62)],
        ),
    ],
)
def test_scanner_returns_expected_spans(text, spans):
    assert scan_texts([text]) == [spans]


def test_custom_rules_support_bounded_quantifiers_and_negated_classes():
    rules = (Rule("pin", r"pin\s\d{4,6}"), Rule("quoted", r'(?i:key)"[^"]+"'))
    text = 'pin 123 pin 12345678 KEY"né" Key""'
    assert (
        scan_texts([text], Scanner(rules))
        == [reference_spans(text, rules)]
        == [[("pin", 8, 18), ("quoted", 21, 28)]]
    )


def test_automata_are_minimal():
    # The textbook DFA has four states, plus a dead state for all other bytes.
    assert (
        len(compile_patterns(["(a|b)*abb"]).moves)
        == len(compile_patterns(["(a*b*)*ab(b|b)"]).moves)
        == 5
    )


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_sample_findings_match_reference(spark, medium_dir):
    def format_spans(spans) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def make_expected_row(doc_id: int, text: str) -> tuple:
        base_spans = reference_spans(text, BASE_RULES)
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(reference_spans(text)),
        )

    expected = [make_expected_row(*row) for row in read_sample_rows(medium_dir)]
    assert collect_sorted_rows(
        queries.secret_findings(spark, medium_dir)
    ) == expected and any(row[1] for row in expected)


def test_spans_match_reference_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "passwd:12345678"),
        (7, "é" * 50_000 + "token" + " " * 5000 + "=" + "0" * 100_000),
    ]
    actual = find_secrets(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    assert Counter((doc_id, *map(tuple, spans)) for doc_id, spans in actual) == expected
    assert find_secrets(make_documents(spark, [])).isEmpty()
