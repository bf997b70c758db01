"""Credential scanning that matches all rules with a single automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.automata import SEPARATOR, Matcher, compile_patterns
from orderlake.llm.batches import map_texts, text_bytes
from orderlake.llm.corpus import doc_id, sanitize_text


@dataclass(frozen=True)
class Rule:
    """A detection rule for one ``kind`` of secret.

    A match is discarded if its capture ``group`` (0 for the whole match) has fewer than ``min_length`` bytes.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def confirms(self, match: bytes) -> bool:
        value = (
            re.fullmatch(self.pattern.encode(), match)[self.group]
            if self.group
            else match
        )
        return len(value or b"") >= self.min_length


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of other keys and tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("url_login", r"://[\w.%+-]+:[\w.%+!$*~-]+@"),
)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start`` and exclusive ``end`` in code points).

    Each rule yields its non-overlapping leftmost-longest matches; matches of different rules may overlap.
    Spans are sorted by start, then by rule order. Null and empty texts have no spans. Duplicate rows and ids
    are preserved, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    scanner = _get_scanner(tuple(rules))
    spans_ddl = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(
        documents.select(doc_id(), sanitize_text()),
        lambda texts: [scanner.spans(texts)],
        spans_ddl,
    )


class Scanner:
    """Finds the match start offsets for all rules in a single reverse scan of the bytes.

    Only the matches themselves are then scanned forwards, to find their end offsets.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._starts = compile_patterns(
            [rule.pattern for rule in rules], anywhere=True, backwards=True
        )
        self._matchers = [Matcher(rule.pattern) for rule in rules]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_code_points(offsets)[
            np.searchsorted(offsets, starts, side="right") - 1
        ]
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        fields = [
            kinds,
            to_code_points(starts) - text_starts,
            to_code_points(ends) - text_starts,
        ]
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        reverse_offsets, rule_masks = self._starts.scan(data[::-1])
        positions = len(data) - 1 - reverse_offsets[::-1]
        rule_masks = rule_masks[::-1]
        view = memoryview(data)
        for rule_index, (rule, matcher) in enumerate(
            zip(self._rules, self._matchers, strict=True)
        ):
            candidates = positions[rule_masks >> rule_index & 1 == 1]
            end = 0
            while (next_index := candidates.searchsorted(end)) < len(candidates):
                start = int(candidates[next_index])
                end = matcher.end(view, start)
                if rule.confirms(bytes(view[start:end])):
                    yield start, rule_index, end


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
