"""Regex rules for detecting secrets and extracting other candidate strings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotwise.llm.char_cnn import CONTEXT_CHARS, StringWithContext


class Rule(NamedTuple):
    """Group 1 of each leftmost match is a finding if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", "(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", "([0-9a-f]{24,})", 24),
)

_KEY_CHAR_CLASS = "[A-Za-z0-9+/_.-]"
# A candidate is a maximal run of 20+ key characters (8+ if it contains a digit), plus any padding.
_CANDIDATE_PATTERN = (
    r"(?<!{0})(?={0}{{8}})(?={0}{{20}}|{0}*[0-9]){0}+(?:=++(?!\w))?".format(
        _KEY_CHAR_CLASS
    )
)
_CANDIDATE_PREFILTER_PATTERN = f"[0-9]|{_KEY_CHAR_CLASS}{{20}}"


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int

    def in_context(self, text: str) -> StringWithContext:
        before = text[max(0, self.start - CONTEXT_CHARS) : self.start]
        return (
            before,
            text[self.start : self.stop],
            text[self.stop : self.stop + CONTEXT_CHARS],
        )


class Finding(NamedTuple):
    """A rule match that begins at ``match_start`` and ends with the secret ``value``."""

    kind: str
    value: Span
    match_start: int


class RowMatches(NamedTuple):
    """The rule findings and all other candidates in one ``row``."""

    row: int
    text: str
    findings: list[Finding]
    candidates: list[Span]


def sightings(texts: pa.Array) -> Iterator[RowMatches]:
    """Yield the matches in each non-null UTF-8 text. Texts without matches may be omitted."""
    # Prefilter with Arrow's regex engine, which rejects non-matching texts much faster than ``re``.
    patterns = [*(rule.pattern for rule in RULES), _CANDIDATE_PREFILTER_PATTERN]
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns]
    )
    for row in np.flatnonzero(match_mask.any(axis=1)).tolist():
        text = texts[row].as_py().decode(errors="replace")
        findings = [
            Finding(rule.kind, Span(*match.span(1)), match.start())
            for rule, has_match in zip(RULES, match_mask[row], strict=False)
            if has_match
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[1]) >= rule.min_length
        ]
        finding_spans = {finding.value for finding in findings}
        candidates = (
            Span(match.start(), match.start() + len(value))
            for match in re.finditer(_CANDIDATE_PATTERN, text)
            if (value := match[0].rstrip("."))
        )
        yield RowMatches(
            row,
            text,
            findings,
            [span for span in candidates if span not in finding_spans],
        )
