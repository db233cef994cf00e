"""Propagate constants through assignments and score them by the names they flow into."""

import re
import string
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from holdfast.llm.secret_scan.assignments import Assignment, lex
from holdfast.llm.spans import Span

KIND = "literal"
MIN_SECRET_LENGTH = 6

# Confidence that a name with one of these suffixes holds a secret. The first match is used.
_SENSITIVITY = (
    (
        0.0,
        r"(public|primary|foreign|sort|cache|partition)_?key|(bos|eos|pad|unk|page)_token",
    ),
    (1.0, r"passw(or)?d|passphrase|(^|_)(pass|pwd?)|secret|credentials?"),
    (
        1.0,
        r"(api|access|account|app|auth|client|encryption|master|private|secret|signing)_?key",
    ),
    (0.9, r"token|bearer|authorization|(^|_)auth"),
    (0.6, r"(^|_)(key|salt|cookie|session)"),
)
_WEIGHTED_SUFFIX_PATTERNS = [
    (
        weight,
        re.compile(
            rf"(?:{suffixes})(?:_?(?:value|string|hex|b64|prod|live|\d{{1,3}}))?$"
        ),
    )
    for weight, suffixes in _SENSITIVITY
]
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
# Matches placeholders and references to a secret, such as variables, paths and URLs.
_PLACEHOLDER_PATTERN = re.compile(
    r"^[<\[{].*[>\]}]$|^[$%][({]|^\$[A-Za-z_]+$|^(~|\.{0,2})/\w+/|^https?://[^@?]*$"
    r"|(?i:your[ _-]|change_?me|placeholder|redacted|xxxxx)"
)
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*")


class ValueSummary(NamedTuple):
    """Scoring features, stored instead of the value, which could double in size per assignment."""

    length: int
    characters: frozenset[str]
    is_quoted: bool
    is_placeholder: bool


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix: `db_password` scores 1 and `password_file` 0."""
    normalised = _WORD_BOUNDARY_PATTERN.sub("_", name).lower().rstrip("_")
    return next(
        (
            weight
            for weight, pattern in _WEIGHTED_SUFFIX_PATTERNS
            if pattern.search(normalised)
        ),
        0.0,
    )


def score_value_plausibility(summary: ValueSummary) -> float:
    """Score a value from 0 to 1. Quotes and character diversity raise the score; spaces lower it."""
    characters = summary.characters
    if (
        summary.is_placeholder
        or summary.length < MIN_SECRET_LENGTH
        or len(characters) < 4
    ):
        return 0.0
    signals = (
        summary.is_quoted,
        any(map(str.islower, characters)),
        sum(map(str.isupper, characters)) > 1,
        any(map(str.isdigit, characters)),
        not characters.isdisjoint(set(string.punctuation) - set("_-.,'")),
    )
    return min(
        1.0,
        0.25 + 0.15 * (sum(signals) - (" " in characters)) + 0.005 * len(characters),
    )


def _topological_sort(assignments: list[Assignment]) -> list[int]:
    """Return indices in dependency order. Any that depend on a cycle come last, in source order."""
    sorter = TopologicalSorter(
        {index: assignment.sources for index, assignment in enumerate(assignments)}
    )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorter.get_ready():
        order += ready
        sorter.done(*ready)
    return list(dict.fromkeys([*order, *range(len(assignments))]))


def _summarise_value(
    text: str, assignment: Assignment, summaries: dict[int, ValueSummary]
) -> ValueSummary:
    parts = [summaries[source] for source in assignment.sources if source in summaries]
    for start, end in assignment.literals:
        value = text[start:end]
        is_identifier = not assignment.is_quoted and _IDENTIFIER_PATTERN.fullmatch(
            value
        )
        is_placeholder = bool(is_identifier or _PLACEHOLDER_PATTERN.search(value))
        parts.append(
            ValueSummary(
                len(value), frozenset(value), assignment.is_quoted, is_placeholder
            )
        )
    return ValueSummary(
        min(sum(part.length for part in parts), len(text)),
        frozenset().union(*(part.characters for part in parts)),
        any(part.is_quoted for part in parts),
        all(part.is_placeholder for part in parts),
    )


def find_secret_literals(text: str, min_score: float) -> list[Span]:
    """Find the literals in likely secrets assigned, directly or indirectly, to a sensitive name."""
    assignments, summaries, scores = lex(text), {}, {}
    order = _topological_sort(assignments)
    for index in order:
        summaries[index] = _summarise_value(text, assignments[index], summaries)
        scores[index] = score_name_sensitivity(
            assignments[index].name
        ) * score_value_plausibility(summaries[index])

    findings: dict[tuple[int, int], float] = {}
    for index in reversed(order):
        assignment, score = assignments[index], scores[index]
        if score >= min_score:
            findings |= {
                literal: max(score, findings.get(literal, 0))
                for literal in assignment.literals
            }
            for source in assignment.sources:
                scores[source] = max(scores[source], score)
    return [
        Span(KIND, start, end, score, by_rule=False)
        for (start, end), score in findings.items()
    ]
