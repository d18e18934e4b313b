"""Detect and redact secrets using regex patterns and assignment analysis.

Three base patterns match secrets with a recognisable format. In addition, the text is lexed into
assignments and constants are propagated between variables. A literal is a secret if it flows into
a high-entropy value with a sensitive name, even if its own variable name is not sensitive.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.assignments import Assignment, parse_assignments
from footfall.llm.rows import pack_row_struct, map_rows, coerce_text, unpack_row_struct
from footfall.llm.text import merge_spans

# Maps each base kind to a pattern whose last group is the secret, and the secret's minimum length.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
# A `literal` is assigned to a sensitive name directly, a `constant` through other variables.
KINDS = (*BASE_PATTERNS, "literal", "constant")

# Keywords by sensitivity weight, matched against a name's lowercased words and adjacent word pairs.
SENSITIVE_WORDS = {
    1.0: tuple(
        "password passwd passphrase pwd secret token credential credentials authorization "
        "apikey accesskey secretkey privatekey signingkey".split()
    ),
    0.6: tuple("key auth pass salt cookie session signature dsn".split()),
}
# A name ending in one of these words holds metadata about a secret, not the secret itself.
DESCRIBING_WORDS = frozenset(
    "file path dir url uri endpoint host name user username label prompt field header type method "
    "algorithm format length size count limit timeout ttl expiry".split()
)
# Placeholder values that are not real secrets.
PLACEHOLDER_PATTERN = re.compile(
    r"<.*>|\[.*\]|\{\{.*\}\}|x+|(?:your|example|dummy|change_?me|placeholder|redacted)[a-z _-]*",
    re.IGNORECASE,
)
# The strength score saturates at this many bits of entropy. Letters-only values are discounted.
FULL_STRENGTH_BITS = 32
LETTERS_ONLY_FACTOR = 0.8

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPANS_SCHEMA = (
    "array<struct<"
    "kind: string, start: long, end: long, name: string, score: double, match_start: long>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def find_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each text's `secrets`, replacing any column of that name.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points, the sensitive `name`
    it flows into, if any, and a `score` of at least `min_score`. Base pattern matches score 1.
    Spans of different kinds may overlap; they are sorted by start, then by the order of `KINDS`.
    `match_start` is the start of the full match: the name for `assign`, and `start` otherwise.

    Returns one row per input row, including duplicates. Texts of any length are scanned in full,
    in linear time. Null or empty texts have no secrets, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[_scan_text(text, min_score) for text in texts.to_pylist()]]

    packed_df = pack_row_struct(docs, keep, text=coerce_text(text_col))
    return unpack_row_struct(
        map_rows(packed_df, scan_batch, f"secrets {_SPANS_SCHEMA}")
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    min_score: float = 0.5,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like `find_secrets`, but return the `redacted` text and its marker count, `n_redacted`.

    Overlapping or adjacent secrets are replaced by a single `marker`. A null text becomes empty.
    """

    def redact(text: str) -> tuple[str, int]:
        spans = merge_spans(
            (span.start, span.end) for span in _scan_text(text, min_score)
        )
        bounds = [0, *(pos for span in spans for pos in span), len(text)]
        return marker.join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])), len(
            spans
        )

    packed_df = pack_row_struct(docs, keep, text=coerce_text(text_col))
    schema = "redacted string, n_redacted long"
    return unpack_row_struct(
        map_rows(packed_df, lambda texts: zip(*map(redact, texts.to_pylist())), schema)
    )


def cut_without_exposing(
    data: bytes,
    cuts: Sequence[tuple[int, int]],
    marker: str = "[SECRET]",
    min_score: float = 0.5,
) -> bytes:
    """Remove the byte spans `cuts` from UTF-8 text and replace leftover secret bytes with `marker`.

    Secrets are detected in the original text, because removing a span can drop the variable name
    or the part of the value needed to detect them.
    """
    text = data.decode(errors="surrogateescape")
    spans = merge_spans((span.start, span.end) for span in _scan_text(text, min_score))
    segments = pairwise([0, *(pos for span in spans for pos in span)])
    byte_offsets = list(
        accumulate(len(text[a:b].encode(errors="surrogateescape")) for a, b in segments)
    )
    # Label each byte as keep (k), secret (s) or cut (c).
    labels = bytearray(b"k" * len(data))
    for label, byte_spans in (
        (b"s", zip(byte_offsets[::2], byte_offsets[1::2])),
        (b"c", cuts),
    ):
        for start, end in byte_spans:
            labels[start:end] = label * (end - start)
    remaining = re.finditer(b"(s+)|k+", labels)
    return b"".join(
        marker.encode() if match[1] else data[slice(*match.span())]
        for match in remaining
    )


def _scan_text(text: str, min_score: float) -> list[Span]:
    spans = [
        _span_from_match(kind, match)
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    spans += {span for span in _score_literals(text) if span.score >= min_score}
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _span_from_match(kind: str, match: re.Match) -> Span:
    name = match[1] if match.re.groups > 1 else None
    return Span(kind, *match.span(match.re.groups), name, 1.0, match.start())


def _score_literals(text: str) -> Iterator[Span]:
    """Score literals by propagating values forwards through assignments, then scores backwards."""
    assignments = parse_assignments(text)
    value_stats: dict[Assignment, tuple[int, set[str]]] = {}
    best_scores: dict[Assignment, tuple[float, str, str]] = {}
    for assignment in assignments:
        spans = assignment.literals
        assignment.literals = [
            span for span in spans if not PLACEHOLDER_PATTERN.fullmatch(text, *span)
        ]
        parts = [
            (end - start, set(text[start:end])) for start, end in assignment.literals
        ]
        parts += [value_stats[source] for source in assignment.sources]
        length = min(FULL_STRENGTH_BITS, sum(length for length, _ in parts))
        value_stats[assignment] = length, set().union(
            *(alphabet for _, alphabet in parts)
        )
        score = _score_name_sensitivity(assignment.name) * _score_value_strength(
            *value_stats[assignment]
        )
        best_scores[assignment] = score, "literal", assignment.name

    for assignment in reversed(assignments):
        score, kind, name = best_scores[assignment]
        for start, end in assignment.literals:
            yield Span(kind, start, end, name, score, start)
        for source in assignment.sources:
            best_scores[source] = max(best_scores[source], (score, "constant", name))


def _score_name_sensitivity(name: str) -> float:
    """Score a name by its keywords. The last word also matches by suffix, as in `dbpassword`."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIBING_WORDS:
        return 0.0
    terms = {*words, *map("".join, pairwise(words))}
    matched_weights = (
        weight
        for weight, keywords in SENSITIVE_WORDS.items()
        if not terms.isdisjoint(keywords) or words[-1].endswith(keywords)
    )
    return max(matched_weights, default=0.0)


def _score_value_strength(length: int, alphabet: set[str]) -> float:
    """Score a value from 0 to 1 by its estimated entropy."""
    bits = length * math.log2(max(1, len(alphabet)))
    is_plain_text = all(
        character.isalpha() or character in " _-.,:" for character in alphabet
    )
    return min(1.0, bits / FULL_STRENGTH_BITS) * (
        LETTERS_ONLY_FACTOR if is_plain_text else 1.0
    )
