"""Detect and redact credentials based on their format and the names they are assigned to.

Three regexes match common formats. The lexer also finds literals that flow into a sensitive name,
including through other variables and concatenation. Texts are scanned in full, without a shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from backissue.llm.assignments import Value, extract_assignments

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
LEXED_KIND = "literal"
MIN_SCORE = 0.5

# Confidence that a name containing the word holds a credential.
_SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "pass": 0.7,
    "auth": 0.7,
    "authorization": 0.7,
}
# Words that indicate a credential when combined with "key".
_KEY_KINDS = {
    "access",
    "api",
    "app",
    "encryption",
    "license",
    "master",
    "private",
    "signing",
}
# Name suffixes that indicate metadata about a credential rather than the credential itself.
_METADATA_WORDS = {
    "count",
    "dir",
    "endpoint",
    "env",
    "field",
    "file",
    "header",
    "hint",
    "id",
    "label",
    "length",
    "message",
    "method",
    "name",
    "path",
    "policy",
    "prompt",
    "size",
    "type",
    "uri",
    "url",
    "user",
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"change.?(me|it)|example|placeholder|redacted|your[_ -]|x{4}|^[<%{].*[>%}]$",
    re.IGNORECASE,
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def find_secrets(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return a text's secrets as an array of ``(kind, start, end, name, score, match_start)``.

    Spans are end-exclusive code point offsets that cover the secret but not its name. They are
    sorted by start and then by kind: those of ``PATTERNS``, then ``literal``. A literal includes
    the name it flows into, and is omitted if a regex matched exactly the same span. Null or empty
    text returns an empty array. ``match_start`` is the start of the full match: the offset of the
    name for ``assign``, and ``start`` otherwise.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text.as_py() or "", min_score) for text in texts],
            _FINDINGS_TYPE,
        )

    return scan(text)


def redacted(
    text: Column | str, mask: str = "[REDACTED]", min_score: float = MIN_SCORE
) -> Column:
    """Replace secrets with ``mask``, merging overlapping spans. Null input returns null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        masked = (_mask_secrets(text.as_py(), mask, min_score) for text in texts)
        return pa.array(masked, pa.string(), size=len(texts))

    return redact(text)


def _mask_secrets(text: str | None, mask: str, min_score: float) -> str | None:
    if text is None:
        return None
    unmasked_parts, position = [], 0
    for finding in _scan_text(text, min_score):
        if finding.start >= position:
            unmasked_parts.append(text[position : finding.start])
        position = max(position, finding.end)
    return mask.join([*unmasked_parts, text[position:]])


def _scan_text(text: str, min_score: float) -> list[Finding]:
    findings = [
        Finding(kind, *match.span(pattern.groups), None, 1.0, match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    regex_spans = {(finding.start, finding.end) for finding in findings}
    findings += [
        literal
        for literal in _find_secret_literals(text, min_score)
        if (literal.start, literal.end) not in regex_spans
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield one finding per non-placeholder literal in constants scoring at least ``min_score``."""
    visited: set[Value] = set()
    for name, value in extract_assignments(text):
        score = _score_name_sensitivity(name) * _score_value_plausibility(value)
        stack = [value] if score >= min_score else []
        while stack:
            node = stack.pop()
            if node not in visited:
                visited.add(node)
                stack += node.uses
                for start, end in node.literals:
                    if not _PLACEHOLDER_PATTERN.search(text[start:end]):
                        yield Finding(LEXED_KIND, start, end, name, score, start)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    if "key" in words and _KEY_KINDS.intersection(words):
        return 1.0
    return max(_SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _score_value_plausibility(value: Value) -> float:
    """Score a possible credential from 0 to 1, favouring long, mixed-character, non-prose values."""
    if value.length < 6 or len(value.characters) < 4:
        return 0.0
    char_classes = {
        (c.islower(), c.isupper(), c.isdigit()) for c in value.characters - {" "}
    }
    is_sentence = " " in value.characters and not any(
        map(str.isdigit, value.characters)
    )
    strength = min(1.0, 0.2 + 0.025 * min(value.length, 20) + 0.1 * len(char_classes))
    return strength * (0.45 if is_sentence else 1.0)
