"""Credential detection and redaction, including credentials inside nested encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.llm.batches import with_kernel_columns
from parcelreach.llm.decoding import WINDOW_BYTES, layers
from parcelreach.llm.frames import unique_column_name, utf8

# Maps each kind of secret to a regex whose capture group is the secret, and the secret's minimum length in characters.
SECRET_RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PLACEHOLDER = "[REDACTED]"

_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_RULES.items()
}
_SECRET_KINDS = tuple(SECRET_RULES)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


def with_secret_findings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, the findings in ``text`` sorted by start offset and then by kind.

    Each finding has a ``kind``, the ``start`` and exclusive ``end`` code point offsets of its plain or encoded form,
    and the ``encodings`` applied to it (empty for plaintext). An assignment's span covers its value, or starts at the
    keyword if ``whole_matches`` is set. Null and empty texts have no findings, rows are scanned independently, and
    empty input gives empty output. An existing ``secrets`` column is overwritten. Compressed streams are read in full,
    ``window_bytes`` at a time.
    """

    def kernel(texts: pa.Array) -> list:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return [[find_secrets(text, window_bytes, whole_matches) for text in decoded]]

    output_schema = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    return with_kernel_columns(docs, kernel, output_schema, utf8("text"))


def redact_secrets(
    docs: DataFrame, placeholder: str = PLACEHOLDER, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlaps. Other texts and nulls are unchanged."""

    def redact(data: bytes) -> str | None:
        text = data.decode(errors="replace")
        parts = []
        max_end = 0
        for secret in find_secrets(text, window_bytes):
            if secret.start > max_end or not parts:
                parts += text[max_end : secret.start], placeholder
            max_end = max(max_end, secret.end)
        return "".join(parts) + text[max_end:] if parts else None

    clean_col = unique_column_name(docs, "clean")
    redacted = with_kernel_columns(
        docs,
        lambda texts: [list(map(redact, texts.to_pylist()))],
        f"{clean_col} string",
        utf8("text"),
    )
    return redacted.withColumn("text", F.coalesce(clean_col, "text")).drop(clean_col)


def find_secrets(
    text: str, window_bytes: int = WINDOW_BYTES, whole_matches: bool = False
) -> list[Secret]:
    """Find secrets in every encoding layer of ``text``, dropping decoded ones contained in another of the same kind."""
    findings = {}
    for layer in layers(text, window_bytes):
        for kind, *span in _iter_pattern_matches(
            layer.text, group=0 if whole_matches else 1
        ):
            secret = Secret(kind, *layer.locate(*span))
            findings.setdefault(secret[:3], secret)
    deduplicated = []
    max_end_by_kind = dict.fromkeys(_SECRET_KINDS, 0)
    for secret in sorted(
        findings.values(),
        key=lambda secret: (
            secret.start,
            _SECRET_KINDS.index(secret.kind),
            -secret.end,
        ),
    ):
        if secret.end > max_end_by_kind[secret.kind] or not secret.encodings:
            deduplicated.append(secret)
            max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)
    return deduplicated


def _iter_pattern_matches(text: str, group: int) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span(group))
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )
