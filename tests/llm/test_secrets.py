"""All credentials in this module are fake test data."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import tracemalloc
import zlib
from random import Random
from unittest import mock
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelreach.llm import decoding, queries
from parcelreach.llm.secrets import find_secrets, redact_secrets, with_secret_findings
from tests.llm.corpus import documents, sorted_rows, write_documents

SECRET = "password=made.up.1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "to\N{KELVIN SIGN}en",
    "abcdef",
    "0123456789ab",
    "AKIA",
    "X" * 8,
]
FRAGMENTS += [*"=: \"'é\n%\\", "%3D", "&#0;"]


def find_reference_spans(text, group=2):
    """Return plaintext secret spans using the reference regexes. ``group`` selects the span of an assignment."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def wrap_lines(encoded, width, separator):
    return separator.join(encoded[i : i + width] for i in range(0, len(encoded), width))


def percent(text):
    return "".join(f"%{byte:02X}" for byte in text.encode())


def escaped(text):
    return "".join(f"\\u{ord(char):04x}" for char in text)


def full_width(text):
    return "".join(chr(ord(char) + 0xFEE0) for char in text)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_plaintext_findings_match_reference_regexes(text):
    assert [
        secret[:3] for secret in find_secrets(text) if not secret.encodings
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (percent(SECRET), ["url"]),
        (quote(quote(quote(SECRET))), ["url"] * 3),
        (quote_plus('{"password": "made.up.1"}'), ["url"]),
        (quote_plus("password = 'made.up.1'"), ["url"]),
        (SECRET.encode("utf-16-be").decode(), ["utf16"]),
        (b64(SECRET.encode("utf-16-le")), ["base64", "utf16"]),
        (
            b64(gzip.compress(b64(SECRET).encode("utf-16"))),
            ["base64", "gzip", "utf16", "base64"],
        ),
        (escaped(SECRET), ["unicode"]),
        (full_width(SECRET), ["unicode"]),
        (
            SECRET.replace("=", "&#61;").replace("ss", "s\N{ZERO WIDTH SPACE}s"),
            ["unicode"],
        ),
        (b64(full_width(SECRET)), ["base64", "unicode", "unicode"]),
        ("files/x" + b64(b64(SECRET)), ["base64", "base64"]),
        (
            base64.urlsafe_b64encode(b"\xff\xfe\xfb " + SECRET.encode()).decode(),
            ["base64"],
        ),
        (base64.encodebytes(b"~ " * 25 + SECRET.encode()).decode(), ["base64"]),
        (
            percent(b64(gzip.compress(escaped(SECRET).encode()))),
            ["url", "base64", "gzip", "unicode"],
        ),
        (quote(zlib.compress(SECRET.encode() + b" " * 50)), ["url", "zlib"]),
        (
            b64(bz2.compress(lzma.compress(SECRET.encode() + b" " * 500))),
            ["base64", "bzip2", "xz"],
        ),
        (
            b64(zstandard.compress(b"pass word=made.up.1 " * 9 + SECRET.encode())),
            ["base64", "zstd"],
        ),
        (
            b64(gzip.compress(SECRET.encode() + b" " + bytes(range(200)) * 3)[:-30]),
            ["base64", "gzip"],
        ),
    ],
)
def test_encoded_secrets_are_located_in_source_text(hidden, encodings):
    findings = [
        secret
        for secret in find_secrets(f"😀 before {hidden} after")
        if secret.kind == "assign"
    ]
    assert encodings in [secret.encodings for secret in findings]
    assert all(9 <= secret.start < secret.end <= 9 + len(hidden) for secret in findings)


@pytest.mark.parametrize(
    "hide", [percent, escaped, full_width, lambda text: percent(escaped(text))]
)
def test_spans_map_back_to_exactly_the_encoded_characters(hide):
    text = f"line\n{hide('key:')}{hide(ACCESS_KEY)}{hide(';rest')}"
    assert [text[secret.start : secret.end] for secret in find_secrets(text)] == [
        hide(ACCESS_KEY)
    ]


def test_base64_span_covers_only_the_secret():
    (secret,) = find_secrets(b64("." * 30 + ACCESS_KEY + "X" + "." * 30))
    assert (secret.start, secret.end) == (40, 68)


@pytest.mark.parametrize("width", [1, 4, 15, 32, 50, 64])
@pytest.mark.parametrize("gap", ["\n", "\n    ", " \r\n\t"])
def test_decodes_wrapped_base64_at_any_width_and_indentation(width, gap):
    encoded = b64("." * 30 + ACCESS_KEY + "X" + "." * 30)
    text = f"data: |{gap}{wrap_lines(encoded, width, gap)}\nother: 1"
    (secret,) = find_secrets(text)
    assert text[secret.start : secret.end].replace(gap, "") == encoded[40:68]
    stream = wrap_lines(
        b64(zlib.compress(f"{list(range(99))} {SECRET}".encode())).rstrip("="),
        width,
        gap,
    )
    assert find_secrets(f"data: {stream}") == [
        ("assign", 6, 6 + len(stream), ["base64", "zlib"])
    ]


@pytest.mark.parametrize("width", [10, 12, 24])
@pytest.mark.parametrize("following", ["The end", "data: 1", "a"])
def test_span_excludes_word_after_base64_block(width, following):
    block = wrap_lines(b64(SECRET), width, "\n  ")
    assert [secret.end for secret in find_secrets(f"{block}\n{following}")] == [
        len(block)
    ]


def test_nesting_has_no_depth_limit():
    findings = find_secrets("token%" + "25" * 1500 + "3Dmade.up")
    assert [(secret.kind, len(secret.encodings)) for secret in findings] == [
        ("hex", 0),
        ("assign", 1501),
    ]


def test_deeply_nested_decoding_scales_linearly_with_input_length():
    text = "token%" + "25" * 20_000 + "3Dmade.up"
    assert sum(len(layer.text) for layer in decoding.layers(text)) < 40 * len(text)
    assert [
        text[secret.start : secret.end]
        for secret in find_secrets(text)
        if secret.encodings
    ] == ["made.up"]


@given(
    st.lists(st.sampled_from([percent, escaped, full_width, quote]), max_size=3),
    st.integers(25, 45),
)
@settings(deadline=None, max_examples=25)
def test_single_pass_decoding_of_nested_escapes_matches_stepwise_decoding(
    inner_encoders, depth
):
    encoded = "="
    for encode in inner_encoders:
        encoded = encode(encoded) if encoded.isascii() else percent(encoded)
    for _ in range(depth):
        encoded = quote(encoded)
    text = f"é token{encoded}made.up.1 end"
    findings = [secret[:3] for secret in find_secrets(text) if secret.kind == "assign"]
    with mock.patch.object(decoding, "_SINGLE_STEPS", 1000):
        assert findings == [
            secret[:3] for secret in find_secrets(text) if secret.kind == "assign"
        ]
    assert [text[start:end] for _, start, end in findings] == ["made.up.1"]


def test_utf16_span_covers_only_the_secret():
    text = f"key: {ACCESS_KEY}; rest".encode("utf-16-le").decode()
    assert [text[secret.start : secret.end] for secret in find_secrets(text)] == [
        "\0".join(ACCESS_KEY)
    ]


def test_decoding_terminates_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        decoding._CompressedStream, "content", lambda stream: [bytes(stream.head)]
    )
    assert len(list(decoding.layers(b64(gzip.compress(b"loop"))))) <= 3


def test_finds_secrets_in_and_around_large_stream_with_bounded_memory():
    payloads = (
        b"." * (17 << 20) + ACCESS_KEY.encode(),
        SECRET.encode(),
        b"nothing to see in here",
    )
    large_stream, small_stream, clean_stream = (
        b64(gzip.compress(payload)) for payload in payloads
    )
    text = f"{small_stream} {large_stream} {clean_stream} {small_stream}"
    tracemalloc.start()
    findings = find_secrets(text, window_bytes=1 << 16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    spans = [(secret.kind, text[secret.start : secret.end]) for secret in findings]
    assert (
        spans
        == [
            ("assign", small_stream),
            ("access", large_stream),
            ("assign", small_stream),
        ]
        and peak_bytes < 2 << 20
    )


def test_finds_secret_across_window_boundaries():
    for offset in range(200):
        text = b64(gzip.compress(f"{'.' * offset}{ACCESS_KEY}{'.' * 90}".encode()))
        assert [secret.kind for secret in find_secrets(text, window_bytes=64)] == [
            "access"
        ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
@pytest.mark.parametrize("wrap", [bytes, base64.b64encode, base64.encodebytes])
def test_decodes_nested_stream_spanning_multiple_windows(compress, wrap):
    inner_stream = compress(Random(3).randbytes(5000) + f" {SECRET} ".encode())
    text = b64(compress(b"... " * 99 + wrap(inner_stream)))
    assert [secret[:3] for secret in find_secrets(text, window_bytes=501)] == [
        ("assign", 0, len(text))
    ]


def test_counts_and_digests(spark, tmp_path, odd_documents):
    texts = [
        f'é token = "{"ab12" * 8}" and {ACCESS_KEY}',
        "token=token=abcdefg secret: short",
        "x " * 200_000 + SECRET,
    ]
    rows = [*odd_documents, *enumerate(texts, 100), (200, percent(ACCESS_KEY))]
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "", group=0)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                "access:0:60" if doc_id == 200 else serialized_spans,
            )
        )
    assert sorted_rows(
        queries.document_secrets(spark, write_documents(tmp_path, rows)).collect()
    ) == sorted_rows(expected)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [
        (1, f'é Token = "{"ab12" * 6}"'),
        (2, "secret: short"),
        (3, f"{SECRET} 50%25"),
    ]
    result_df = queries.document_secrets(spark, write_documents(tmp_path, rows)).select(
        "doc_id", "spans", "base_sha256"
    )
    spans_by_doc_id = {1: "assign:2:35,hex:11:35", 2: "", 3: "assign:0:18"}
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in spans_by_doc_id.items()
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_redaction_preserves_other_text_and_columns(spark):
    rows = [
        (1, f"a token={'ab12' * 8} b {percent(ACCESS_KEY)}."),
        (2, ACCESS_KEY),
        (3, None),
        (None, ""),
        (5, "50%25"),
    ]
    redacted_df = redact_secrets(
        documents(spark, rows).selectExpr("*", "1 AS clean", "2 AS secrets")
    )
    expected = [(1, "a token=[REDACTED] b [REDACTED]."), (2, "[REDACTED]"), *rows[2:]]
    assert sorted_rows(redacted_df.collect()) == sorted_rows(
        (*row, 1, 2) for row in expected
    )


def test_empty_table(spark):
    assert with_secret_findings(documents(spark, [])).collect() == []
