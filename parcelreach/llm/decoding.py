"""Recursively decode escapes, UTF-16, base64 and compressed data in text, tracking each character's source offset.

Decoded layers represent bytes above 127 as lone surrogates, following Python's ``surrogateescape`` error handler.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from types import SimpleNamespace
from typing import NamedTuple

import zstandard

Span = tuple[int, int]
SpanMapper = Callable[[int, int], Span]
# Returns a fresh iterable of byte blocks on every call.
BlockSource = Callable[[], Iterable[bytes]]

WINDOW_BYTES = 4 << 20

_ESCAPE_RE = re.compile(
    r"%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
    # Form-encoded spaces around an escaped colon or equals sign. Any other plus sign could be a base64 digit.
    r"|\+(?:(?=%3[AaDd])|(?<=%3[AaDd]\+)(?=%2[27]))"
    r"|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\[\"'/]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon|lowbar|sol|plus|percnt);"
    # Full-width ASCII, Unicode spaces and invisible characters, then the UTF-8 byte sequences of similar characters.
    r"|[\uff01-\uff5e\xa0\xad\u3000\u200b-\u200d\u2060\ufeff]|[\udce2\udce3\udcef][\udc80-\udcbf]{2}"
)
_TRAILING_ESCAPE_RE = re.compile(rf"(?:{_ESCAPE_RE.pattern})\Z")
_MAX_ESCAPE_LENGTH = 10
# Escape nesting depth can grow with line length, so creating a layer for every level would have quadratic cost.
_SINGLE_STEPS = 32
# ASCII text encoded as UTF-16, in either byte order.
_UTF16_RE = re.compile(r"[\t-\r -~](?:\x00[\t-\r -~]){11,}")
_BASE64_RE = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{60,}+\r?\n(?=[\w+/-]))*+[\w+/-]++=?=?",
    re.ASCII,
)
# Line-wrapped base64, with any line width and indentation.
_WRAPPED_BASE64_RE = re.compile(
    r"(?<![\w+/-])[\w+/-]++(?:[ \t]*+(?:\r\n?|\n)[ \t]*+([\w+/-]++))+=?=?", re.ASCII
)
_BASE64_LINES_RE = re.compile(rb"[\w+/ \t\r\n-]*")
_WORD_RE = re.compile(r"[A-Za-z][a-z_-]*")
_PLAIN_TEXT_RE = re.compile(rb"[\0\t-\r -~]+")
_URL_SAFE_TRANSLATION = bytes.maketrans(b"-_", b"+/")
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_COMPRESSION_MAGIC = (
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd"
)
_COMPRESSION_MAGIC_RE = re.compile(_COMPRESSION_MAGIC)
_DECODABLE_CONTENT_RE = re.compile(
    rb"(?:[\x20-\x7e]\x00?+){12}|(?:[\x20-\x7e]*[\xe2\xef][\x80-\xbf]{2}){2}|"
    + _COMPRESSION_MAGIC
)
_COMPRESSION_FORMATS = {
    0x1F: "gzip",
    0x78: "zlib",
    0x42: "bzip2",
    0xFD: "xz",
    0x28: "zstd",
}
_INPUT_CHUNK_BYTES = 256
_OUTPUT_CHUNK_BYTES = 1 << 16


class Decoded(NamedTuple):
    """A decoding result: encodings (outermost first), decoded text, parent span mapper and optional ``Layer.rest``."""

    encodings: list[str]
    text: str
    to_parent: SpanMapper
    rest: BlockSource | None = None


@dataclass(frozen=True)
class Origin:
    """A layer's lineage: how it was decoded and how its spans map back to its parent."""

    encodings: list[str]
    to_parent: SpanMapper
    parent: "Origin | None"


@dataclass(frozen=True)
class Layer:
    """A layer of decoded text. If it was truncated at a window boundary, ``rest`` streams the remaining bytes."""

    text: str
    origin: Origin | None = None
    depth: int = 0
    rest: BlockSource | None = None

    def locate(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Map a span of this layer to its source document span and its encodings, outermost first."""
        origin, encodings = self.origin, []
        while origin:
            start, end = origin.to_parent(start, end)
            encodings += reversed(origin.encodings)
            origin = origin.parent
        return start, end, encodings[::-1]


def layers(text: str, window_bytes: int = WINDOW_BYTES) -> Iterator[Layer]:
    """Yield the original text, then every layer that can be recursively decoded from it, with no depth limit.

    Layers are deduplicated by content and source span, which breaks cycles. Compressed streams of any size are read in
    windows of ``window_bytes`` with 50% overlap. Nested streams, raw or base64-encoded, are read across window
    boundaries. Escapes nested more than 32 layers deep are decoded in one pass and produce a single layer.
    """
    yield (document := Layer(text))
    stack = [_iter_child_layers(document, window_bytes)]
    seen = set()
    while stack:
        if (layer := next(stack[-1], None)) is None:
            stack.pop()
            continue
        content_hash = hashlib.blake2b(
            layer.text.encode(errors="surrogatepass"), digest_size=16
        ).digest()
        if (
            dedup_key := (content_hash, *layer.locate(0, len(layer.text))[:2])
        ) not in seen:
            seen.add(dedup_key)
            yield layer
            stack.append(_iter_child_layers(layer, window_bytes))


def _iter_child_layers(layer: Layer, window_bytes: int) -> Iterator[Layer]:
    unescape = _unescape if layer.depth < _SINGLE_STEPS else _unescape_fully
    decompressed = _decompress_windows(layer, window_bytes) if layer.origin else ()
    unescaped = (
        unescape(layer.text, *line_span)
        for line_span in _find_escaped_lines(layer.text)
    )
    for child in chain(
        decompressed,
        _decode_base64_runs(layer),
        _decode_utf16_runs(layer.text),
        unescaped,
    ):
        yield Layer(
            child.text,
            Origin(child.encodings, child.to_parent, layer.origin),
            layer.depth + 1,
            child.rest,
        )


def _find_escaped_lines(text: str) -> Iterator[Span]:
    end = 0
    while escape := _ESCAPE_RE.search(text, end):
        start = text.rfind("\n", 0, escape.start()) + 1
        end = text.find("\n", escape.end()) + 1 or len(text)
        yield start, end


def _unescape(text: str, start: int, end: int) -> Decoded:
    parts, encodings = [], set()
    # Corresponding offsets in the decoded and source text, recorded at the start and after each escape.
    decoded_offsets, source_offsets = [0], [start]
    for escape in _ESCAPE_RE.finditer(text, start, end):
        parts.append(
            text[source_offsets[-1] : escape.start()] + _decode_escape(escape[0])
        )
        encodings.add(_escape_encoding(escape[0]))
        decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
        source_offsets.append(escape.end())

    def to_parent(span_start: int, span_end: int) -> Span:
        lo = bisect_right(decoded_offsets, span_start) - 1
        hi = min(
            bisect_left(decoded_offsets, span_end),
            bisect_right(decoded_offsets, span_end) - 1,
        )
        return (
            source_offsets[lo] + span_start - decoded_offsets[lo],
            source_offsets[hi] + span_end - decoded_offsets[hi],
        )

    return Decoded(
        ["+".join(sorted(encodings))],
        "".join(parts) + text[source_offsets[-1] : end],
        to_parent,
    )


def _unescape_fully(text: str, start: int, end: int) -> Decoded:
    """Decode arbitrarily nested escapes in one pass, resolving each as soon as its last character is available."""
    chars = []
    source_offsets = []
    depths = []
    encodings_by_depth = []
    for position in range(start, end):
        pending = [(text[position], position, 0)]
        while pending:
            for stack, value in zip((chars, source_offsets, depths), pending.pop()):
                stack.append(value)
            if escape := _TRAILING_ESCAPE_RE.search(
                "".join(chars[-_MAX_ESCAPE_LENGTH:])
            ):
                escape_start = -len(escape[0])
                source_offset, depth = source_offsets[escape_start], max(
                    depths[escape_start:]
                )
                del (
                    chars[escape_start:],
                    source_offsets[escape_start:],
                    depths[escape_start:],
                )
                if depth == len(encodings_by_depth):
                    encodings_by_depth.append(set())
                encodings_by_depth[depth].add(_escape_encoding(escape[0]))
                pending += (
                    (char, source_offset, depth + 1)
                    for char in reversed(_decode_escape(escape[0]))
                )
    source_offsets.append(end)
    encodings = ["+".join(sorted(names)) for names in encodings_by_depth]
    return Decoded(
        encodings,
        "".join(chars),
        lambda span_start, span_end: (
            source_offsets[span_start],
            source_offsets[span_end],
        ),
    )


def _escape_encoding(escape: str) -> str:
    return "url" if escape[0] in "%+" else "unicode"


def _decode_escape(escape: str) -> str:
    if escape == "+":
        return " "
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    if escape[0] not in "%\\":
        return escape.encode(errors="surrogateescape").decode()
    if escape[1] in "uU":
        return chr(int(escape[2:].strip("{}"), 16))
    return _decode_ascii(bytes.fromhex(escape[-2:]))


def _decode_utf16_runs(text: str) -> Iterator[Decoded]:
    for run in _UTF16_RE.finditer(text) if "\0" in text else ():
        yield Decoded(
            ["utf16"],
            run[0][::2],
            lambda start, end, base=run.start(): (base + 2 * start, base + 2 * end - 1),
        )


def _decode_base64_runs(layer: Layer) -> Iterator[Decoded]:
    # Adjacent lines may hold one value or several, so decode them both separately and concatenated.
    runs = {
        run.span(): run
        for pattern in (_BASE64_RE, _WRAPPED_BASE64_RE)
        for run in pattern.finditer(layer.text)
    }
    truncation_offset = len(layer.text.rstrip()) if layer.rest else None
    for run in runs.values():
        digits = run[0].encode().translate(_URL_SAFE_TRANSLATION, b" \t\r\n=")
        # The payload may follow a prefix that also uses the base64 alphabet, so try every alignment.
        for skip in range(4) if len(digits) >= 16 else ():
            aligned = digits[skip : len(digits) - ((len(digits) - skip) % 4 == 1)]
            if _DECODABLE_CONTENT_RE.search(
                decoded := binascii.a2b_base64(aligned + b"==")
            ):
                encoded, decoded = _strip_trailing_word(
                    run, len(digits) - skip, decoded
                )
                full_stream = partial(_decode_base64_blocks, digits[skip:], layer.rest)
                rest = (
                    partial(_skip_bytes, full_stream, len(decoded))
                    if run.end() == truncation_offset
                    else None
                )
                to_parent = _base64_span_mapper(
                    encoded, run.start(), skip, len(decoded)
                )
                yield Decoded(["base64"], _decode_ascii(decoded), to_parent, rest)


def _decode_base64_blocks(head: bytes, rest: BlockSource) -> Iterator[bytes]:
    digits = b""
    for block in chain([head], rest()):
        run = _BASE64_LINES_RE.match(block)
        digits += run[0].translate(_URL_SAFE_TRANSLATION, b" \t\r\n")
        yield binascii.a2b_base64(digits[: (aligned_length := len(digits) // 4 * 4)])
        digits = digits[aligned_length:]
        if run.end() < len(block):
            break
    if len(digits) > 1:
        yield binascii.a2b_base64(digits + b"==")


def _strip_trailing_word(
    run: re.Match, num_digits: int, decoded: bytes
) -> tuple[str, bytes]:
    """Return a base64 run and its decoded bytes, dropping a word-like last line that would add noise to plain text."""
    if run.lastindex and _WORD_RE.fullmatch(run.string, run.start(1), run.end()):
        size = (num_digits - len(run[1])) * 3 // 4
        if (
            size >= 12
            and _PLAIN_TEXT_RE.fullmatch(decoded, size - 12, size)
            and not _PLAIN_TEXT_RE.fullmatch(decoded, size)
        ):
            return run[0].removesuffix(run[1]).rstrip(), decoded[:size]
    return run[0], decoded


def _base64_span_mapper(encoded: str, start: int, skip: int, size: int) -> SpanMapper:
    end = start + len(encoded)
    whitespace_offsets = [
        match.start() - i for i, match in enumerate(re.finditer(r"\s", encoded))
    ]

    def to_parent(span_start: int, span_end: int) -> Span:
        digit_start = skip + span_start * 4 // 3
        digit_end = skip - (-span_end * 4 // 3)
        parent_end = (
            end
            if span_end == size
            else start + digit_end + bisect_left(whitespace_offsets, digit_end)
        )
        return (
            start + digit_start + bisect_right(whitespace_offsets, digit_start),
            parent_end,
        )

    return to_parent


def _decompress_windows(layer: Layer, size: int) -> Iterator[Decoded]:
    data = re.sub(r"[^\x00-\x7f\udc80-\udcff]", "?", layer.text).encode(
        "ascii", "surrogateescape"
    )
    for magic in _COMPRESSION_MAGIC_RE.finditer(data):
        stream = _CompressedStream(memoryview(data)[magic.start() :], layer.rest)
        # Every finding maps to the span of the whole stream, so read it once up front to find where it ends.
        if total_bytes := sum(map(len, stream.content())):
            span = magic.start(), magic.start() + stream.size
            for end, window in _iter_overlapping_windows(stream.content(), size):
                rest = (
                    partial(_skip_bytes, stream.content, end)
                    if end < total_bytes
                    else None
                )
                yield Decoded(
                    [stream.encoding],
                    _decode_ascii(window),
                    lambda _start, _end, span=span: span,
                    rest,
                )


class _CompressedStream:
    """A compressed stream starting with ``head``. Once read, ``size`` is an upper bound on the ``head`` bytes used."""

    def __init__(self, head: memoryview, rest: BlockSource | None):
        self.head = head
        self._rest = rest
        self.encoding = _COMPRESSION_FORMATS[head[0]]
        self.size = len(head)

    def content(self) -> Iterator[bytes]:
        """Yield decompressed blocks, stopping silently at the first decompression error."""
        blocks = chain([self.head], self._rest() if self._rest else ())
        chunks = (
            bytes(block[i : i + _INPUT_CHUNK_BYTES])
            for block in blocks
            for i in range(0, len(block), _INPUT_CHUNK_BYTES)
        )
        try:
            if self.encoding == "zstd":
                reader = zstandard.ZstdDecompressor().stream_reader(
                    SimpleNamespace(read=lambda _: next(chunks, b""))
                )
                yield from iter(partial(reader.read1, _OUTPUT_CHUNK_BYTES), b"")
            else:
                yield from self._inflate(chunks)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            return

    def _inflate(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        factories = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
        bytes_read = 0
        decompressor = (
            factories[self.encoding]()
            if self.encoding in factories
            else zlib.decompressobj(zlib.MAX_WBITS | 32)
        )
        for chunk in chunks:
            bytes_read += len(chunk)
            while not decompressor.eof and (
                block := decompressor.decompress(chunk, _OUTPUT_CHUNK_BYTES)
            ):
                yield block
                chunk = getattr(decompressor, "unconsumed_tail", b"")
            if decompressor.eof:
                self.size = min(self.size, bytes_read - len(decompressor.unused_data))
                return


def _iter_overlapping_windows(
    blocks: Iterable[bytes], size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the end offset and bytes of each sliding window, with 50% overlap."""
    buffer = bytearray()
    start = 0
    stride = max(size // 2, 1)
    for block in blocks:
        buffer += block
        while len(buffer) > size:
            yield start + size, bytes(buffer[:size])
            del buffer[:stride]
            start += stride
    yield start + len(buffer), bytes(buffer)


def _skip_bytes(blocks: BlockSource, skipped: int) -> Iterator[bytes]:
    for block in blocks():
        yield block[skipped:]
        skipped = max(skipped - len(block), 0)


def _decode_ascii(data: bytes) -> str:
    return data.decode("ascii", "surrogateescape")
