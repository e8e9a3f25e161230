"""Detect and redact secrets in text.

Three kinds are detected by pattern matching: ``assign`` (a value assigned to a password, token or
key), ``access`` (a cloud access key ID) and ``hex`` (a long hexadecimal string). Three more are
reported only after a base64 or hex candidate has been decoded and its structure validated:
``private_key``, ``signed_token`` and ``encoded`` (encoded text that contains another secret).
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_slices
from meterflow.llm.columns import utf8_bytes
from meterflow.llm.key_formats import is_signed_token, get_private_key_size

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")
PLACEHOLDER = "[REDACTED]"

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_RE = re.compile(
    rf"""({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_RE = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_SECRET_RE = re.compile("[0-9a-f]{32,}")

_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
_URL_DIGIT = "[A-Za-z0-9_-]"
_HEX_DIGIT = "[0-9A-Fa-f]"
_SIGNED_TOKEN_RE = re.compile(
    rf"(?<!{_URL_DIGIT})(?=({_URL_DIGIT}{{16,}})\.{_URL_DIGIT}*\.({_URL_DIGIT}+))"
)
_BASE64_RUN_RE = re.compile(f"{_BASE64_DIGIT}{{20,}}")
_HEX_RUN_RE = re.compile(f"{_HEX_DIGIT}{{28,}}")
# Keys are line-wrapped, and inside a string literal the line breaks appear as escape sequences.
_LINE_BREAK_PATTERN = r"(?:\s|\\[rn])+"
_PADDING_RE = re.compile("={0,2}")

# Every secret contains a match for this pattern, so a fast regex pass can skip all other texts.
_PREFILTER_PATTERN = f"(?i:{_SECRET_KEYWORDS})|AKIA|{_BASE64_DIGIT}{{20}}"
_MAX_DECODE_DEPTH = 2

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A secret's kind and location, as code point offsets from ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    run: re.Pattern
    next_line: re.Pattern
    bits: int
    decode: Callable[[str], bytes]


def _decode_base64(digits: str) -> bytes:
    decodable = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(decodable.replace("-", "+").replace("_", "/") + "==")


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


_ENCODINGS = (
    _Encoding(
        _BASE64_RUN_RE,
        re.compile(f"{_LINE_BREAK_PATTERN}({_BASE64_DIGIT}+)"),
        6,
        _decode_base64,
    ),
    _Encoding(
        _HEX_RUN_RE, re.compile(f"{_LINE_BREAK_PATTERN}({_HEX_DIGIT}+)"), 4, _decode_hex
    ),
)
# Header bytes of DER and OpenSSH keys, and the size of the largest keys used in practice.
_KEY_START_RE = re.compile(
    rb"0(?:[\0-\x7f]|\x81.|\x82..)(?:\x02\x01|0)|openssh-key-v1", re.S
)
_MAX_KEY_BYTES = 2**14


def find_secrets(text: str, decode_depth: int = _MAX_DECODE_DEPTH) -> list[Span]:
    """Return all secrets, sorted by start and then ``SECRET_KINDS`` order. Different kinds may overlap."""
    assignments = (
        match
        for match in _ASSIGNMENT_RE.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY_RE.finditer(text), _HEX_SECRET_RE.finditer(text)),
    )
    spans = {
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    }
    for token in _SIGNED_TOKEN_RE.finditer(text):
        if is_signed_token(_decode_base64(token[1]), _decode_base64(token[2])):
            spans.add(Span("signed_token", token.start(), token.end(2)))
    for encoding in _ENCODINGS if decode_depth else ():
        spans.update(_find_encoded_secrets(text, encoding, decode_depth - 1))
    return sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end)
    )


def _find_encoded_secrets(
    text: str, encoding: _Encoding, decode_depth: int
) -> Iterator[Span]:
    """Yield the encoded spans that decode to a private key or to text containing a secret."""
    pos = 0
    while match := encoding.run.search(text, pos):
        start, pos = match.span()
        if start and text.startswith((r"\n", r"\r"), start - 1):
            start += 1
        data = encoding.decode(text[start:pos])
        if _KEY_START_RE.match(data) and (
            end := _find_key_end(text, start, pos, encoding)
        ):
            pos = _PADDING_RE.match(text, end).end()
            yield Span("private_key", start, pos)
        elif _contains_secret(data, decode_depth):
            yield Span("encoded", start, _PADDING_RE.match(text, pos).end())


def _find_key_end(text: str, start: int, end: int, encoding: _Encoding) -> int:
    """Return the end offset of the key whose first line is ``text[start:end]``, or 0 if invalid."""
    lines, n_digits = [(start, end)], end - start
    while n_digits * encoding.bits < 8 * _MAX_KEY_BYTES:
        if not (line := encoding.next_line.match(text, lines[-1][1])):
            break
        lines.append(line.span(1))
        n_digits += len(line[1])
    key_size = get_private_key_size(
        encoding.decode("".join(text[low:high] for low, high in lines))
    )
    remaining_digits = math.ceil(8 * key_size / encoding.bits)
    for low, high in lines if key_size else ():
        if remaining_digits <= high - low:
            return low + remaining_digits
        remaining_digits -= high - low
    return 0


def _contains_secret(data: bytes, decode_depth: int) -> bool:
    try:
        decoded = data.decode()
    except UnicodeDecodeError:
        return False
    return any(span.kind != "hex" for span in find_secrets(decoded, decode_depth))


def redact(text: str, placeholder: str = PLACEHOLDER) -> str:
    """Replace each group of overlapping or adjacent secrets with a single placeholder."""
    parts, last_end = [], 0
    for span in find_secrets(text):
        if span.start > last_end or not parts:
            parts += [text[last_end : span.start], placeholder]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text that may contain a secret, and None in place of the others."""
    flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (
        t.as_py().decode(errors="replace") if flag else None
        for t, flag in zip(texts, flags)
    )


def secret_spans(text: Column | str = "text") -> Column:
    """Return ``find_secrets`` results as an array of structs, empty for null or empty text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(t) if t else [] for t in _prefilter_texts(texts)], _SPANS_TYPE
        )

    return map_slices(
        utf8_bytes(text),
        "array<struct<kind:string, start:int, end:int>>",
        lambda: scan_batch,
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, without a shuffle."""
    return docs.select("doc_id", secret_spans().alias("secrets"))


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Redact the secrets in ``text``, preserving all rows and columns. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [t and redact(t, placeholder) for t in _prefilter_texts(texts)], pa.string()
        )

    return docs.withColumn(
        "text",
        F.coalesce(map_slices(utf8_bytes(), "string", lambda: redact_batch), "text"),
    )
