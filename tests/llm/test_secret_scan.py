"""All passwords, keys and tokens here are dummy test values, not real credentials."""

from __future__ import annotations

import re
import textwrap
from base64 import b64encode, urlsafe_b64encode
from hashlib import sha256
from random import Random

import pytest

from meterflow.llm import queries
from meterflow.llm.key_formats import (
    INTEGER,
    OBJECT_ID,
    OCTETS,
    SEQUENCE,
    get_private_key_size,
)
from meterflow.llm.secret_scan import find_secrets, redact, redact_secrets, scan_secrets
from tests.builders import collect_sorted
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, read_stored_rows


def noise(size: int) -> bytes:
    return Random(size).randbytes(size)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_bytes = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length_bytes + body


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def token(header: str, signature_bytes: int) -> str:
    parts = header.encode(), b'{"sub":"nobody"}', noise(signature_bytes)
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


def found(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


ALGORITHM_IDENTIFIER = encode_der(SEQUENCE, encode_der(OBJECT_ID, b"\x2b\x65\x70"))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
PRIVATE_KEYS = {
    "rsa": encode_der(
        SEQUENCE,
        encode_der(INTEGER, b"\0"),
        *(encode_der(INTEGER, noise(64 + n)) for n in range(8)),
    ),
    "pkcs8": encode_der(
        SEQUENCE,
        encode_der(INTEGER, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(OCTETS, encode_der(OCTETS, noise(32))),
    ),
    "encrypted": encode_der(
        SEQUENCE, ALGORITHM_IDENTIFIER, encode_der(OCTETS, noise(144))
    ),
    "elliptic": encode_der(
        SEQUENCE,
        encode_der(INTEGER, b"\1"),
        encode_der(OCTETS, noise(32)),
        encode_der(0xA0, ALGORITHM_IDENTIFIER),
    ),
    "openssh": SSH_HEADER + encode_ssh_strings(b"public", noise(90)),
}
NON_SECRETS = {
    "public key": encode_der(
        SEQUENCE, ALGORITHM_IDENTIFIER, encode_der(0x03, noise(33))
    ),
    "digest": encode_der(SEQUENCE, ALGORITHM_IDENTIFIER, encode_der(OCTETS, noise(32))),
    "cut off": PRIVATE_KEYS["rsa"][:-40],
    "wrong inner length": PRIVATE_KEYS["pkcs8"].replace(b"\x06\x03", b"\x06\x04"),
    "noise": noise(300),
    "prose": b"nothing in this sentence needs hiding",
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 'API_Key' : \"abcd.efg\";", [("assign", "API_Key' : \"abcd.efg")]),
        ("password=1234567 pa\N{LATIN SMALL LETTER LONG S}sword=12345678", []),
        ("token=secret: abcdefgh", []),
        ("AKIA" + "B" * 11 + " AKIA" + "Z" * 12 + "z", [("access", "AKIA" + "Z" * 12)]),
        ("f" * 31 + " " + "F" * 32 + " x" + "0" * 32, [("hex", "0" * 32)]),
        ("secret=" + "1" * 32, [("assign", "secret=" + "1" * 32), ("hex", "1" * 32)]),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize("name", PRIVATE_KEYS)
@pytest.mark.parametrize("line_end", ["", "\n", "\r\n  ", "\\n"])
def test_detects_private_keys_regardless_of_line_wrapping(name, line_end):
    body = line_end.join(textwrap.wrap(b64encode(PRIVATE_KEYS[name]).decode(), 64))
    separator = line_end or " "
    text = f"-----BEGIN PRIVATE KEY-----{separator}{body}{separator}-----END PRIVATE KEY-----"
    assert found(text) == found(f"see {body} and more words") == [("private_key", body)]
    assert found(PRIVATE_KEYS[name].hex()) == [
        (kind, PRIVATE_KEYS[name].hex()) for kind in ("hex", "private_key")
    ]


@pytest.mark.parametrize("name", NON_SECRETS)
def test_non_secrets_are_not_reported(name):
    assert not get_private_key_size(NON_SECRETS[name])
    assert not found(
        f"{b64encode(NON_SECRETS[name]).decode()}, {NON_SECRETS[name].hex().upper()}"
    )


def test_jwt_algorithm_must_match_signature_length():
    for jwt in (
        token('{"alg":"HS256"}', 32),
        token('{"typ":"JWT","alg":"RS256"}', 256),
    ):
        assert found(f"an-earlier-long-word.{jwt}.") == [("signed_token", jwt)]
    for header in (
        '{"alg":"HS512"}',
        '{"alg":"none"}',
        '{"alg":["HS256"]}',
        "[" * 5000,
        "no json",
    ):
        assert not found(token(header, 32))


def test_detects_single_and_double_encoded_secrets():
    encoded_once = b64encode(b"user=nobody password=made-up-value")
    for encoded in (
        encoded_once.decode(),
        b64encode(encoded_once).decode(),
        encoded_once.hex().upper(),
    ):
        assert found(f"data: {encoded}") == [("encoded", encoded)]


def test_overlapping_secrets_share_one_placeholder():
    text = f"token={'a' * 32} stays AKIA{'B' * 16}."
    assert redact(text) == "[REDACTED] stays [REDACTED]."
    assert not found(redact(text))


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (1, "é " * 99_999 + "passwd: 12345678")]]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs = documents(spark, rows)
    assert collect_sorted(scan_secrets(docs)) == sort_rows(
        (n, find_secrets(t or "")) for n, t in rows
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(
        (n, t and redact(t)) for n, t in rows
    )


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assign_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def summarize_findings(text: str) -> tuple:
        matches_by_kind = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        ]
        spans = sorted(
            (span for matches in matches_by_kind for span in matches),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *map(len, matches_by_kind),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, *summarize_findings(text)) for doc_id, text in rows)
    assert any(row[-1] for row in expected)
    assert collect_sorted(queries.secret_findings(spark, sample_dir)) == expected
