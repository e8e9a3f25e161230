"""Structural validation of decoded private keys and signed tokens."""

from __future__ import annotations

import json
import re
from itertools import islice

# DER element tags.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

_MAX_NESTING = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes per JSON Web Signature algorithm. RSA signature sizes depend on the key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}
_MIN_RSA_BYTES = 64


def get_private_key_size(data: bytes) -> int:
    """Return the length of the private key at the start of ``data``, or 0 if there is none.

    Supports PKCS #1, PKCS #8 (plain or encrypted), SEC 1, DSA and OpenSSH keys. Certificates,
    public keys and keys with inconsistent nested lengths are rejected.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _get_openssh_key_size(data)
        tag, body, end = _parse_der_element(data, 0)
        return (
            end if tag == SEQUENCE and _is_private_key(_parse_der_elements(body)) else 0
        )
    except ValueError:
        return 0


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the JSON header's ``alg`` is consistent with the length of ``signature``."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str):
        return False
    if re.fullmatch("[RP]S(256|384|512)", algorithm):
        return len(signature) >= _MIN_RSA_BYTES
    return len(signature) in _SIGNATURE_BYTES.get(algorithm, ())


def _read_bytes(data: bytes, offset: int, size: int) -> bytes:
    if offset + size > len(data):
        raise ValueError("a length reaches past the end")
    return data[offset : offset + size]


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Parse the DER element at ``offset`` and return its tag, content and end offset."""
    tag, size = _read_bytes(data, offset, 2)
    offset += 2
    if size == 0x80:
        raise ValueError("DER has no indefinite lengths")
    if size > 0x80:
        length_bytes = _read_bytes(data, offset, size - 0x80)
        size = int.from_bytes(length_bytes, "big")
        offset = offset + len(length_bytes)
    return tag, _read_bytes(data, offset, size), offset + size


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` as consecutive DER elements, recursively validating nested lengths."""
    if depth > _MAX_NESTING:
        raise ValueError("no key is nested this deeply")
    elements, offset = [], 0
    while offset < len(data):
        tag, body, offset = _parse_der_element(data, offset)
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_elements(body, depth + 1)
        elements.append((tag, body))
    return elements


def _is_private_key(fields: list[tuple[int, bytes]]) -> bool:
    has_version = fields[:1] in ([(INTEGER, b"\0")], [(INTEGER, b"\1")])
    rest = fields[1:] if has_version else fields
    tags = [tag for tag, _ in islice(rest, 8)]
    if tags[:2] == [SEQUENCE, OCTETS]:
        # PKCS #8: algorithm, then key. Without a version, size distinguishes a key from a digest.
        return rest[0][1][:1] == bytes([OBJECT_ID]) and len(rest[1][1]) > (
            16 if has_version else 64
        )
    is_rsa_or_dsa = tags in ([INTEGER] * 8, [INTEGER] * 5) and len(rest[0][1]) >= 32
    is_elliptic = tags[:1] == [OCTETS] and len(rest[0][1]) >= 20
    return has_version and (is_rsa_or_dsa or is_elliptic)


def _get_openssh_key_size(data: bytes) -> int:
    """Return the total length of the cipher, KDF, KDF options, public keys and private section.

    The length includes the magic prefix, and is 0 if the key count is zero.
    """

    def read_uint32(offset: int) -> int:
        return int.from_bytes(_read_bytes(data, offset, 4), "big")

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + len(_read_bytes(data, offset + 4, read_uint32(offset)))
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return (
        skip_strings(offset + 4, read_uint32(offset) + 1) if read_uint32(offset) else 0
    )
