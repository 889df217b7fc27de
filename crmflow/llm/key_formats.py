"""Recognise private keys and signed tokens by their structure, not by their looks.

Keys are nested records whose lengths must fit into each other; a signed token
begins with a header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Object ids of encryption with a password, as an encrypted key names it (PKCS #5 and PKCS #12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
OPENSSH_MAGIC = b"openssh-key-v1\0"
#: Bytes of a signature by algorithm; others have no fixed length.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}


def record_length(data: bytes, at: int = 0) -> tuple[int, int] | None:
    """Where the content of the DER record at ``at`` begins and ends; None if its length is not written as DER wants it."""
    if at + 2 > len(data):
        return None
    size = data[at + 1]
    if size < 0x80:
        return at + 2, at + 2 + size
    n = size - 0x80
    if not 1 <= n <= 4 or at + 2 + n > len(data):
        return None
    size = int.from_bytes(data[at + 2 : at + 2 + n])
    return (at + 2 + n, at + 2 + n + size) if size >= 0x80 and size >> 8 * (n - 1) else None


def records(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER records that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        place = record_length(data, at)
        if place is None or place[1] > len(data):
            return None
        found.append((data[at], data[place[0] : place[1]]))
        at = place[1]
    return found


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER record with a private key (RSA, DSA, elliptic curve, PKCS #8, encrypted PKCS #8)."""
    outer = records(data)
    inner = records(outer[0][1]) if outer and len(outer) == 1 and outer[0][0] == SEQUENCE else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [SEQUENCE, OCTETS]:
        method = records(inner[0][1])
        return bool(method) and method[0][0] == OBJECT_ID and method[0][1].startswith(PASSWORD_BASED)
    if tags[0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        method = records(inner[1][1])
        return bool(method) and method[0][0] == OBJECT_ID and records(inner[2][1]) is not None
    if tags[1:2] == [OCTETS]:
        return inner[0][1] == b"\1" and len(inner[1][1]) >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return len(tags) >= 6 and all(tag == INTEGER for tag in tags)


def openssh_key_length(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key that ``data`` begins with, or None if its nested lengths do not fit."""
    if not data.startswith(OPENSSH_MAGIC):
        return None
    def number(at: int) -> int:
        return int.from_bytes(data[at : at + 4]) if at + 4 <= len(data) else len(data)

    at = len(OPENSSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    keys, at = number(at), at + 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys + 1):  # the public keys, then all private ones together
        size = number(at)
        if not size:
            return None
        at += 4 + size
    return at if at <= len(data) else None


def from_base64url(text: str) -> bytes | None:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_", validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether three base64url parts are a signed token: a header that names an algorithm, a JSON payload, a fitting signature."""
    signed = from_base64url(signature)
    if signed is None:
        return False
    parts = []
    for part in (header, payload):
        try:
            parts.append(json.loads(from_base64url(part) or b""))
        except (ValueError, RecursionError):
            return False
    if not all(isinstance(part, dict) for part in parts):
        return False
    algorithm = parts[0].get("alg")
    if not isinstance(algorithm, str) or not algorithm:
        return False
    if algorithm.lower() == "none":
        return not signed
    return len(signed) == SIGNATURE_BYTES[algorithm] if algorithm in SIGNATURE_BYTES else len(signed) >= 32
