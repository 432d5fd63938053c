"""Structural detection of private keys and signed tokens.

Supports RFC 8017 (PKCS #1), RFC 5958 (PKCS #8), RFC 5915 (SEC 1), OpenSSH's PROTOCOL.key and
RFC 7515 (JWS). Public keys and certificates are not secrets and do not match.
"""

import base64
import json
import re
from collections.abc import Iterator
from itertools import islice

# The ASN.1 SEQUENCE tag, and the tag bit that marks a constructed value (one with nested values).
_SEQUENCE, _CONSTRUCTED = 0x30, 0x20

# Tags of the fields after a private key's version: 02 INTEGER, 04 OCTET STRING, 30 SEQUENCE.
_VERSIONED_KEYS = {
    "rsa_key": rb"\x02{8}\x30?",
    "dsa_key": rb"\x02{5}",
    "ec_key": rb"\x04\xa0?\xa1?",
    "pkcs8_key": rb"\x30\x04\xa0?\x81?",
}
_VERSIONS = ((0x02, b"\x00"), (0x02, b"\x01"))

# No key format has more fields, so reading one extra is enough to reject a longer sequence.
_RSA_KEY_FIELD_COUNT = 10

# OID prefixes of the PKCS #5 and PKCS #12 encryption schemes.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\x00"

# A key starts with a sequence whose first field is a version or scheme, or the OpenSSH magic bytes.
KEY_PREFIX_PATTERN = re.compile(
    rb"(?s)\x30.{1,4}(\x02\x01[\x00\x01]|\x30.{1,3}\x06.\x2a)|openssh-key"
)

# Valid signature lengths in bytes for each JWS algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{prefix}{bits}": range(128, 2049)
        for prefix in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a leftover trailing character."""
    text = text.rstrip("=")
    return base64.urlsafe_b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")


def _parse_der_value(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Return the tag and content of the first DER value, and the remaining bytes."""
    tag, length, header_len = *data[:2], 2
    if length & 0x80:
        header_len += length & 0x7F
        length = int.from_bytes(data[2:header_len])
    if header_len + length > len(data):
        raise ValueError("a value reaches past the one that holds it")
    return tag, data[header_len : header_len + length], data[header_len + length :]


def _iter_der_fields(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield the tag and content of each DER value. The values must span ``data`` exactly."""
    while data:
        tag, content, data = _parse_der_value(data)
        yield tag, content


def _classify_der_key(content: memoryview) -> str:
    """Identify the private key type from the fields of a DER sequence."""
    fields = _iter_der_fields(content)
    first_field, *other_fields = islice(fields, _RSA_KEY_FIELD_COUNT + 1)
    tags = bytes(tag for tag, _ in other_fields)
    for key_type, tag_pattern in _VERSIONED_KEYS.items():
        if first_field in _VERSIONS and re.fullmatch(tag_pattern, tags):
            return key_type
    if first_field[0] == _SEQUENCE and tags == b"\x04":
        if bytes(_parse_der_value(first_field[1])[1]).startswith(_ENCRYPTION_SCHEMES):
            return "encrypted_key"
    raise ValueError("not the layout of a private key")


def _parse_der_key(data: memoryview) -> tuple[str, memoryview]:
    tag, content, rest = _parse_der_value(data)
    if tag != _SEQUENCE:
        raise ValueError("a private key is a sequence")
    key_type, stack = _classify_der_key(content), [content]
    while stack:
        stack += [
            inner for tag, inner in _iter_der_fields(stack.pop()) if tag & _CONSTRUCTED
        ]
    return key_type, rest


def _skip_length_prefixed_strings(data: memoryview, n_strings: int) -> memoryview:
    """Skip ``n_strings`` strings with 32-bit length prefixes and return the remaining bytes."""
    for _ in range(n_strings):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("a string reaches past the end")
        data = data[end:]
    return data


def _parse_openssh_key(data: memoryview) -> tuple[str, memoryview]:
    """Consume the cipher, KDF name and options, key count, public keys and private section."""
    data = _skip_length_prefixed_strings(data[len(_OPENSSH_MAGIC) :], 3)
    return "openssh_key", _skip_length_prefixed_strings(
        data[4:], int.from_bytes(data[:4]) + 1
    )


def private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or None."""
    parse = (
        _parse_openssh_key
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC
        else _parse_der_key
    )
    try:
        key_type, rest = parse(memoryview(data))
    except ValueError:
        return None
    return key_type, len(data) - len(rest)


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in the JSON header."""
    try:
        algorithm = json.loads(from_base64(header))["alg"]
        return len(from_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
