"""Test secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import json
import re
from hashlib import sha256
from random import Random
from textwrap import fill

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import queries, secret_scan
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_text
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.files import read_rows

random_bytes = Random(3).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2 if len(content) < 2**16 else 3)
    length_field = bytes(
        [len(content)]
        if len(content) < 128
        else [0x80 + len(length_bytes), *length_bytes]
    )
    return bytes([tag]) + length_field + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, n_signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(n_signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ZERO = encode_der(2, b"\0")
ONE = encode_der(2, b"\1")
PBES2 = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
RSA = encode_der(0x30, ZERO, *(encode_der(2, random_bytes(130)) for _ in range(8)))
OPENSSH_HEAD = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, ZERO, *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        ONE,
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        ZERO,
        encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5)),
        encode_der(4, RSA),
    ),
    "encrypted_key": encode_der(0x30, PBES2, encode_der(4, random_bytes(200))),
    "openssh_key": OPENSSH_HEAD
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}
LOOKALIKES = {
    "random bytes": b64(random_bytes(300)),
    "cut short": b64(RSA[:-9]),
    "inner length wrong": b64(RSA[:10] + b"\xff" + RSA[11:]),
    "public key": b64(
        encode_der(
            0x30,
            encode_der(0x30, encode_der(6, random_bytes(9))),
            encode_der(3, random_bytes(140)),
        )
    ),
    "unsigned token": make_jwt({"alg": "none", "typ": "JWT"}, 32),
    "signature of the wrong length": make_jwt({"alg": "HS256"}, 40),
    "header that is no object": make_jwt(["alg", "HS256"], 32),
    "encoded prose": b64(b"nothing but an ordinary sentence in here"),
}
FRAGMENTS = [
    "token",
    "Api_Key",
    "paſſword",
    "=",
    ": ",
    '"',
    "AKIA",
    "A1B2C3D",
    "0123abcd",
    "\n",
    "é",
    " ",
]


def confirmed(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


def reference_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
def test_confirms_private_keys_in_all_encodings(kind):
    key = KEYS[kind]
    wrapped = fill(b64(KEYS[kind]), 64)
    for encoded in (
        b64(key),
        wrapped,
        wrapped.replace("\n", "\\n"),
        key.hex(),
        key.hex().upper(),
    ):
        assert confirmed(f"é\U0001f600 -----\n{encoded}\nand then some prose") == [
            (kind, encoded)
        ]


def test_confirms_large_and_deeply_nested_keys():
    nested = encode_der(6, random_bytes(8))
    for _ in range(3000):
        nested = encode_der(0x30, nested)
    large_key = encode_der(
        0x30, ZERO, *(encode_der(2, random_bytes(20_000)) for _ in range(8))
    )
    nested_key = encode_der(
        0x30, ONE, encode_der(4, random_bytes(32)), encode_der(0xA0, nested)
    )
    for kind, key in (("rsa_key", large_key), ("ec_key", nested_key)):
        assert confirmed(b64(key)) == [(kind, b64(key))]
    assert (
        confirmed(b64(nested_key[:-9] + b"\x09" + nested_key[-8:]))
        == confirmed(b64(large_key[:-1]))
        == []
    )


def test_finds_keys_in_newline_delimited_values():
    lines = [b64(random_bytes(31))[:-2], b64(RSA).rstrip("="), b64(KEYS["ec_key"])]
    findings = [(kind, encoded[:40]) for kind, encoded in confirmed("\n".join(lines))]
    assert findings == [("rsa_key", lines[1][:40]), ("ec_key", lines[2][:40])]


def test_long_multiline_candidate_is_not_reparsed_per_line(monkeypatch):
    parser_calls = []
    monkeypatch.setattr(secret_scan, "private_key", parser_calls.append)
    assert scan_text("M" * 24 + "\nM" * 50_000) == parser_calls == []


@pytest.mark.parametrize("name", LOOKALIKES)
def test_does_not_confirm_false_positives(name):
    assert confirmed(f"see {LOOKALIKES[name]} here") == []


def test_confirms_signed_tokens_and_nested_encodings():
    signed_token = make_jwt({"alg": "RS256"}, 256)
    double_encoded = b64(b64(b"password=correct-horse-battery").encode())
    assert confirmed(f"Bearer {signed_token}.") == [("signed_token", signed_token)]
    assert confirmed(f"data: {double_encoded}") == [("encoded_secret", double_encoded)]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pattern_findings_match_reference_regexes(text):
    assert [
        finding for finding in scan_text(text) if finding.kind in PATTERN_KINDS
    ] == reference_matches(text)


def test_handles_edge_case_rows(spark, dice):
    texts = [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghijklmnop",
        "AKIA" + "Z" * 14,
        "a" * 300_000,
    ]
    texts += [
        f"{make_long_text(dice)} {b64(RSA)}",
        make_jwt({"alg": "HS256"}, 32),
        *LOOKALIKES.values(),
    ]
    rows = [*enumerate(texts), (None, "f" * 16), (1, "0" * 16), (1, "0" * 16)]
    result_rows = find_secrets(
        with_conflicting_columns(table(spark, rows), "secrets")
    ).collect()
    assert len(result_rows) == len(rows)
    assert all(row.secrets == scan_text(row.text or "") for row in result_rows)
    assert {secret.kind for row in result_rows for secret in row.secrets} == {
        "access",
        "hex",
        "rsa_key",
        "signed_token",
    }
    assert find_secrets(table(spark, [])).isEmpty()


def test_query_matches_reference_regexes(spark, medium):
    expected = []
    for doc in read_rows(medium, DOCUMENTS):
        spans = reference_matches(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(queries.secret_findings(spark, medium).collect()) == sorted(expected)
