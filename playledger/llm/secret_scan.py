"""Scan text for credentials.

Three regex patterns report likely secrets without validating them. In addition, every long run of
base64 or hexadecimal digits is decoded, and is reported only if it passes structural validation.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playledger.llm.key_formats import (
    KEY_PREFIX_PATTERN,
    from_base64,
    is_signed_token,
    private_key,
)
from playledger.llm.tasks import annotate_texts

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "signed_token",
    "encoded_secret",
)

_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(
    _SECRET_NAME_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A run may span indented lines, including lines separated by escaped newlines in a JSON string.
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_BASE64_RUN = re.compile(
    rf"[A-Za-z0-9][\w+/-]{{23,}}(?:{_LINE_BREAK_PATTERN}(?!--)[\w+/-]+)*=?=?", re.ASCII
)
_HEX_RUN = re.compile(rf"[0-9A-Fa-f]{{32,}}(?:{_LINE_BREAK_PATTERN}[0-9A-Fa-f]+)*")
_LINE_OF_RUN = re.compile(rf"(?:{_LINE_BREAK_PATTERN})?([^\s\\]+)")
_TOKEN = re.compile(r"(?<![\w-])(?=([\w-]{16,}+)\.[\w-]*+\.([\w-]{43,}))", re.ASCII)

# Every finding contains one of these, so a fast finite-automaton scan can rule out most texts.
_PREFILTER_PATTERN = rf"{_SECRET_NAME_PATTERN}|AKIA|{_HEX.pattern}|[\w+/-]{{24}}"

_SECRETS_SCHEMA = "secrets array<struct<kind:string,start:bigint,end:bigint>>"


class Secret(NamedTuple):
    """A finding that spans the code points ``[start, end)``."""

    kind: str
    start: int
    end: int


def _find_pattern_matches(text: str) -> Iterator[Secret]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Secret("assign", *match.span())
    yield from (Secret("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (Secret("hex", *match.span()) for match in _HEX.finditer(text))


class _EncodedRun:
    """A run of base64 or hexadecimal digits, with line breaks removed."""

    def __init__(self, match: re.Match, is_hex: bool) -> None:
        self._lines = list(_LINE_OF_RUN.finditer(match.string, *match.span()))
        self._firsts = list(
            accumulate((len(line[1]) for line in self._lines[:-1]), initial=0)
        )
        self._digits = "".join(line[1] for line in self._lines)
        self._span = match.span()
        self._is_hex = is_hex
        self._by_phase = {}

    def _decoded(self, digit_offset: int) -> memoryview:
        """Return the decoded bytes from ``digit_offset`` onward, caching one decode per alignment."""
        n_digits, n_bytes = (2, 1) if self._is_hex else (4, 3)
        n_groups, alignment = divmod(digit_offset, n_digits)
        if alignment not in self._by_phase:
            digits = self._digits[alignment:]
            hex_pairs = digits[: len(digits) & ~1]
            data = bytes.fromhex(hex_pairs) if self._is_hex else from_base64(digits)
            self._by_phase[alignment] = memoryview(data)
        return self._by_phase[alignment][n_groups * n_bytes :]

    def _place_after(self, n_digits: int) -> int:
        line_index = bisect_left(self._firsts, n_digits) - 1
        return min(
            self._lines[line_index].start(1) + n_digits - self._firsts[line_index],
            self._span[1],
        )

    def confirmed(self) -> Iterator[Secret]:
        """Yield private keys that start on any line, and the whole run if it encodes a secret."""
        for line, digit_offset in zip(self._lines, self._firsts):
            if KEY_PREFIX_PATTERN.match(data := self._decoded(digit_offset)) and (
                key := private_key(data)
            ):
                kind, n_bytes = key
                n_digits = 2 * n_bytes if self._is_hex else 4 * -(-n_bytes // 3)
                yield Secret(
                    kind, line.start(1), self._place_after(digit_offset + n_digits)
                )
        nested_secrets = scan_text(str(self._decoded(0), "latin-1"))
        if any(secret.kind != "hex" for secret in nested_secrets):
            yield Secret("encoded_secret", *self._span)


def scan_text(text: str) -> list[Secret]:
    """Return all findings in a text, sorted by start offset and then by kind in declaration order."""
    findings = set(_find_pattern_matches(text))
    for pattern, is_hex in ((_BASE64_RUN, False), (_HEX_RUN, True)):
        for match in pattern.finditer(text):
            findings.update(_EncodedRun(match, is_hex).confirmed())
    for match in _TOKEN.finditer(text):
        if is_signed_token(*match.groups()):
            findings.add(Secret("signed_token", match.start(), match.end(2)))
    kinds = PATTERN_KINDS + CONFIRMED_KINDS
    return sorted(
        findings,
        key=lambda secret: (secret.start, kinds.index(secret.kind), secret.end),
    )


def _scan_batch(texts: list[bytes]) -> list[list[list[Secret]]]:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        [
            scan_text(text.decode()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end`` in code points.

    These kinds are detected by regex alone and span the whole match:

    - ``assign``: a password, secret, token or API key assigned a value of at least 12 characters;
    - ``access``: an access key id of at least 18 characters;
    - ``hex``: at least 16 lower-case hexadecimal digits.

    The `CONFIRMED_KINDS` are decoded and parsed: private keys with consistent nested length fields,
    tokens whose header is consistent with their signature, and encoded text that contains a secret.
    Findings of different kinds may overlap. They are sorted by start, then by kind as listed.

    Findings depend only on the text, so duplicate rows and null ids get no special handling. Null
    and empty texts have no findings, and long texts are not truncated. An existing ``secrets``
    column is replaced, other columns are preserved, and empty input produces no rows.
    """
    return annotate_texts(docs, _scan_batch, _SECRETS_SCHEMA)
