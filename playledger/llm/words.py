"""Word tokenization and hashing.

A word is a run of ASCII letters, digits or non-ASCII characters, with A-Z lowercased.
This rule requires no decoding, so it is applied directly to UTF-8 bytes.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_word_spacing(text: bytes) -> bytes:
    """Join a text's words with single spaces, adding a leading and a trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive word hashes into an n-gram hash."""
    ngram_count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:ngram_count]
    for offset in range(1, n):
        ngrams = ngrams * np.uint64(_GOLDEN) + hashes[offset : offset + ngram_count]
    return mix64(ngrams)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), n))


class Words:
    """A tokenized block of texts, concatenated with a newline after each.

    Text ``t`` spans bytes ``offsets[t]:offsets[t + 1]`` of ``data`` and words
    ``bounds[t]:bounds[t + 1]``. Word ``w`` spans bytes ``starts[w]:ends[w]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(joined, np.uint8)
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._letters = np.frombuffer(
            joined.translate(_NORMALIZATION_TABLE), np.uint8
        ) - np.uint8(_SPACE)
        boundaries = np.flatnonzero(np.diff(self._letters > 0, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spelled(self) -> pa.Array:
        """Return the normalized bytes of each word."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        word_bytes = self._letters[self._letters > 0] + np.uint8(_SPACE)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hashes_up_to(self.ends)

    def hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each word's prefix up to ``ends``."""
        prefix_sums = _powers(_GOLDEN, len(self.data) + 1)
        prefix_sums[1:] *= self._letters
        np.cumsum(prefix_sums, out=prefix_sums)
        inverse_powers = _powers(pow(_GOLDEN, -1, 2**64), len(self.data))[self.starts]
        return mix64((prefix_sums[ends] - prefix_sums[self.starts]) * inverse_powers)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within each text."""
        text_starts = self.offsets[
            np.searchsorted(self.offsets, byte_offsets, "right") - 1
        ]
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations
