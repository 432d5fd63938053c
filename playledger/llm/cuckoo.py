"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over SHA-256 digests."""

from array import array
from collections.abc import Collection
from typing import Self

_SLOTS_PER_BUCKET = 4
_INITIAL_SLOTS = 64
_MAX_KICKS = 500

# The MurmurHash2 multiplier, used to distribute fingerprints across buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """An approximate set using about two bytes per digest, with a 1 in 8,000 false positive rate.

    Each digest is stored as a 16-bit fingerprint in one of two four-slot buckets; zero marks an
    empty slot. Either bucket index can be derived from the other and the fingerprint, so a
    fingerprint can be relocated to make room, and removed again, without knowing its digest.
    """

    def __init__(self, slots: bytes = bytes(2 * _INITIAL_SLOTS)) -> None:
        self._slots = array("H", slots)
        self._n_nests = len(self._slots) // _SLOTS_PER_BUCKET

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8)) % self._n_nests

    def _home(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:8]) % self._n_nests,
            int.from_bytes(digest[8:10]) or 1,
        )

    def _find(self, bucket: int, fingerprint: int, value: int) -> int | None:
        """Return the index of a slot holding ``value`` in either candidate bucket, or None."""
        for offset in (
            bucket * _SLOTS_PER_BUCKET,
            self._other(bucket, fingerprint) * _SLOTS_PER_BUCKET,
        ):
            if value in self._slots[offset : offset + _SLOTS_PER_BUCKET]:
                return self._slots.index(value, offset)
        return None

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._home(digest)
        return self._find(bucket, fingerprint, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. On overflow, return False; the filter must be rebuilt with `regrown`."""
        bucket, fingerprint = self._home(digest)
        for kick in range(_MAX_KICKS):
            if (free_slot := self._find(bucket, fingerprint, 0)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest that is known to have been added."""
        bucket, fingerprint = self._home(digest)
        self._slots[self._find(bucket, fingerprint, fingerprint)] = 0

    def regrown(self, digests: Collection[bytes]) -> Self:
        """Build a filter at least twice the size, containing exactly the given distinct digests."""
        resized = type(self)(bytes(2 * len(bytes(self))))
        return resized if all(map(resized.add, digests)) else resized.regrown(digests)
