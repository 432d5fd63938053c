"""Hash-keyed lookup tables that tasks write and read as sorted arrays on shared storage.

Each shard is one file holding a range of hashes followed by their values. Workers open only the
shards their lookups need. Shards on a mounted disk are memory-mapped, and shards from any other
store are kept in an LRU cache.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

from playledger.sources import filesystem

_MAX_CACHE_BYTES = 256 * 2**20
_ENTRY_BYTES = 16


class Shard(NamedTuple):
    """Metadata for a shard file with ``n_entries`` entries whose smallest hash is ``first``."""

    first: int
    n_entries: int
    uri: str


def write_shard(output_dir: str, hashes: np.ndarray, values: np.ndarray) -> Shard:
    """Write sorted hashes and their values to a uniquely named file, so task retries are safe."""
    uri = filesystem.join(output_dir, uuid.uuid4().hex)
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path) as file:
        file.write(hashes.astype("<i8").tobytes() + values.astype("<f8").tobytes())
    return Shard(int(hashes[0]), len(hashes), uri)


def read_shard(uri: str) -> tuple[np.ndarray, np.ndarray]:
    """Read a shard file and return its hashes and values."""
    fs, path = FileSystem.from_uri(uri)
    fs = LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    with fs.open_input_file(path) as file:
        hashes, values = np.frombuffer(file.read_buffer(), "<i8").reshape(2, -1)
    return hashes, values.view("<f8")


def caching_reader(
    shards: Sequence[tuple],
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Wrap `read_shard` in an LRU cache sized by how many of the largest shards fit its budget."""
    sizes = sorted(
        (Shard(*shard).n_entries * _ENTRY_BYTES for shard in shards), reverse=True
    )
    return lru_cache(int(np.searchsorted(np.cumsum(sizes), _MAX_CACHE_BYTES)) or 1)(
        read_shard
    )


class ShardedTable:
    """A lookup table over shards in ascending hash order, loaded on demand with ``reader``."""

    def __init__(self, shards: Sequence[tuple], reader: Callable = read_shard) -> None:
        self._shards = [Shard(*shard) for shard in shards]
        self._read = reader

    def __len__(self) -> int:
        return sum(shard.n_entries for shard in self._shards)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        result = np.full(len(hashes), default)
        shard_numbers = np.searchsorted(
            [shard.first for shard in self._shards], hashes, "right"
        )
        for shard_index in np.flatnonzero(np.bincount(shard_numbers)[1:]):
            shard_hashes, values = self._read(self._shards[shard_index].uri)
            indices = np.flatnonzero(shard_numbers == shard_index + 1)
            positions = np.searchsorted(shard_hashes, hashes[indices], "right") - 1
            result[indices] = np.where(
                shard_hashes[positions] == hashes[indices], values[positions], default
            )
        return result
