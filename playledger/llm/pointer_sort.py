"""Count the terms in a shard by sorting pointers to their start offsets.

Terms are not copied or hashed. The pointers are sorted with multikey quicksort (Bentley and
Sedgewick, 1997), using 8-byte keys as its "characters", and each run of equal terms is then
counted once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playledger.llm.words import run_starts

# A term is a run of ASCII letters and non-ASCII characters. All other bytes map to zero.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 0 for b in range(256)
).lower()

_KEY_BYTES = 8
_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n) for n in range(_KEY_BYTES + 1)], np.uint64
)

# Terms sharing a prefix of this many bytes are so rare and long that a full comparison is faster.
_MAX_DEPTH = 64


class Terms:
    """Terms of non-null texts: term ``t`` is ``data[starts[t]:ends[t]]``, in text ``owners[t]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        raw = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
        self.data = raw.translate(_NORMALIZATION_TABLE) + bytes(_KEY_BYTES)
        offsets = offsets - offsets[0]

        # Flag the bytes that belong to the same term as the preceding byte.
        is_letter = np.frombuffer(self.data, np.uint8) > 0
        continues_term = is_letter & np.roll(is_letter, 1)
        continues_term[offsets] = False
        self.starts = np.flatnonzero(is_letter & ~continues_term)
        self.ends = np.flatnonzero(is_letter[:-1] & ~continues_term[1:]) + 1
        n_terms = np.diff(np.searchsorted(self.starts, offsets))
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), n_terms)

    def keys(self, term_indices: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return each term's 8-byte integer sort key at the given depth, zero-padded past its end."""
        windows = np.ndarray(
            len(self.data) - _KEY_BYTES + 1, ">u8", self.data, strides=(1,)
        )
        offsets = self.starts[term_indices] + depths
        return (
            windows[offsets]
            & _KEY_MASKS[np.minimum(self.ends[term_indices] - offsets, _KEY_BYTES)]
        )

    def spelled(self, term_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given terms as an Arrow binary array."""
        lengths = self.ends[term_indices] - self.starts[term_indices]
        offsets = np.append(0, lengths.cumsum())
        term_bytes = np.frombuffer(self.data, np.uint8)[
            _concat_ranges(self.starts[term_indices], lengths)
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(term_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(term_indices), buffers)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def multikey_quicksort(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the term indices stably sorted in byte order, and a mask of where each run starts.

    A slice is a range of the output whose terms share a prefix up to its depth. Each pass does a
    three-way partition of every unsorted slice around a pivot key. Lesser and greater keys stay at
    that depth; equal keys advance eight bytes, or form a finished run if their terms end there.
    """
    pointers = np.arange(len(terms.starts))
    rng = np.random.default_rng(0)
    order = np.empty_like(pointers)
    is_run_start = np.zeros(len(pointers), bool)
    keys, (sizes, output_starts, depths) = terms.keys(pointers, 0), np.array(
        [[len(pointers)], [0], [0]]
    )
    while len(pointers):
        starts = sizes.cumsum() - sizes
        a, b, c = keys[starts + (rng.random((3, len(sizes))) * sizes).astype(int)]
        pivots = np.clip(a, np.minimum(b, c), np.maximum(b, c))
        pivot_per_key = np.repeat(pivots, sizes)
        masks = keys < pivot_per_key, keys == pivot_per_key, keys > pivot_per_key
        less, equal, greater = map(np.flatnonzero, masks)
        n_less, n_equal = (
            np.diff(s.searchsorted(starts), append=len(s)) for s in (less, equal)
        )

        equal_starts = output_starts + n_less
        tied = pointers[equal]
        order[_concat_ranges(equal_starts, n_equal)], is_run_start[equal_starts] = (
            tied,
            True,
        )
        is_unresolved = (pivots & 0xFF > 0) & (n_equal > 1)
        for i in np.flatnonzero(is_unresolved & (depths >= _MAX_DEPTH)):
            span = slice(equal_starts[i], equal_starts[i] + n_equal[i])
            term_bytes = terms.spelled(order[span]).to_numpy(zero_copy_only=False)
            sort_indices = np.argsort(term_bytes, kind="stable")
            order[span], is_run_start[span] = order[span][sort_indices], run_starts(
                term_bytes[sort_indices]
            )

        needs_next_key = is_unresolved & (depths < _MAX_DEPTH)
        deeper = tied[np.repeat(needs_next_key, n_equal)]
        n_deeper = n_equal * needs_next_key
        deeper_keys = terms.keys(deeper, np.repeat(depths + _KEY_BYTES, n_deeper))
        pointers = np.concatenate([pointers[less], deeper, pointers[greater]])
        keys = np.concatenate([keys[less], deeper_keys, keys[greater]])
        slices = np.hstack(
            [
                [n_less, output_starts, depths],
                [n_deeper, equal_starts, depths + _KEY_BYTES],
                [sizes - n_less - n_equal, equal_starts + n_equal, depths],
            ]
        )
        sizes, output_starts, depths = slices[:, np.flatnonzero(slices[0])]
    return order, is_run_start


class TermCounts(NamedTuple):
    """Parallel arrays with one entry per observed (term, group) pair, sorted by term and group."""

    terms: pa.Array
    groups: np.ndarray
    n_uses: np.ndarray
    n_documents: np.ndarray


def count_terms_by_group(texts: pa.Array, groups: np.ndarray) -> TermCounts:
    """Compute term and document frequencies per group. ``groups`` must be in ascending order."""
    terms = Terms(texts)
    order, is_new_term = multikey_quicksort(terms)
    doc_indices = terms.owners[order]
    starts = np.flatnonzero(is_new_term | run_starts(groups[doc_indices]))
    return TermCounts(
        terms.spelled(order[is_new_term]).take(is_new_term[starts].cumsum() - 1),
        groups[doc_indices[starts]],
        np.diff(starts, append=len(order)),
        np.add.reduceat(is_new_term | run_starts(doc_indices), starts, dtype=np.int64),
    )
