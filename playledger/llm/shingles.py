"""Build word shingle sets, and compute their MinHash signatures and exact intersection sizes."""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import xxhash

from playledger.llm.words import Words, ngram_hashes, mix64, run_starts

_SIGNATURE_BATCH_SIZE = 512
_PAIRWISE_DOC_FREQ_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 1024


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    A shorter text yields one shingle of all its words, and a text with no words yields a hash of
    its raw bytes.
    """
    words, sets = Words(texts), []
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, shingle_size)
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist())):
        if end - start >= shingle_size:
            sorted_ngrams = np.sort(ngrams[start : end - shingle_size + 1])
            sets.append(sorted_ngrams[run_starts(sorted_ngrams)])
        elif end > start:
            sets.append(ngram_hashes(hashes[start:end], end - start))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(text)], np.uint64))
    return sets


def minhash_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute MinHash signatures, hashing each set's minimum under each permutation to one byte.

    Two sets match in a given byte with a probability of at least their Jaccard similarity.
    """
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full((len(sets), n_permutations), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, sets):
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(odd_hashes), _SIGNATURE_BATCH_SIZE):
            np.minimum(
                row,
                (odd_hashes[start : start + _SIGNATURE_BATCH_SIZE] * multipliers).min(
                    axis=0
                ),
                out=row,
            )
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)


def iter_equal_value_pairs(
    sorted_values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of equal values in a sorted array, batched by increasing distance."""
    left = np.arange(len(sorted_values))
    for distance in count(1):
        left = left[left + distance < len(sorted_values)]
        left = left[sorted_values[left] == sorted_values[left + distance]]
        if not len(left):
            return
        yield left, left + distance


def count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, given the sets concatenated.

    Shingles with a low document frequency are counted pairwise, and the rest by matrix product.
    """
    n_sets, order = len(sizes), np.argsort(shingles)
    set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), sizes)[order]
    shingle_ids = run_starts(shingles[order]).cumsum(dtype=np.int32)
    is_common = (np.bincount(shingle_ids) > _PAIRWISE_DOC_FREQ_THRESHOLD)[shingle_ids]

    shared_counts = np.zeros((n_sets, n_sets), np.int32)
    rare_set_ids = set_ids[~is_common]
    for left, right in iter_equal_value_pairs(shingle_ids[~is_common]):
        np.add.at(shared_counts, (rare_set_ids[left], rare_set_ids[right]), 1)
    shared_counts += shared_counts.T

    set_ids = set_ids[is_common]
    columns = run_starts(shingle_ids[is_common]).cumsum() - 1
    batch_ids, columns = np.divmod(columns, _COLUMN_BATCH_SIZE)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(batch_ids)), len(batch_ids)]
    ):
        incidence = np.zeros((n_sets, columns[end - 1] + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end]] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    return shared_counts
