"""Numerical routines for a hashed maximum-entropy model, vectorized over batches of tokens.

Tokens are predicted by a two-level hierarchical softmax: first over `WIDTH` classes, then over the
words in the class. A word's logit is the log of its smoothed count plus one weight per context
feature. Each feature is hashed to a row of the weight table, and each word maps to a column.
Frequent words have a dedicated column while rarer words share one, so the softmax over a class of
any size is exact and needs only `WIDTH` terms. A (class, column) pair is called a *cell*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playledger.llm.words import mix64

# One row of weights fills one cache line.
WIDTH = 16
RARE_CELL = WIDTH * WIDTH - 1

# Lookback offsets of each feature's context words: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 4096
_MAX_LOGIT = 30
_WARM_UP_USES = 32


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def split(texts: pa.Array) -> pa.ListArray:
    """Tokenize on ASCII whitespace, lowercasing A-Z and appending "" as the end-of-text token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Text ``t`` is ``ids[bounds[t]:bounds[t + 1]]``, where each id indexes the distinct ``words``.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = split(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds, self.hashes = token_lists.offsets.to_numpy(), hash_words(
            self.words
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text. The end-of-text token ensures none is empty."""
        return np.add.reduceat(values, self.bounds[:-1])


def cells_by_frequency(masses: np.ndarray) -> np.ndarray:
    """Bin words, given in descending order of mass, into consecutive cells of similar mass."""
    mass_bins = ((masses.cumsum() - masses) * RARE_CELL // max(masses.sum(), 1)).astype(
        int
    )
    return np.minimum(np.arange(len(masses)), mass_bins)


def compute_priors(cell_masses: np.ndarray) -> np.ndarray:
    """Return a row of class priors, followed by one row of column priors per class."""
    by_class = cell_masses.reshape(WIDTH, WIDTH)
    masses = np.vstack([by_class.sum(axis=1), by_class])
    return (masses / np.maximum(masses.sum(axis=1, keepdims=True), 1e-9)).astype(
        np.float32
    )


class Batch(NamedTuple):
    """Softmax inputs for a batch of tokens: all class predictions, then all column predictions.

    Each prediction has one weight row per feature, its ``priors``, and the target index ``chosen``.
    """

    rows: np.ndarray
    priors: np.ndarray
    chosen: np.ndarray


def batches(
    tokens: Tokens, cells: np.ndarray, priors: np.ndarray, n_rows: int
) -> Iterator[Batch]:
    """Yield batches in token order, given each distinct word's cell. Contexts never span texts."""
    for start in range(0, len(tokens.ids), _BATCH_TOKENS):
        indices = np.arange(start, min(start + _BATCH_TOKENS, len(tokens.ids)))
        n_preceding = (
            indices
            - tokens.bounds[np.searchsorted(tokens.bounds, indices, "right") - 1]
        )
        contexts = np.zeros((len(FEATURES), len(indices)), np.uint64)
        for context, lags in zip(contexts, FEATURES):
            for lag in lags:
                word_hashes = tokens.hashes[tokens.ids.take(indices - lag, mode="clip")]
                context[:] = mix64(
                    context + word_hashes * (n_preceding >= lag) + np.uint64(lag)
                )
        classes, columns = np.divmod(cells[tokens.ids[indices]], WIDTH)
        keys = np.hstack([contexts, mix64(contexts + classes.astype(np.uint64))])
        yield Batch(
            ((keys >> 32) * np.uint64(n_rows) >> 32).astype(np.intp),
            priors.take(np.append(0 * classes, classes + 1), axis=0),
            np.append(classes, columns),
        )


def _context_factors(
    weights: np.ndarray, batch: Batch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's context multiplier and each prediction's softmax normalizer."""
    logits = weights.take(batch.rows[0], axis=0)
    for rows in batch.rows[1:]:
        logits += weights.take(rows, axis=0)
    factors = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
    return factors, np.einsum("ij,ij->i", factors, batch.priors)


def compute_log_lifts(weights: np.ndarray, batch: Batch) -> np.ndarray:
    """Return ``log10(P(token | context) / P(token))`` for each token."""
    factors, normalizers = _context_factors(weights, batch)
    ratios = factors[np.arange(len(normalizers)), batch.chosen] / normalizers.astype(
        float
    )
    return np.log10(ratios).reshape(2, -1).sum(axis=0)


def apply_gradient_step(
    weights: np.ndarray, n_updates: np.ndarray, batch: Batch, rate: float
) -> None:
    """Apply a sparse gradient step in place. Each row's step size decays with ``n_updates``."""
    gradient, normalizers = _context_factors(weights, batch)
    gradient *= batch.priors
    gradient /= -normalizers[:, None]
    gradient[np.arange(len(normalizers)), batch.chosen] += 1
    np.add.at(n_updates, batch.rows.ravel(), 1)
    step_sizes = (rate / np.sqrt(n_updates[batch.rows] + _WARM_UP_USES)).astype(
        np.float32
    )
    # View the weights as complex numbers so that each scatter-add updates two at once.
    pairs = weights.view(np.complex64).ravel()
    offsets = np.arange(WIDTH // 2)
    for rows, step_size in zip(batch.rows, step_sizes):
        deltas = (gradient * step_size[:, None]).view(np.complex64)
        np.add.at(
            pairs, (rows[:, None] * len(offsets) + offsets).ravel(), deltas.ravel()
        )
