"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of 32-bit ids, with escapes.

The top four bits of a 64-bit word select how many equal-width slots share the other 60. A slot
holds an id plus one, or zero for an *escape*: a rare large id that is stored in a separate list
so that it does not force wider slots on its neighbours. No word spans two blocks of `BLOCK_IDS`
ids, so decoding can start at any block.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 1024

# The number of slots for each selector, and their width in bits.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

_PAYLOAD_BITS = 60
_MAX_ESCAPE_SHARE = 1 / 16


class EncodedIds(NamedTuple):
    """Encoded ids. ``blocks`` has one row per block, holding its word count and escape count."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def _bit_offsets(selector: int) -> np.ndarray:
    return np.arange(_COUNTS[selector], dtype=np.uint64)[:, None] * _WIDTHS[selector]


def _slots(selector: int, starts: np.ndarray) -> np.ndarray:
    return np.arange(_COUNTS[selector])[:, None] + starts


def _best_selectors(widths: np.ndarray) -> np.ndarray:
    """Return, for each position, the densest selector whose slots the values from there can fill."""
    padding = np.full(-len(widths) % BLOCK_IDS, _PAYLOAD_BITS + 1, np.uint8)
    max_widths = np.concatenate([widths, padding]).reshape(-1, BLOCK_IDS)
    selectors = np.full(max_widths.shape, len(_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(_COUNTS) - 1)):
        extra_slots = _COUNTS[selector] - _COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= _WIDTHS[selector]
    return selectors.ravel()[: len(widths)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, stepping through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode uint32 ids, escaping those too wide for the narrowest slot that fits nearly all ids."""
    values = ids.astype(np.uint64) + 1
    widths = np.frexp(values)[1].astype(np.uint8)
    overflow_masks = (widths > width for width in _WIDTHS)
    max_escapes = _MAX_ESCAPE_SHARE * len(ids)
    escape_indices = np.flatnonzero(
        next(mask for mask in overflow_masks if np.count_nonzero(mask) <= max_escapes)
    )
    values[escape_indices] = widths[escape_indices] = 0

    best_selectors = _best_selectors(widths)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = values[_slots(selector, starts[word_indices])] << _bit_offsets(selector)
        words[word_indices] |= np.bitwise_or.reduce(slots)

    block_bounds = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    blocks = np.diff(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ]
    ).T
    return EncodedIds(words, ids[escape_indices], blocks)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode ids from the words and escapes of any contiguous range of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNTS[selectors]
    starts = counts.cumsum() - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        mask = (1 << int(_WIDTHS[selector])) - 1
        values[_slots(selector, starts[word_indices])] = (
            words[word_indices] >> _bit_offsets(selector)
        ) & mask
    ids = (values - 1).astype(np.uint32)
    ids[values == 0] = escapes
    return ids
