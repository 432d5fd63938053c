"""Match all word windows of a set of test items with a single Aho-Corasick automaton.

Windows overlap, so a trie of full windows would store every word many times. Instead, the automaton
uses one symbol per word and stores each item once, split into *anchors* of about half a window.
Every window contains a complete anchor, so there are no false negatives. Candidate windows around
an anchor match are then verified word by word, which makes the result exact.
"""

from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.words import Words

# Sentinel word ids: the end-of-item marker, padding for short windows, and out-of-vocabulary
# words.
_END, _PADDING, _UNKNOWN = -1, -2, -3

# Trie nodes search their children linearly, so map words onto a small alphabet.
_N_SYMBOLS = 64


def _ids_to_symbols(ids: np.ndarray) -> str:
    return (
        np.where(ids < 0, 1, 2 + ids % _N_SYMBOLS)
        .astype(np.uint8)
        .tobytes()
        .decode("ascii")
    )


def _as_sort_keys(windows: np.ndarray) -> np.ndarray:
    """View each row of ids as a single sortable byte string."""
    return windows.view(f"S{windows.shape[1] * windows.itemsize}")[:, 0]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, which must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


class WindowMatcher:
    """Matches word windows from a table of ``item_id, text``, with texts as UTF-8 bytes.

    Every ``window_words`` consecutive words of an item form a window. A shorter item is one window.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._width = window_words
        self._anchor = (window_words + 1) // 2
        words = Words(items["text"].to_pylist())
        encoded = words.spelled().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        ids = encoded.indices.to_numpy()
        sizes = np.diff(words.bounds)
        self._lay_out(ids, words)
        self._automaton = self._compiled(_ids_to_symbols(ids), words.bounds)
        # Symbol collisions often falsely match short items; checking the first word prunes most.
        is_short = (sizes > 0) & (sizes < window_words)
        self._opens_item = np.zeros((window_words + 1, len(self._vocabulary)), bool)
        self._opens_item[sizes[is_short], ids[words.bounds[:-1][is_short]]] = True

    def _lay_out(self, ids: np.ndarray, words: Words) -> None:
        """Concatenate the items, each padded to at least one window, and sort their windows."""
        sizes = np.diff(words.bounds).clip(self._width) + 1
        self._item_ends = sizes.cumsum()
        padded_ids = np.full(sizes.sum() + self._width, _PADDING, np.int32)
        shifts = self._item_ends - sizes - words.bounds[:-1]
        padded_ids[np.arange(len(ids)) + shifts[words.owners()]] = ids
        padded_ids[self._item_ends - 1] = _END
        self._windows = _as_sort_keys(sliding_window_view(padded_ids, self._width))
        self._order = np.argsort(self._windows)

    def _compiled(self, symbols: str, bounds: np.ndarray) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for item_start, item_end in pairwise(np.unique(bounds).tolist()):
            step = (
                self._anchor
                if item_end - item_start >= self._width
                else item_end - item_start
            )
            for start in range(item_start, item_end - step + 1, step):
                automaton.add_word(symbols[start : start + step])
        automaton.make_automaton()
        return automaton

    def _candidates(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted starts and lengths of candidate short items and windows around anchors."""
        matches = (
            self._automaton.iter(_ids_to_symbols(ids)) if len(self._automaton) else ()
        )
        last_idx, lengths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = last_idx + 1 - lengths
        base = self._width + 1
        window_starts = starts[lengths == self._anchor, None] - np.arange(
            base - self._anchor
        )
        short_items = (starts * base + lengths)[self._opens_item[lengths, ids[starts]]]
        packed = np.append(
            short_items, window_starts[window_starts >= 0] * base + self._width
        )
        return np.divmod(np.unique(packed), base)

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return each match's start and end word offsets and its range in the sorted windows."""
        ids = (
            pc.index_in(words.spelled(), self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        starts, lengths = self._candidates(ids)
        windows = sliding_window_view(np.pad(ids, (0, self._width)), self._width)[
            starts
        ]
        windows[np.arange(self._width) >= lengths[:, None]] = _PADDING
        low, high = (
            np.searchsorted(self._windows, _as_sort_keys(windows), side, self._order)
            for side in ("left", "right")
        )
        ends = starts + lengths
        text_ends = words.bounds[words.bounds.searchsorted(starts, "right")]
        return np.array([starts, ends, low, high])[
            :, (low < high) & (ends <= text_ends)
        ]

    def _owners(self, low: np.ndarray, high: np.ndarray) -> list[str]:
        """Return the sorted, distinct item ids for the given ranges of the sorted windows."""
        positions = [self._order[a:b] for a, b in set(zip(low.tolist(), high.tolist()))]
        item_idx = np.unique(
            self._item_ends.searchsorted(np.concatenate(positions), "right")
        )
        return sorted(self._item_ids.take(item_idx).drop_null().unique().to_pylist())

    def scan(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[list[tuple]], list[list[str]]]:
        """Return each text's word count, merged spans of matching windows, and matched item ids.

        A span is a code point range in the original text, followed by its word range.
        """
        words = Words(texts)
        matches = self._occurrences(words)
        match_bounds = np.searchsorted(matches[0], words.bounds)
        spans = [[] for _ in texts]
        item_ids = [[] for _ in texts]
        for text_idx in np.flatnonzero(np.diff(match_bounds)):
            text_matches = matches[
                :, match_bounds[text_idx] : match_bounds[text_idx + 1]
            ]
            starts, ends = _merge_ranges(*text_matches[:2] - words.bounds[text_idx])
            tokens = Words([texts[text_idx]])
            offsets = tokens.code_points(
                np.array([tokens.starts[starts], tokens.ends[ends - 1]])
            )
            spans[text_idx] = list(
                zip(*offsets.tolist(), starts.tolist(), ends.tolist())
            )
            item_ids[text_idx] = self._owners(*text_matches[2:])
        return np.diff(words.bounds), spans, item_ids
