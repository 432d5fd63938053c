"""Language-agnostic text features based on byte classes, word lengths and n-gram repetition."""

import numpy as np

from playledger.llm.words import Words, ngram_hashes, run_starts

# Bytes not listed in any class count as control characters.
_BYTE_CLASSES = {
    "control": b"",
    "lower": bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\r",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "markup": b"<>[]{}/\\=_`",
    "bar": b"|",
    "symbol": b"#$%&*+@^~",
}
_BYTE_TO_CLASS = np.argmax(
    [[b in members for members in _BYTE_CLASSES.values()] for b in range(256)], 1
)

_SHORT_WORD, _LONG_WORD = 3, 20
_NGRAM_SIZES = (1, 2, 3, 5, 10)
_TEXT_INDEX_BITS = 21

FEATURES = (
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "short_words",
    "long_words",
    "doubled_words",
    *(
        f"{metric}_{n}_grams"
        for n in _NGRAM_SIZES
        for metric in ("repeated", "commonest")
    ),
    "brevity",
)


def _ngram_repetition(
    hashes: np.ndarray, word_text_ids: np.ndarray, ngram_size: int, n_texts: int
) -> np.ndarray:
    """Count each text's duplicate n-grams, both in total and for its most frequent n-gram."""
    ngrams = ngram_hashes(hashes, ngram_size)
    start_text_ids = word_text_ids[: len(ngrams)]
    keys = (
        start_text_ids.astype(np.uint64) << (64 - _TEXT_INDEX_BITS)
        | ngrams >> _TEXT_INDEX_BITS
    )
    keys = np.sort(keys[start_text_ids == word_text_ids[ngram_size - 1 :]])
    repeated_keys, n_repeats = np.unique(keys[~run_starts(keys)], return_counts=True)
    text_ids = (repeated_keys >> (64 - _TEXT_INDEX_BITS)).astype(np.intp)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_ids, n_repeats)
    return np.column_stack([np.bincount(text_ids, n_repeats, n_texts), max_repeats])


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of `FEATURES` per text. Each value is the square root of a ratio in [0, 1]."""
    words = Words(texts)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)
    n_bytes = np.diff(words.offsets)
    n_words = np.diff(words.bounds)
    bin_ids = (
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + _BYTE_TO_CLASS[words.data]
    )
    class_counts = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    hashes = words.hashes()
    word_text_ids = words.owners()
    lengths = words.ends - words.starts
    word_masks = (
        lengths <= _SHORT_WORD,
        lengths > _LONG_WORD,
        ~(run_starts(hashes) | run_starts(word_text_ids)),
    )
    word_stats = np.column_stack(
        [
            *(
                np.bincount(word_text_ids[mask], minlength=n_texts)
                for mask in word_masks
            ),
            *(
                _ngram_repetition(hashes, word_text_ids, n, n_texts)
                for n in _NGRAM_SIZES
            ),
            np.ones(n_texts),
        ]
    )
    return np.sqrt(
        np.hstack(
            [class_counts / n_bytes[:, None], word_stats / n_words.clip(1)[:, None]]
        )
    )
