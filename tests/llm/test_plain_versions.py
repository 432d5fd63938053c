"""Test operators against independent pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise
from math import exp, floor, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.packing import pack
from playledger.llm.quality import fit_preferences, with_features
from playledger.llm.text_features import text_features
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_prose,
    make_sentence,
    table,
    words,
)
from tests.support.compare import assert_rows_equal
from tests.support.files import read_rows, write_tables

BLANKS = " \t\r\f\v"


@pytest.fixture
def corpus(dice, small, tmp_path):
    """Write sample, edge-case and duplicate-heavy texts; return them with the data directory."""
    lines = [
        "",
        " ",
        "a",
        "A",
        " a\r",
        "b",
        *(make_sentence(dice, n) for n in (25, 26, 50, 51)),
    ]
    texts = [row["text"] for row in read_rows(small, DOCUMENTS)] + EDGE_CASE_TEXTS
    texts += ["\n".join(dice.choices(lines, k=dice.randint(1, 9))) for _ in range(300)]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return texts, write_tables(tmp_path, {DOCUMENTS: rows})


def reference_line_dedup(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(BLANKS)]
        for window_size in (1, 2, 3):
            for indices in zip(
                *(nonblank_indices[offset:] for offset in range(window_size))
            ):
                window = tuple(lines[i].strip(BLANKS) for i in indices)
                if (
                    window_size == 3
                    or len(re.findall(f"[^{BLANKS}]+", " ".join(window))) > 50
                ):
                    removed.update(
                        range(indices[0], indices[-1] + 1) if window in seen else ()
                    )
                    seen.add(window)
        deduped = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield {
            "doc_id": doc_id,
            "text": deduped,
            "n_lines": len(lines),
            "n_removed": len(removed),
        }


def test_line_dedup_matches_reference(spark, corpus):
    texts, data_dir = corpus
    assert_rows_equal(
        queries.texts_without_repeats(spark, data_dir), reference_line_dedup(texts)
    )


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        digest = sha256(text.encode()).hexdigest()
        group = {"keep_id": ids[-1], "group_size": len(ids), "text_sha256": digest}
        yield from (
            {"doc_id": doc_id, "kept": doc_id == ids[-1], **group} for doc_id in ids
        )


def test_exact_dedup_matches_reference(spark, corpus):
    texts, data_dir = corpus
    assert_rows_equal(
        queries.exact_duplicates(spark, data_dir), reference_exact_dedup(texts)
    )


def reference_harmonic_bins(sizes, capacity):
    """Yield the full bins of each size class ``k``, whose pieces exceed ``capacity / (k + 1)``."""
    pieces = [
        (doc_id, start, min(capacity, size - start))
        for doc_id, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    for k in range(1, capacity + 1):
        class_pieces = [
            piece for piece in pieces if k * piece[2] <= capacity < (k + 1) * piece[2]
        ]
        yield from (
            (k, class_pieces[i : i + k]) for i in range(0, len(class_pieces) - k + 1, k)
        )


def test_harmonic_packing_matches_reference(spark, dice, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_sentence(dice, dice.randint(1, 50)) for _ in range(400)),
    ]
    docs_df = table(spark, enumerate(texts)).coalesce(1)
    sequences = (
        pack(docs_df, vocabulary, 1, 64, max_padding=0.5)
        .dropna(subset="size_class")
        .collect()
    )
    bins = [(row.size_class, [piece[:3] for piece in row.pieces]) for row in sequences]
    assert sorted(bins) == sorted(
        reference_harmonic_bins([len(ids_of(t)) + 1 for t in texts], 64)
    )


def plain_features(text):
    encoded = text.encode() + b"\n"
    tokens = words(text)
    lowercase = ascii_lowercase + "".join(map(chr, range(128, 256)))
    punctuation = ".", ",;:", "!?", "\"'()-", "<>[]{}/\\=_`", "|", "#$%&*+@^~"
    char_classes = lowercase, ascii_uppercase, digits, " \t\r", "\n", *punctuation
    byte_counts = [
        sum(chr(byte) in chars for byte in encoded) for chars in char_classes
    ]
    word_counts = [
        sum(len(word.encode()) <= 3 for word in tokens),
        sum(len(word.encode()) > 20 for word in tokens),
        sum(word == next_word for word, next_word in pairwise(tokens)),
    ]
    for n in (1, 2, 3, 5, 10):
        ngrams = Counter(zip(*(tokens[offset:] for offset in range(n))))
        word_counts += [
            ngrams.total() - len(ngrams),
            max(ngrams.values(), default=1) - 1,
        ]
    ratios = [n / len(encoded) for n in (len(encoded) - sum(byte_counts), *byte_counts)]
    ratios += [n / max(len(tokens), 1) for n in (*word_counts, 1)]
    return np.array(list(map(sqrt, ratios)))


def test_text_features_match_reference(corpus):
    texts = [text for text in corpus[0] if text is not None]
    actual = text_features([text.encode() for text in texts])
    np.testing.assert_allclose(actual, list(map(plain_features, texts)), atol=1e-12)


def test_quality_weights_threshold_and_scores_match_reference(spark, dice):
    texts = [
        make_prose(dice, 3).replace(" ", " | ", dice.randrange(20)) for _ in range(120)
    ]
    features = list(map(plain_features, texts))
    pairs = [dice.sample(range(len(texts)), 2) for _ in range(600)]
    pairs = [
        sorted(pair, key=lambda i: texts[i].count("|") + dice.gauss(0, 3))
        for pair in pairs
    ]
    features_df = with_features(table(spark, enumerate(texts)))

    model = fit_preferences(
        features_df, table(spark, pairs, "winner bigint, loser bigint")
    )
    predictions = (
        model.rejecting(0.25, features_df)
        .score(features_df, 0.3)
        .sort("doc_id")
        .collect()
    )

    weights = model.table["weight"].to_numpy()
    feature_diffs = [features[winner] - features[loser] for winner, loser in pairs]
    gradient = (
        sum(diff / (1 + exp(diff @ weights)) for diff in feature_diffs) - 0.01 * weights
    )
    assert np.abs(gradient).max() < 1e-3

    logits = [vector @ weights for vector in features]
    bin_centers = sorted((floor(1000 * logit) + 0.5) / 1000 for logit in logits)
    min_accepted = bin_centers[len(bin_centers) // 4]
    threshold = (
        max(center for center in bin_centers if center < min_accepted) + min_accepted
    ) / 2
    expected_scores = [
        1 / (1 + exp(threshold - logit - log(0.3 / 0.7))) for logit in logits
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores, abs=1e-4
    )
    assert [row.predicted for row in predictions] == [
        int(score >= 0.3) for score in expected_scores
    ]
