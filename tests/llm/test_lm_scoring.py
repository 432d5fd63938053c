"""Test token counts and model scores against reference definitions and on held-out text."""

import re
from collections import Counter
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm import maxent, queries
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.lm_scoring import LanguageModel, train_language_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.files import read_rows


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


def reference_base_model(train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(log10((n + 0.5) / smoothed_total) for n in token_counts)
        return {
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "base_score": score,
        }

    return score_text, counts.total()


@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0\x00aAÉ", max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    assert maxent.split(pa.array(texts)).to_pylist() == [
        tokenize(text) for text in texts
    ]


def test_gradient_step_matches_finite_differences():
    rng = np.random.default_rng(1)
    tokens = maxent.Tokens(pa.array(["a b c a b d", "b c"]))
    priors = maxent.compute_priors(rng.random(maxent.WIDTH**2))
    [batch] = maxent.batches(tokens, np.array([0, 1, 40, 41, 200]), priors, n_rows=5)
    weights = rng.normal(0, 0.3, (5, maxent.WIDTH)).astype(np.float32)
    update_counts = np.zeros(5, int)

    def estimate_derivative(index):
        delta = np.zeros_like(weights)
        delta[index] = 0.01
        f_plus, f_minus = (
            maxent.compute_log_lifts(weights + sign * delta, batch).sum()
            for sign in (1, -1)
        )
        return (f_plus - f_minus) * log(10) / 0.02

    gradient = np.reshape(
        [*map(estimate_derivative, np.ndindex(weights.shape))], (5, -1)
    )
    updated = weights.copy()
    maxent.apply_gradient_step(updated, update_counts, batch, rate=1)
    assert (updated - weights) * np.sqrt(update_counts + 32)[:, None] == pytest.approx(
        gradient, abs=2e-3
    )


def test_query_matches_reference_counts_and_context_improves_held_out_scores(
    spark, medium
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium, DOCUMENTS)}
    held_out = {doc_id: crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    base_scorer, n_train_tokens = reference_base_model(
        text for doc_id, text in texts.items() if not held_out[doc_id]
    )
    actual = collect_records(queries.language_model_scores(spark, medium))
    gains = [(row.pop("score") - row["base_score"], row) for row in actual]
    expected = (
        {
            "doc_id": doc_id,
            "held_out": held_out[doc_id],
            "train_tokens": n_train_tokens,
            **base_scorer(text),
        }
        for doc_id, text in texts.items()
    )
    assert_rows_equal(actual, expected)
    total_gain, n_tokens = np.sum(
        [(gain, row["n_tokens"]) for gain, row in gains if row["held_out"]], axis=0
    )
    assert total_gain / n_tokens > 0.05


@pytest.mark.parametrize("max_frequent_words", [0, 30, 10**5])
def test_base_scores_match_reference_for_edge_cases_and_rare_words(
    spark, dice, max_frequent_words
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(dice) for _ in range(30)),
        "w" * 100_000,
        make_long_text(dice),
    ]
    rows = [*enumerate(train_texts), (None, "unseen words"), (3, "x X y"), (3, "x X y")]
    docs_df = with_conflicting_columns(
        table(spark, rows), "score", "token", "kept", "rare", "n_tokens"
    )
    model = train_language_model(
        table(spark, enumerate(train_texts)), 1, 0.4, max_frequent_words
    )
    actual, (base_scorer, _) = collect_records(
        model.score(docs_df, ["doc_id", "score"])
    ), reference_base_model(train_texts)
    assert all(-1e9 < row.pop("score") < 0 for row in actual)
    assert_rows_equal(
        actual, [{"doc_id": doc_id, **base_scorer(text)} for doc_id, text in rows]
    )


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(600)]
    frequencies = np.sort(rng.pareto(1, 600) + 1)[::-1]
    cell_by_word = dict(zip(words, maxent.cells_by_frequency(frequencies)))
    priors = maxent.compute_priors(
        np.bincount([*cell_by_word.values()], frequencies, maxent.WIDTH**2)
    )
    tokens = maxent.Tokens(pa.array([f"w3 w500 {word}" for word in words]))
    word_cells = np.array(
        [cell_by_word.get(word, 0) for word in tokens.words.to_pylist()]
    )
    weights = rng.normal(0, 1, (99, maxent.WIDTH)).astype(np.float32)
    [batch] = maxent.batches(tokens, word_cells, priors, len(weights))
    log_lifts = maxent.compute_log_lifts(weights, batch)
    assert (
        frequencies / frequencies.sum() * 10 ** log_lifts[2::4]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_saved_model_captures_word_order_and_skip_gram_context(spark, dice, tmp_path):
    def make_phrase(matched=True):
        first, last = dice.choice([("either", "or"), ("neither", "nor")])
        filler = f"x{dice.randrange(50)} y{dice.randrange(50)}"
        return (
            f"{first} {filler} {last if matched else {'or': 'nor', 'nor': 'or'}[last]}"
        )

    train_texts = [" ".join(make_phrase() for _ in range(50)) for _ in range(600)]
    train_language_model(table(spark, enumerate(train_texts))).save(str(tmp_path))
    correct, mismatched = (
        " ".join(make_phrase(matched) for _ in range(50)) for matched in (True, False)
    )
    shuffled = " ".join(dice.sample(correct.split(), 200))
    eval_df = table(spark, enumerate([correct, mismatched, shuffled]))
    scores = (
        LanguageModel.load(spark, str(tmp_path)).score(eval_df).sort("doc_id").collect()
    )
    assert scores[0].score > scores[1].score + 15 > scores[2].score + 30
    assert scores[0].base_score == pytest.approx(scores[2].base_score)


def test_handles_empty_input(spark):
    model = train_language_model(table(spark, []))
    assert model.score(table(spark, [])).isEmpty()
    assert model.score(table(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]
