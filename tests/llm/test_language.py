import pickle
from collections import Counter
from math import log2
from random import Random
from zlib import crc32

import numpy as np
import pytest

from playledger.llm import kneser_ney, queries
from playledger.llm.corpus import DOCUMENTS
from playledger.llm.kneser_ney import CharNGrams
from playledger.llm.language import LanguageModel, train_languages
from playledger.llm.sharded_tables import read_shard
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
    words,
)
from tests.support.files import read_rows, write_tables

LABELLED_SCHEMA = "text string, lang string"


def stored(shards, name):
    """Return the named table's hashes and values, concatenated across all shards."""
    return [
        np.concatenate(parts)
        for parts in zip(*(read_shard(row[name].uri) for row in shards))
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(4)
    return [
        (make_prose(rng, rng.randint(1, 6), lang), lang)
        for lang in SYLLABLES
        for _ in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    invalid_rows = [
        (None, "north"),
        ("123", "digits"),
        ("words without a language", None),
    ]
    return train_languages(
        table(spark, corpus + invalid_rows, LABELLED_SCHEMA), order=3
    )


def trigrams(text):
    padded = "^^ " + " ".join(words(text)).lower() + " "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_kneser_ney(ngram, counts_by_order):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 1 / CharNGrams(3).n_symbols
    counts = counts_by_order[len(ngram)]
    backoff_prob = reference_kneser_ney(ngram[1:], counts_by_order)
    context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.25), 0.95)
    numerator = (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    )
    return numerator / sum(context_counts) if context_counts else backoff_prob


def test_entropies_match_reference_kneser_ney(spark, corpus, model):
    counts_by_order = {
        3: Counter(
            g for text, lang in corpus if lang == "south" for g in trigrams(text)
        )
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )
    docs_df = table(spark, enumerate(["Lami ÑOQUE, zzz é!", "skorn 가나"]))
    for row in model.identify(docs_df).collect():
        expected = np.mean(
            [
                -log2(reference_kneser_ney(ngram, counts_by_order))
                for ngram in trigrams(row.text)
            ]
        )
        assert row.entropies[model.languages.index("south")] == pytest.approx(expected)


def test_large_model_retains_all_ngrams(spark, dice):
    # Use random ideographs so that nearly every n-gram is unique.
    text = "".join(map(chr, dice.choices(range(0x4E00, 0x9FA0), k=680_000)))
    large_model = train_languages(table(spark, [(text, "wide")], LABELLED_SCHEMA))
    ngrams = CharNGrams(4)
    hashes = ngrams.hashes([text.encode()])[0]
    expected = np.unique(
        [hashes & (2 ** (ngrams.bits * order) - 1) for order in range(1, 5)]
    )
    assert len(expected) > 2_000_000
    assert np.array_equal(stored(large_model.shards, "own")[0], expected)
    [(ngram_table, _)] = ngrams.tables(large_model.shards, ["wide"])
    assert len(ngram_table) == len(expected) and ngram_table.get(expected, 0.0).all()
    assert len(pickle.dumps(large_model.shards)) < 10_000


def test_shard_size_does_not_change_model(model, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_GRAMS", model.estimates.count() // 7)
    ngrams = CharNGrams(model.order)
    small_shards = ngrams.share(model.estimates)
    assert len(small_shards) > len(model.shards)
    for name in ("own", "backoff"):
        np.testing.assert_equal(stored(small_shards, name), stored(model.shards, name))
    texts = [b"skorn holm", "lami 가나 unseen".encode()]
    resharded, original = (
        ngrams.tables(shards, model.languages)
        for shards in (small_shards, model.shards)
    )
    np.testing.assert_equal(
        ngrams.cross_entropies(resharded, texts),
        ngrams.cross_entropies(original, texts),
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark, corpus):
    pruned = train_languages(table(spark, corpus, LABELLED_SCHEMA), max_grams=500)
    ngrams = CharNGrams(4)
    assert 250 < len(stored(pruned.shards, "own")[0]) <= 500
    for ngram in ngrams.hashes([b"skorn q"])[0]:
        continuations = (ngram >> ngrams.bits << ngrams.bits) + np.arange(
            2, 2**ngrams.bits
        )
        probs = ngrams.probabilities(
            *ngrams.tables(pruned.shards, ["north"])[0], continuations
        )
        assert probs.sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, dice, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    known = [
        (make_prose(dice, dice.randint(1, 6), lang), lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    unknown = [
        ("Почему бы и нет, сказал кот.", None),
        ("Why would a jumpy fox box?", None),
    ]
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    predictions = loaded.identify(
        table(spark, known + unknown, LABELLED_SCHEMA)
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 for row in predictions if row.lang
    )
    assert all(row.rejected for row in predictions if not row.lang)
    assert sum(row.rejected for row in predictions) <= 15


def test_handles_edge_case_rows(spark, dice, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text(dice)]),
        (None, "skorn"),
        (1, "lami"),
        (1, "lami"),
    ]
    predictions = model.identify(
        with_conflicting_columns(table(spark, rows), "score", "entropies", "lang")
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert model.languages == sorted(SYLLABLES)
    assert model.identify(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "answer"),
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
    ids=["empty", "tie"],
)
def test_handles_insufficient_training_data(spark, rows, answer):
    predictions_df = train_languages(table(spark, rows, LABELLED_SCHEMA)).identify(
        table(spark, [(1, "same")])
    )
    assert predictions_df.select("lang_pred", "score").first() == answer


def test_query_is_accurate_with_held_out_labels_masked(spark, medium, tmp_path):
    docs = read_rows(medium, DOCUMENTS)
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    predictions = queries.predicted_languages(
        spark, write_tables(tmp_path, {DOCUMENTS: masked_docs})
    ).collect()
    assert {
        row.doc_id for row in predictions if row.held_out
    } == held_out.keys() and len(predictions) == len(docs)
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
