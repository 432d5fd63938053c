"""Tests for the toxicity and quality models. All insults and junk texts are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.corpus import DOCUMENTS, LABELS
from playledger.llm.quality import (
    QualityModel,
    fit_preferences,
    build_preference_pairs,
    train_quality,
    with_features,
)
from playledger.llm.text_features import FEATURES, text_features
from playledger.llm.toxicity import (
    ToxicityModel,
    _TrainingSample,
    _Sentences,
    train_toxicity,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_prose,
    make_sentence,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.files import read_rows, write_tables

INSULTS = ["blorfwit", "Zugnose", "ÑERDLE", "fwump"]


def make_insult(rng):
    return f"{make_sentence(rng, 4, 'south')[:-1]} {rng.choice(INSULTS)} {make_sentence(rng, 3)[:-1]}"


def make_junk_text(rng):
    text = make_prose(rng)
    return rng.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:9] * 40]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(5)
    texts = [
        f"{make_prose(rng, 3, 'south')} {make_insult(rng) * (n % 4 == 0)}. {make_prose(rng)}"
        for n in range(400)
    ]
    labels = [
        *((n, None, int(n % 4 == 0)) for n in range(400)),
        (None, 1, 1),
        (0, 1, 0),
        (1, 1, None),
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts), (3, None), (None, "x")]), "toxic", "cues"
    )
    return train_toxicity(docs, table(spark, labels, LABELS.schema))


@pytest.fixture(scope="module")
def quality(spark):
    rng = Random(6)
    texts = [
        make_junk_text(rng) if n % 5 == 0 else make_prose(rng, rng.randint(1, 30))
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 > 0), None) for n in range(300)),
        (None, 0, 0),
        (1, 0, 0),
        (2, None, 0),
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts), (3, None), (None, "x")]), "quality", "winner"
    )
    return train_quality(with_features(docs), table(spark, labels, LABELS.schema))


def test_locates_toxic_sentences_from_document_labels(spark, dice, toxicity, tmp_path):
    toxicity.save(spark, str(tmp_path / "model"))
    insults_by_doc = [[make_insult(dice) for _ in range(n % 3)] for n in range(30)]
    texts = [
        "".join(f"{make_prose(dice, 2, 'east')} {insult}! " for insult in insults)
        + make_prose(dice)
        for insults in insults_by_doc
    ]
    scored = ToxicityModel.load(spark, str(tmp_path / "model")).score(
        table(spark, enumerate(texts))
    )
    for row in scored.collect():
        assert [
            row.text[span.start : span.end] for span in row.sentences
        ] == insults_by_doc[row.doc_id]
        assert row.predicted == bool(insults_by_doc[row.doc_id])


def test_document_score_is_leaky_noisy_or_of_sentences(spark):
    _, terms = _Sentences([b"one two"]).terms()
    model = ToxicityModel(pa.table({"term": terms, "weight": [1.0, 0.5]}), bias=-2.0)
    [row] = model.score(
        table(spark, [(1, "One. Two 3.5 two?\n\n...\nThree\nAnd one")])
    ).collect()
    p_clean, p_clean_with_cues = (1 - 1 / (1 + np.exp(-logit)) for logit in (-2, -1))
    assert row.score == pytest.approx(1 - p_clean * (p_clean_with_cues / p_clean) ** 3)
    [row] = model.score(table(spark, [(1, "One. Plain. " * 4)])).collect()
    assert row.predicted == 1 and [span.start for span in row.sentences] == [
        0,
        12,
        24,
        36,
    ]


def test_gradient_matches_finite_differences():
    bags = [
        (1, [[0, 1], [], [2]]),
        (0, [[1, 1], []]),
        (0, [[2]]),
        (1, [[], []]),
        (0, []),
    ]

    def loss(params):
        *weights, bias = params
        total = 0
        clean_doc_sentences = [cues for toxic, bag in bags if not toxic for cues in bag]
        for toxic, bag in [*bags, (0, clean_doc_sentences)]:
            logits = [bias + sum(weights[cue] for cue in cues) for cues in bag]
            ratios = [(1 + np.exp(bias)) / (1 + np.exp(logit)) for logit in logits]
            p_clean = np.prod(ratios) / (1 + np.exp(bias)) if bag else 1
            total -= np.log(1 - p_clean if toxic else p_clean)
        return total

    rows = [
        {
            "toxic": toxic,
            "n_sentences": len(bag),
            "sentences": [n for n, cues in enumerate(bag) for _ in cues],
            "cues": sum(bag, []),
        }
        for toxic, bag in bags
    ]
    params = np.array([0.7, 1.9, 0.2, -2.5])
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(4) * 1e-6
    ]
    gradient = _TrainingSample.of(pa.Table.from_pylist(rows)).gradient(
        params[:3], params[3]
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_long_clean_text_is_not_flagged(spark, dice, toxicity):
    long_texts = ["The cat sat on the mat.\n" * 20_000, make_long_text(dice)]
    for row in toxicity.score(table(spark, enumerate(long_texts))).collect():
        assert row.score < 0.1 and not row.sentences


def test_every_term_with_evidence_gets_a_weight(spark):
    toxic_terms = [f"{n:04x}" for n in range(21_000)]
    texts = [
        " ".join(toxic_terms[start : start + 30]) for start in range(0, 21_000, 30)
    ] * 4
    rows = list(enumerate([*texts, *["All is well."] * 10_000]))
    labels = table(
        spark, [(n, None, int(n < len(texts))) for n, _ in rows], LABELS.schema
    )
    assert len(train_toxicity(table(spark, rows), labels).table) >= len(toxic_terms)
    assert len(train_toxicity(table(spark, rows), labels, max_documents=50).table) == 0
    assert (
        0
        < len(train_toxicity(table(spark, rows), labels, max_mentions=3000).table)
        < 6000
    )


def test_edge_case_rows_get_valid_scores(spark, dice, toxicity, quality):
    long_text = make_long_text(dice)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, f"{long_text} {make_insult(dice)}"),
        (None, "skorn"),
        (1, "x"),
        (1, "x"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "score", "predicted", "features", "sentences", "strength"
    )
    for score_fn in (toxicity.score, lambda df: quality.score(with_features(df))):
        scored = score_fn(docs).collect()
        assert len(scored) == len(rows) and score_fn(table(spark, [])).isEmpty()
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
            for row in scored
        )
        assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    [span] = toxicity.score(docs.where("doc_id = -1")).first().sentences
    assert span.start == len(long_text) + 1


@pytest.mark.parametrize("labels", [[], [(1, 0, 1), (2, 0, 1)], [(1, 1, 0), (2, 1, 0)]])
def test_flags_nothing_with_empty_or_single_class_labels(spark, labels):
    docs, labels = (
        table(spark, [(1, "Some words."), (2, "More!")]),
        table(spark, labels, LABELS.schema),
    )
    assert {
        row.predicted for row in train_toxicity(docs, labels).score(docs).collect()
    } == {0}
    features_df = with_features(docs)
    assert {
        row.predicted
        for row in train_quality(features_df, labels).score(features_df).collect()
    } == {1}


def test_features_match_hand_computed_values():
    rows = text_features([b"go", b"Go go GO | elsewhere", b"elsewhere"]) ** 2
    ratios = dict(zip(FEATURES, rows[1]))
    expected = {
        "upper_bytes": 3 / 21,
        "bar_bytes": 1 / 21,
        "short_words": 3 / 4,
        "doubled_words": 2 / 4,
    }
    expected |= {
        "commonest_1_grams": 2 / 4,
        "repeated_2_grams": 1 / 4,
        "repeated_3_grams": 0,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_unseen_junk_scores_below_threshold(spark, dice, quality, tmp_path):
    quality.save(spark, str(tmp_path / "model"))
    docs = table(
        spark,
        enumerate(
            make_prose(dice) if n % 2 else make_junk_text(dice) for n in range(60)
        ),
    )
    scored = QualityModel.load(spark, str(tmp_path / "model")).score(
        with_features(docs)
    )
    assert all(row.predicted == row.doc_id % 2 for row in scored.collect())


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(7)
    features = rng.random((1000, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES))
    a, b = rng.integers(1000, size=(2, 30_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ weights
    pairs = zip(np.where(a_wins, a, b), np.where(a_wins, b, a))
    preferences = table(
        spark, [*pairs, (None, 1), (5000, 1)], "winner bigint, loser bigint"
    )
    features_df = table(
        spark, enumerate(features.tolist()), "doc_id bigint, features array<float>"
    )

    model = fit_preferences(features_df, preferences, max_pairs=25_000).rejecting(
        0.25, features_df
    )

    assert model.table["weight"].to_numpy() == pytest.approx(weights, abs=0.2)
    assert model.score(features_df, 0.3).where(
        "predicted = 0"
    ).count() == pytest.approx(250, abs=2)


def test_builds_bounded_number_of_preference_pairs_from_labels(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "id % 3 AS quality")
    pairs = build_preference_pairs(labels).collect()
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)
    assert 3000 < len(pairs) <= 8 * 3000


def is_held_out(doc_id):
    return crc32(b"%d" % doc_id) % 5 == 0


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, sample_data, query, label, least_recall
):
    data_dir = str(sample_data / "sf0.1")
    scored = {row.doc_id: row for row in query(spark, data_dir).collect()}
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    held_out = [
        row for row in read_rows(data_dir, LABELS) if is_held_out(row["doc_id"])
    ]
    for value in (0, 1):
        hits = [
            scored[row["doc_id"]].predicted == value
            for row in held_out
            if row[label] == value
        ]
        assert np.mean(hits) >= least_recall


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path, query):
    flipped_labels = [
        row
        | {
            name: row[name] ^ is_held_out(row["doc_id"])
            for name in ("quality", "toxic")
        }
        for row in read_rows(small, LABELS)
    ]
    docs = [
        {"doc_id": doc["doc_id"], "text": doc["text"]}
        for doc in read_rows(small, DOCUMENTS)
    ]
    flipped_dir = write_tables(tmp_path, {DOCUMENTS: docs, LABELS: flipped_labels})
    before, after = (
        dict(query(spark, path).select("doc_id", "score").collect())
        for path in (small, flipped_dir)
    )
    assert after == pytest.approx(before)
