"""Rank documents by quality with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its `FEATURES`, and one document is preferred to
another with probability ``sigmoid(strength - other strength)``. Preferences only determine relative
strengths, so the filtering threshold is set afterwards, as a quantile over the whole corpus.
"""

from dataclasses import dataclass, replace
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.model_files import load_model, save_model
from playledger.llm.tasks import annotate_texts
from playledger.llm.text_features import FEATURES, text_features
from playledger.sources.scratch import staged

MAX_PAIRS = 100_000

_N_OPPONENTS = 8
_TOURNAMENT_SIZE = 256
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50
_STRENGTH_STEP = 0.001


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array column, which is null for null, empty or whitespace-only text."""

    def extract_features(texts: list[bytes]) -> list[list]:
        rows = text_features(texts).astype(np.float32)
        return [[row if text.strip() else None for row, text in zip(rows, texts)]]

    return annotate_texts(docs, extract_features, "features array<float>")


def _candidate_thresholds(strengths: np.ndarray) -> np.ndarray:
    """Return the midpoints between sorted strengths, plus one threshold below and one above them."""
    midpoints = (strengths[1:] + strengths[:-1]) / 2
    return np.concatenate([strengths[:1] - 1, midpoints, strengths[-1:] + 1])


@dataclass(frozen=True)
class QualityModel:
    """A ``weight`` per ``feature``, and the strength threshold ``bar`` for keeping a document.

    Methods expect DataFrames produced by `with_features`.
    """

    table: pa.Table
    bar: float = -1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        save_model(spark, self, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(**load_model(spark, path))

    def _strength(self) -> Column:
        weights = enumerate(self.table["weight"].to_pylist())
        return sum(F.col("features")[index] * weight for index, weight in weights)

    def _histogram(
        self, features_df: DataFrame, *conditions: Column
    ) -> list[np.ndarray]:
        """Return the sorted centers of non-empty strength bins and cumulative counts per condition.

        Each count array holds the number of matching rows below each bin, followed by the total.
        Features are bounded and so are strengths, which are binned with a width of 0.001.
        """
        bin_center = (
            (F.floor(self._strength() / _STRENGTH_STEP) + 0.5) * _STRENGTH_STEP
        ).alias("step")
        histogram = (
            features_df.groupBy(bin_center)
            .agg(*map(F.count_if, conditions))
            .dropna(subset="step")
        )
        strengths, *counts = (
            c.to_numpy() for c in histogram.toArrow().sort_by("step").columns
        )
        return [
            strengths,
            *(np.append(0, bin_counts.cumsum()) for bin_counts in counts),
        ]

    def rejecting(self, reject_fraction: float, features_df: DataFrame) -> Self:
        """Return the model with its threshold at the ``reject_fraction`` quantile of all strengths.

        The threshold lies midway between the last row rejected and the first one kept. Rows that
        tie with the quantile are kept.
        """
        strengths, n_below = self._histogram(features_df, F.lit(True))
        if not len(strengths):
            return self
        threshold_index = (
            np.searchsorted(n_below, round(reject_fraction * n_below[-1]), "right") - 1
        )
        return replace(
            self, bar=float(_candidate_thresholds(strengths)[threshold_index])
        )

    def share_to_reject(self, corpus_df: DataFrame) -> float:
        """Return the quantile of all rows that best separates ``quality`` 0 from higher labels.

        Ties resolve to the middle threshold. Returns 0 unless both classes have labels.
        """
        conditions = F.lit(True), F.col("quality") <= 0, F.col("quality") > 0
        strengths, n_below, n_neg, n_pos = self._histogram(corpus_df, *conditions)
        if not (n_neg[-1] and n_pos[-1]):
            return 0.0
        thresholds = _candidate_thresholds(strengths)
        best = np.flatnonzero(n_neg - n_pos == (n_neg - n_pos).max())
        threshold_index = best[
            np.abs(thresholds[best] - thresholds[best[[0, -1]]].mean()).argmin()
        ]
        return float(n_below[threshold_index] / n_below[-1])

    def score(
        self, features_df: DataFrame, score_at_threshold: float = 0.5
    ) -> DataFrame:
        """Add ``strength``, a ``score`` from 0 to 1 that increases with it, and ``predicted``.

        A document at the threshold scores ``score_at_threshold``, and ``predicted`` is 1 at or
        above it. A null or blank text has a null strength and scores 0. Scores depend only on the
        text, so duplicate rows and null ids get no special handling. Long texts are not truncated,
        existing columns with the names above are replaced, and empty input produces no rows.
        """
        logit = (
            F.col("strength")
            - self.bar
            + log(score_at_threshold / (1 - score_at_threshold))
        )
        return (
            features_df.withColumn("strength", self._strength())
            .withColumn("score", F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0)))
            .withColumn("predicted", (F.col("score") >= score_at_threshold).cast("int"))
        )


def build_preference_pairs(labelled_df: DataFrame) -> DataFrame:
    """Build ``winner, loser`` id pairs in which the winner has strictly higher ``quality``.

    Documents are hashed into small buckets, and each is paired with the next few in its bucket,
    so the number of pairs grows linearly with the number of documents.
    """
    id_hash = F.xxhash64("doc_id")
    n_buckets = labelled_df.count() // _TOURNAMENT_SIZE + 1
    window = Window.partitionBy(F.pmod(id_hash, F.lit(n_buckets))).orderBy(id_hash)
    current = F.struct("quality", "doc_id")
    opponent = F.col("rival")
    opponents = F.collect_list(current).over(window.rowsBetween(1, _N_OPPONENTS))
    return (
        labelled_df.select("doc_id", "quality", opponents.alias("rivals"))
        .withColumn("rival", F.explode("rivals"))
        .where(opponent["quality"] != F.col("quality"))
        .select(
            F.greatest(current, opponent)["doc_id"],
            F.least(current, opponent)["doc_id"],
        )
        .toDF("winner", "loser")
    )


def _fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the logistic loss on winner-minus-loser feature differences with Newton's method."""
    weights = np.zeros(len(FEATURES))
    ridge = _L2_PENALTY * np.eye(len(FEATURES))
    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob))
        ) @ differences + ridge
        step = np.linalg.solve(hessian, misrank_prob @ differences - ridge @ weights)
        # The Hessian is only valid locally, so damp the step to cap the change in any pair's log odds.
        weights += step / max(1, np.abs(differences @ step).max(initial=0) / 8)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit weights to ``winner, loser`` id pairs; `QualityModel.rejecting` sets the threshold.

    At most ``max_pairs`` pairs are sampled by hash and fitted on the driver. Duplicate pairs each
    count, and pairs with an unknown id, null id or blank text are ignored. Documents are
    deduplicated by id. With no pairs, all documents get the same strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    with staged(pairs.sort(F.xxhash64("winner", "loser")).limit(max_pairs)) as pairs:
        ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
        paired_docs = features_df.select("doc_id", "features").join(
            F.broadcast(ids), "doc_id", "left_semi"
        )
        features_by_id = paired_docs.dropna().groupBy("doc_id").agg(F.max("features"))
        joined = pairs.join(features_by_id.toDF("winner", "won"), "winner")
        joined = joined.join(features_by_id.toDF("loser", "lost"), "loser")
        differences = joined.select(
            F.zip_with("won", "lost", lambda a, b: a - b)
        ).toArrow()[0]
    matrix = (
        pc.list_flatten(differences).to_numpy().astype(float).reshape(-1, len(FEATURES))
    )
    return QualityModel(pa.table({"feature": FEATURES, "weight": _fit_weights(matrix)}))


def train_quality(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Train on ``labels`` of ``doc_id, quality``, where 0 means reject and higher is better.

    The threshold is the quantile of all documents, labelled or not, that best matches the labels.
    Labels with a null id or value are ignored, and conflicting labels resolve to the highest. If
    all labels are equal, every document with non-blank text is kept.
    """
    deduped_labels = (
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").max("quality")
    )
    valid_docs = features_df.select("doc_id", "features").dropna(subset="features")
    # Force a sort-merge join: labels grow with the corpus but compress so well that Spark would
    # broadcast them.
    joined = valid_docs.join(
        deduped_labels.toDF("doc_id", "quality").hint("merge"), "doc_id", "left"
    )
    with staged(joined) as corpus_df:
        labelled_df = corpus_df.dropna(subset="quality")
        model = fit_preferences(
            labelled_df, build_preference_pairs(labelled_df), max_pairs
        )
        return model.rejecting(model.share_to_reject(corpus_df), corpus_df)
