"""Logistic regression fitted with MLlib, stored as a weights table and applied as an expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from math import log, sqrt
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.constants import constant_table
from playledger.sources.scratch import staged
from playledger.sources.store import Store, Version

_INTERCEPT = "(intercept)"

# Floating-point sums over partitions vary slightly between runs; rounding keeps scores stable.
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float,
        sample_weight: Column | float = 1.0,
    ) -> Self:
        """Fit with L2 regularisation on the rows whose boolean ``label_col`` is not null.

        Falls back to the smoothed base rate if either class has no examples.
        """
        labelled = examples.dropna(subset=label_col).select(
            *feature_cols,
            F.col(label_col).cast("double").alias("label"),
            F.lit(sample_weight).alias("weight")
        )
        class_totals = dict(labelled.groupBy("label").sum("weight").collect())
        if not (class_totals.get(0) and class_totals.get(1)):
            odds = (class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 1)
            return cls(log(odds), dict.fromkeys(feature_cols, 0.0))
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(labelled)
        fitted = LogisticRegression(
            regParam=reg_param, weightCol="weight", tol=1e-4
        ).fit(vectors)
        return cls(
            fitted.intercept,
            dict(zip(feature_cols, map(float, fitted.coefficients.toArray()))),
        )

    def probability(self, **overrides: Column) -> Column:
        """Return the positive-class probability. ``overrides`` replace feature columns by name."""
        log_odds = F.lit(self.intercept)
        for name, weight in self.weights.items():
            log_odds += weight * overrides.get(name, F.col(name)).cast("double")
        return 1 / (1 + F.exp(-log_odds))

    def score(self) -> Column:
        """Return `probability`, rounded so that it is reproducible across runs."""
        return F.round(self.probability(), _SCORE_DIGITS)

    def standard_errors(
        self, examples: DataFrame, sample_weight: Column
    ) -> dict[str, float]:
        """Return the standard error of each coefficient that is identifiable from the examples."""
        terms = [F.lit(1.0), *(F.col(name).cast("double") for name in self.weights)]
        variance = sample_weight * self.probability() * (1 - self.probability())
        sum_exprs = (
            F.sum(F.col("_variance") * a * b) for a, b in product(terms, terms)
        )
        sums = examples.withColumn("_variance", variance).agg(*sum_exprs).first()
        fisher_information = np.reshape(
            [value or 0.0 for value in sums], (len(terms), len(terms))
        )
        covariance = np.linalg.pinv(fisher_information, rtol=1e-12)
        is_identifiable = np.isclose((covariance @ fisher_information).diagonal(), 1)
        indexed_features = enumerate(self.weights, start=1)
        return {
            name: sqrt(covariance[i, i])
            for i, name in indexed_features
            if is_identifiable[i]
        }

    def write(self, version: Version, table: str = "model") -> None:
        """Write the model to a version that is being published."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        version.write(table, constant_table(version.spark, ["feature", "weight"], rows))

    @classmethod
    def read(cls, version: Version, table: str = "model") -> Self:
        """Load a model stored by `write`."""
        weights = dict(version.read(table).collect())
        return cls(weights.pop(_INTERCEPT), weights)


def held_out_quality(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute counts, Brier score and ROC AUC on the labelled held-out examples."""
    test_df = scored.where("held_out").dropna(subset=label_col)
    test_df = test_df.select(F.col(label_col).cast("double").alias("label"), score_col)
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        test_df
    )
    return test_df.agg(
        F.count("*").alias("n_examples"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg((F.col(score_col) - F.col("label")) ** 2).alias("brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_area"),
    )


def train_classifier(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    score_col: str,
    reg_param: float,
    output: str,
) -> Version:
    """Train a classifier on the examples that are not ``held_out``.

    All columns except ``key_col``, ``label_col`` and ``held_out`` are features. Publishes the
    ``model``, the ``scores`` of all examples and the model's held-out ``quality`` metrics.
    """
    feature_cols = examples.drop(key_col, label_col, "held_out").columns
    with staged(examples) as staged_df, Store(
        examples.sparkSession, output
    ).publish() as version:
        model = LogisticModel.fit(
            staged_df.where(~F.col("held_out")), feature_cols, label_col, reg_param
        )
        model.write(version)
        scored = staged_df.select(
            key_col, "held_out", label_col, model.score().alias(score_col)
        )
        version.write(
            "quality",
            held_out_quality(version.write("scores", scored), label_col, score_col),
        )
    return version
