"""Language identification using the character n-gram model with the lowest cross-entropy."""

import json
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.kneser_ney import CharNGrams
from playledger.llm.tasks import annotate_texts, cache_per_worker
from playledger.sources import filesystem
from playledger.sources.scratch import staged

UNDETERMINED = "und"

_SETTINGS = "order", "languages", "usual", "margin", "sharpness"
_HOLDOUT_MODULUS = 10
_SHARPNESS_CANDIDATES = [2 ** (step / 2) for step in range(-8, 7)]

# Text length at which sampling noise and writing style contribute equally to entropy variance.
_STABLE_ENTROPY_CHARS = 400


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _logits(sharpness: float) -> Column:
    """Return each language's log odds relative to the best match, scaled by sqrt(text length)."""
    scale = sharpness * F.sqrt("n_scored")
    return F.transform(
        "entropies", lambda entropy: scale * (F.array_min("entropies") - entropy)
    )


def _sum_of_exps(logits: Column) -> Column:
    return F.aggregate(logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit))


def _entropy_std_factor() -> Column:
    return F.sqrt(1 + _STABLE_ENTROPY_CHARS / F.col("n_scored"))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language Kneser-Ney models with calibration parameters fitted on a holdout set.

    ``usual`` is each language's median entropy. A text is rejected if its entropy exceeds that by
    more than ``margin``, which is widened for short texts. Both are None without holdout data.
    ``estimates`` has one row per language and n-gram, and ``shards`` lists the files tasks read.
    """

    estimates: DataFrame
    shards: list[Row]
    order: int
    languages: list[str]
    usual: list[float | None]
    margin: float | None = None
    sharpness: float = 1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        self.estimates.write.parquet(filesystem.join(path, "table"))
        settings = json.dumps({name: getattr(self, name) for name in _SETTINGS})
        settings_df = spark.range(1, numPartitions=1).select(F.lit(settings))
        settings_df.write.text(filesystem.join(path, "settings"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        estimates = spark.read.parquet(filesystem.join(path, "table"))
        settings = json.loads(
            spark.read.text(filesystem.join(path, "settings")).first()[0]
        )
        return cls(
            estimates, CharNGrams(settings["order"]).share(estimates), **settings
        )

    def _with_entropies(self, docs: DataFrame) -> DataFrame:
        ngrams = CharNGrams(self.order)
        spark = docs.sparkSession
        get_models = cache_per_worker(
            spark, self.shards, partial(ngrams.tables, languages=self.languages)
        )

        def compute_entropies(texts: list[bytes]) -> list:
            entropies, lengths = ngrams.cross_entropies(get_models(), texts)
            return [entropies.tolist(), lengths]

        return annotate_texts(
            docs, compute_entropies, "entropies array<double>, n_scored bigint"
        )

    def _excess(self, lang_idx: Column) -> Column:
        median_entropy = F.get(F.lit(self.usual).cast("array<double>"), lang_idx)
        return (F.get("entropies", lang_idx) - median_entropy) / _entropy_std_factor()

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

        Also adds ``entropies`` (bits per character, in the order of `languages`) and ``n_scored``
        (the number of characters scored). The language with the lowest entropy is predicted, with
        ties going to the first. A rejected text is an outlier even for that language, and is
        probably in a language the model was not trained on.

        Null texts and texts without letters are `UNDETERMINED`, get score 0, and are rejected, as
        is every text if the model has no languages. Predictions depend only on the text, so
        duplicate rows and null ids get no special handling. Long texts are not truncated, input
        columns with the names above are overwritten, and empty input returns no rows.
        """
        best_idx = (
            F.array_position("entropies", F.array_min("entropies")).cast("int") - 1
        )
        best_idx = F.when(_has_letter(), best_idx)
        predicted_lang = F.get(F.lit(self.languages).cast("array<string>"), best_idx)
        is_outlier = F.coalesce(
            self._excess(best_idx) > F.lit(self.margin), F.lit(False)
        )
        probability = F.when(
            best_idx.isNotNull(), 1 / _sum_of_exps(_logits(self.sharpness))
        )
        return self._with_entropies(docs).withColumns(
            {
                "lang_pred": F.coalesce(predicted_lang, F.lit(UNDETERMINED)),
                "score": F.coalesce(probability, F.lit(0.0)),
                "rejected": best_idx.isNull() | is_outlier,
            }
        )

    def calibrated(self, docs: DataFrame, reject_rate: float) -> Self:
        """Fit the sharpness by log loss and the margin as a quantile on labelled holdout texts."""
        label_idx = (
            F.array_position(F.lit(self.languages).cast("array<string>"), F.col("lang"))
            - 1
        )
        scored = self._with_entropies(docs).withColumn("own", label_idx.cast("int"))
        with staged(scored.select("own", "entropies", "n_scored")) as entropies_df:
            label_idx = F.col("own")
            median = F.percentile_approx(F.get("entropies", label_idx), 0.5)
            medians = dict(entropies_df.groupBy(label_idx).agg(median).collect())
            if not medians:
                return self
            model = replace(
                self, usual=[medians.get(k) for k in range(len(self.languages))]
            )
            candidate_logits = map(_logits, _SHARPNESS_CANDIDATES)
            margin, *losses = entropies_df.agg(
                F.percentile_approx(model._excess(label_idx), 1 - reject_rate),
                *(
                    F.avg(F.log(_sum_of_exps(x)) - F.get(x, label_idx))
                    for x in candidate_logits
                ),
            ).first()
        return replace(
            model, margin=margin, sharpness=min(zip(losses, _SHARPNESS_CANDIDATES))[1]
        )


def train_languages(
    docs: DataFrame,
    order: int = 4,
    reject_rate: float = 0.01,
    max_grams: int | None = None,
) -> LanguageModel:
    """Train on every row with a non-null ``lang`` and at least one letter in its ``text``.

    First, 10% of the texts are held out, split by hash so that duplicates stay in the same split.
    Models trained on the rest are calibrated on the holdout set to reject about ``reject_rate`` of
    in-distribution texts. The final models use all texts and keep every n-gram, unless
    ``max_grams`` caps the model size. Duplicate rows are counted each time.
    """
    ngrams = CharNGrams(order)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    valid_docs = docs.where(F.col("lang").isNotNull() & _has_letter())
    labelled = valid_docs.select("lang", "text", is_holdout.alias("held_back"))
    with staged(ngrams.count(labelled)) as counts:
        is_fitted = dict(
            counts.groupBy("lang").agg(F.bool_or(~F.col("held_back"))).collect()
        )
        languages = sorted(is_fitted)
        fitted_langs = [lang for lang in is_fitted if is_fitted[lang]]
        estimates = ngrams.estimate(counts.where(~F.col("held_back")), max_grams)
        initial_model = LanguageModel(
            estimates,
            ngrams.share(estimates),
            order,
            languages,
            [None] * len(languages),
        )
        holdout_docs = labelled.where(
            F.col("held_back") & F.col("lang").isin(fitted_langs)
        )
        calibrated = initial_model.calibrated(holdout_docs, reject_rate)
        estimates = ngrams.estimate(counts, max_grams)
        return replace(calibrated, estimates=estimates, shards=ngrams.share(estimates))
