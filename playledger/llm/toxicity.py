"""Detect toxic sentences from document-level labels using multiple-instance learning.

A sentence is toxic with probability ``sigmoid(bias + sum of its term weights)``, where terms are
its words and their stems. A document is toxic if any of its sentences is, so its probability is
their noisy-OR, ``1 - prod(1 - p)``. Fitting this to the document labels attributes toxicity to the
sentences that appear in toxic documents but not in clean ones.

The probability from the bias alone is the noisy-OR *leak*. It is removed from every sentence and
counted once per document, so sentences without a weighted term never add to the score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.model_files import load_model, save_model
from playledger.llm.tasks import (
    annotate_texts,
    arrow_schema,
    make_record_batch,
    blocks,
    limit_arrow_batch_size,
)
from playledger.llm.words import Words, run_starts
from playledger.sources.scratch import workspace

MAX_DOCUMENTS = 200_000
MAX_MENTIONS = 2_000_000

# Word prefixes of these lengths act as stems, so that inflected forms share weights.
_STEM_BYTES = (4, 5, 6, 7)

# G-test critical value: a term independent of the label exceeds it with probability 0.001.
_MIN_EVIDENCE = 10.83

# L2 penalty for a cue at the minimum G statistic. It decreases as the statistic grows, so a strong
# cue keeps its weight even when other cues already explain its documents.
_L2_PENALTY = 0.00125
_PRIOR_BIAS, _PRIOR_PRECISION = -10.0, 10.0

_N_STEPS = 300
_GENTLE_SLOPE = 0.02

_TERM_COUNTS_SCHEMA = "term bigint, n_toxic bigint, n_all bigint"
_BAGS_SCHEMA = "n_sentences int, sentences array<int>, cues array<int>"
_SCORES_SCHEMA = (
    "score double, sentences array<struct<start:bigint,end:bigint,score:double>>"
)


class _Sentences:
    """A block of texts split into sentences at newlines, or at ``.!?`` followed by whitespace."""

    def __init__(self, texts: list[bytes]) -> None:
        lowercased = pc.utf8_lower(pa.array(texts, pa.large_string()))
        self.words = words = Words(lowercased.cast(pa.large_binary()).to_pylist())
        is_end = words.data == ord("\n")
        is_terminator = np.isin(np.arange(256), list(b".!?"))
        is_end[1:] |= is_terminator[words.data[:-1]] & (words.data[1:] <= ord(" "))
        first_word_idx = np.searchsorted(words.starts, np.flatnonzero(is_end))
        edges = np.concatenate([[0], first_word_idx])
        self.edges = edges[run_starts(edges)]
        self.bounds = np.searchsorted(self.edges, words.bounds)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every word and each of its stems, in order."""
        starts, ends = self.words.starts, self.words.ends
        term_ends = np.array([ends, *(starts + n_bytes for n_bytes in _STEM_BYTES)])
        hashes = self.words.hashes_up_to(np.minimum(term_ends, ends)).view(np.int64)
        # Invert stem hashes to distinguish a stem from a whole word with the same letters.
        hashes[1:] = ~hashes[1:]
        exists = (term_ends <= ends).T
        return np.repeat(np.arange(len(starts)), exists.sum(axis=1)), hashes.T[exists]

    def mentions(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each occurrence of a term in ``cues``."""
        word_idx, hashes = self.terms()
        cue_idx = pc.index_in(hashes, cues)
        word_idx = word_idx[np.flatnonzero(cue_idx.is_valid())]
        return (
            np.searchsorted(self.edges, word_idx, "right") - 1,
            cue_idx.drop_null().to_numpy(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse table of ``weight`` per hashed ``term``, plus a bias in log odds."""

    table: pa.Table
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        save_model(spark, self, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(**load_model(spark, path))

    def _scores(self, texts: list[bytes], threshold: float) -> list:
        parsed = _Sentences(texts)
        sentence_idx, cue_idx = parsed.mentions(self.table["term"].combine_chunks())
        weights = self.table["weight"].to_numpy()[cue_idx]
        logits = self.bias + np.bincount(sentence_idx, weights, parsed.bounds[-1])
        leak = np.logaddexp(0, self.bias)
        n_sentences = np.diff(parsed.bounds)
        hazards = np.logaddexp(0, logits) - leak
        doc_idx = np.arange(len(texts)).repeat(n_sentences)
        scores = 1 - np.exp(
            -np.bincount(doc_idx, hazards, len(texts)) - leak * (n_sentences > 0)
        )
        probs = 1 - np.exp(-hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, doc_idx, probs)

        cutoffs = np.where(
            scores >= threshold, np.minimum(max_probs, threshold), threshold
        )
        flagged = np.flatnonzero((probs >= cutoffs[doc_idx]) & (probs > 0))
        starts = parsed.words.code_points(parsed.words.starts[parsed.edges[flagged]])
        ends = parsed.words.code_points(
            parsed.words.ends[parsed.edges[flagged + 1] - 1]
        )
        spans = list(zip(starts.tolist(), ends.tolist(), probs[flagged].tolist()))
        return [
            scores,
            [spans[a:b] for a, b in pairwise(np.searchsorted(flagged, parsed.bounds))],
        ]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the probability ``score``, ``predicted`` (1 if >= ``threshold``) and ``sentences``.

        ``sentences`` holds the flagged sentences as code point spans from first to last word, each
        with its own score. It lists all sentences that reach the threshold, or the highest-scoring
        ones if only the document as a whole reaches it.

        Null and empty texts have no sentences and score 0. Scores depend only on the text, so
        duplicate rows and null ids get no special handling. Long texts are not truncated, existing
        columns with the names above are overwritten, and empty input returns no rows.
        """
        scored = annotate_texts(
            docs, lambda texts: self._scores(texts, threshold), _SCORES_SCHEMA
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Compute each term's document frequency, in toxic documents and overall."""
    limit_arrow_batch_size(labelled.sparkSession)
    schema = arrow_schema(_TERM_COUNTS_SCHEMA)

    def count_block(texts: list[bytes], labels: np.ndarray) -> pa.RecordBatch:
        parsed = _Sentences(texts)
        word_idx, hashes = parsed.terms()
        encoded = pa.array(hashes).dictionary_encode()
        pairs = np.sort(
            parsed.words.owners()[word_idx] << 32 | encoded.indices.to_numpy()
        )
        doc_idx, term_idx = np.divmod(pairs[run_starts(pairs)], 2**32)
        n_toxic = np.bincount(term_idx, labels[doc_idx]).astype(np.int64)
        return make_record_batch(
            [encoded.dictionary, n_toxic, np.bincount(term_idx)], schema
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for texts in blocks(batch["text"]):
                yield count_block(texts, labels)
                labels = labels[len(texts) :]

    sums = (F.sum(name).alias(name) for name in ("n_toxic", "n_all"))
    return (
        labelled.mapInArrow(count_partition, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(*sums)
    )


def _select_cue_terms(labelled: DataFrame) -> pa.Table:
    """Return ``term, evidence`` for terms overrepresented in toxic documents, using a G-test."""
    toxic_rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    n_toxic, n_all = F.col("n_toxic"), F.col("n_all")

    def g_term(count: Column, expected: Column) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(F.try_divide(count, expected))
        ).otherwise(0.0)

    g_stat = g_term(n_toxic, toxic_rate * n_all) + g_term(
        n_all - n_toxic, (1 - toxic_rate) * n_all
    )
    return (
        _term_counts(labelled)
        .where((n_toxic > toxic_rate * n_all) & (g_stat >= _MIN_EVIDENCE))
        .select("term", g_stat.alias("evidence"))
        .toArrow()
        .sort_by("term")
    )


def _build_cue_bags(labelled: DataFrame, cues: pa.Array) -> DataFrame:
    """Reduce each document to its sentence count and the cue mentions in each sentence."""

    def extract_mentions(texts: list[bytes]) -> list:
        parsed = _Sentences(texts)
        sentence_idx, cue_idx = parsed.mentions(cues)
        splits = np.searchsorted(sentence_idx, parsed.bounds[1:-1])
        per_doc = [
            idx - start
            for idx, start in zip(np.split(sentence_idx, splits), parsed.bounds)
        ]
        return [
            np.diff(parsed.bounds),
            [idx.tolist() for idx in per_doc],
            np.split(cue_idx, splits),
        ]

    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**32)) / 2**32
    return (
        annotate_texts(labelled, extract_mentions, _BAGS_SCHEMA)
        .withColumn("draw", sample_key)
        .drop("text")
    )


class _TrainingSample(NamedTuple):
    """Training documents as flat arrays, listing only sentences that contain a cue.

    ``n_leaks`` is the correction that makes the leak count once per document.
    """

    toxic: np.ndarray
    n_leaks: np.ndarray
    owners: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, bags: pa.Table) -> Self:
        mention_docs = np.repeat(
            np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
        )
        is_new_sentence = run_starts(
            mention_docs << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
        )
        doc_idx = mention_docs[is_new_sentence]
        cue_idx = pc.list_flatten(bags["cues"]).to_numpy()
        n_leaks = (bags["n_sentences"].to_numpy() > 0) - np.bincount(
            doc_idx, minlength=len(bags)
        )
        return cls(
            bags["toxic"].to_numpy() == 1,
            n_leaks,
            doc_idx,
            is_new_sentence.cumsum() - 1,
            cue_idx,
        )

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the gradient of the noisy-OR log loss for each weight, followed by the bias.

        The concatenation of all clean documents is an extra negative bag, so their sentences
        count twice.
        """
        logits = bias + np.bincount(
            self.sentences, weights[self.cues], len(self.owners)
        )
        hazards = np.logaddexp(0, logits)
        leak = np.logaddexp(0, bias)
        totals = (
            np.bincount(self.owners, hazards, len(self.toxic)) + self.n_leaks * leak
        )
        grad_totals = np.where(self.toxic, -1 / np.expm1(totals.clip(1e-12, 50)), 1.0)
        in_negative_bag = ~self.toxic[self.owners]
        grad_logits = (grad_totals[self.owners] + in_negative_bag) * -np.expm1(-hazards)
        grad_weights = np.bincount(self.cues, grad_logits[self.sentences], len(weights))
        grad_leak = grad_totals @ self.n_leaks + 1 - in_negative_bag.sum()
        return np.append(grad_weights, grad_logits.sum() - grad_leak * np.expm1(-leak))


def _fit(sample: _TrainingSample, g_stats: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by gradient descent with bounded, decaying steps."""
    prior = np.append(np.zeros(len(g_stats)), _PRIOR_BIAS)
    precisions = np.append(
        _L2_PENALTY * (_MIN_EVIDENCE / g_stats) ** 2, _PRIOR_PRECISION
    )
    params = prior.copy()
    for step in range(_N_STEPS):
        grad = sample.gradient(params[:-1], params[-1]) + precisions * (params - prior)
        params -= (1 - step / _N_STEPS) * grad / (np.abs(grad) + _GENTLE_SLOPE)
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_mentions: int = MAX_MENTIONS,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_documents`` labels are used, sampled by hash. Spark counts the terms in those
    documents, selects the statistically significant ones as cues, and reduces each document to its
    cue mentions. The weights are fitted on the driver, using a sample of documents with up to
    about ``max_mentions`` mentions in total.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Documents
    are not deduplicated. Unless both classes are present, no term gets a weight.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with workspace(docs.sparkSession) as materialize:
        sampled_labels = materialize(
            deduped_labels.sort(F.xxhash64("doc_id")).limit(max_documents)
        )
        texts = docs.select("doc_id", sanitized_text().alias("text"))
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
        cues, g_stats = (
            column.combine_chunks() for column in _select_cue_terms(labelled).columns
        )
        bags = materialize(_build_cue_bags(labelled, cues))
        fraction = max_mentions / (bags.agg(F.sum(F.size("cues"))).first()[0] or 1)
        sample = _TrainingSample.of(
            bags.where(F.col("draw") < fraction).toArrow().sort_by("draw")
        )
    weights, bias = _fit(sample, g_stats.to_numpy())
    return ToxicityModel(
        pa.table({"term": cues, "weight": weights}).filter(weights > 0), bias
    )
