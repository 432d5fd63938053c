"""Text scoring with a hashed maximum-entropy language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A null
text is treated as empty, so it has only that token. Duplicate rows are not removed for training
or scoring.

All training tokens are counted in a distributed table. The counts are the model's unigram weights
and on their own give the *base* score. Tasks hold only the most frequent words and the `maxent`
weights; the counts of all other words are looked up with a join.

The weights are trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): each task
takes gradient steps on its own partition, and Spark averages the updates. The weights therefore
depend slightly on the partitioning. The counts and the base score do not.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt, log10
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.llm import maxent
from playledger.llm.corpus import sanitized_text
from playledger.llm.maxent import RARE_CELL, WIDTH, Tokens
from playledger.llm.tasks import (
    BLOCK_BYTES,
    arrow_schema,
    make_record_batch,
    limit_arrow_batch_size,
    cache_per_worker,
    chunk_by_size,
)
from playledger.plans.skew import skew_join
from playledger.sources import filesystem
from playledger.sources.scratch import materialize

SMOOTHING = 0.5

# Limits on the data broadcast to every task: 128 MiB of weights and 16 MiB of words.
MAX_WEIGHT_ROWS = 2**21
MAX_FREQUENT_WORDS = 2**18
_MAX_FREQUENT_WORD_LENGTH = 64

_COUNT_BATCH_SIZE = 2**22
_TASK_TOKENS_PER_ROW = 64
_ROWS_PER_SQRT_TOKENS = 48
_ROWS_PER_BLOCK = 1024

_COUNTS_SCHEMA = "token string, n bigint"
_BLOCKS_SCHEMA = "block int, content binary"
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_rare bigint, log_counts double, lift double, rare array<string>"
)


def _iter_text_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), 2 * BLOCK_BYTES):
            yield texts[chunk]


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return corpus-wide counts as ``token, n``. The end-of-text token is the empty string."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(_COUNTS_SCHEMA)

    def build_counts_batch(tokens: list[pa.Array]) -> pa.RecordBatch:
        return make_record_batch(
            pa.chunked_array(tokens, pa.string()).value_counts().flatten(), schema
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = []
        for texts in _iter_text_blocks(batch[0] for batch in batches):
            tokens.append(maxent.split(texts).flatten().cast(pa.string()))
            if sum(map(len, tokens)) >= _COUNT_BATCH_SIZE:
                yield build_counts_batch(tokens)
                tokens = []
        yield build_counts_batch(tokens)

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


class _FrequentVocabulary:
    """In-memory lookup of counts and cells for frequent words. All other words are rare."""

    def __init__(self, words: pa.Table, total_mass: float) -> None:
        hashes = maxent.hash_words(words["token"].combine_chunks())
        # On a hash collision, keep the first word and treat the others as rare.
        is_first = ~pd.Index(hashes).duplicated()
        words = words.filter(is_first)
        self._index = pd.Index(hashes[is_first])
        self._words = words["token"].combine_chunks()
        masses = words["n"].to_numpy() + SMOOTHING
        self.cells = np.append(maxent.cells_by_frequency(masses), RARE_CELL)
        self.log_counts = np.append(np.log10(masses), 0)
        masses_with_rare = np.append(masses, total_mass - masses.sum())
        self.priors = maxent.compute_priors(np.bincount(self.cells, masses_with_rare))

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return the vocabulary index of each distinct word, or -1 for rare words."""
        indices = self._index.get_indexer(tokens.hashes)
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), tokens.words
        )
        return np.where(is_match.fill_null(False), indices, -1)

    def batches(
        self, tokens: Tokens, indices: np.ndarray, n_rows: int
    ) -> Iterator[maxent.Batch]:
        """Return batches of softmax inputs for a weight table with ``n_rows`` rows."""
        return maxent.batches(tokens, self.cells[indices], self.priors, n_rows)


def _serialize_blocks(
    blocks: Iterable[tuple[int, np.ndarray]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block_id, values in blocks:
        yield make_record_batch(
            [[block_id], [values.astype(np.float32).tobytes()]], schema
        )


def _split_into_blocks(table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(np.split(table, len(table) // _ROWS_PER_BLOCK))


def _joined(blocks: DataFrame, n_rows: int) -> np.ndarray:
    """Assemble a weight table from its blocks, filling missing blocks with zeros."""
    table = np.zeros((n_rows // _ROWS_PER_BLOCK, _ROWS_PER_BLOCK * WIDTH), np.float32)
    for block_id, content in zip(*blocks.toArrow().columns):
        table[block_id.as_py()] = np.frombuffer(content.as_buffer(), np.float32)
    return table.reshape(n_rows, WIDTH)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``counts`` and context weights for ``n_tokens`` tokens (``n_distinct`` unique)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.Table
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: DataFrame, max_frequent_words: int, max_weight_rows: int
    ) -> Self:
        """Build a unigram model with a zero-initialized weight table sized to the corpus."""
        n_tokens, n_distinct = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        short_tokens = counts.where(
            F.octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH
        )
        frequent = (
            short_tokens.sort(F.desc("n"), "token").limit(max_frequent_words).toArrow()
        )
        n_rows = min(_ROWS_PER_SQRT_TOKENS * isqrt(n_tokens), max_weight_rows)
        n_blocks = max(n_rows // _ROWS_PER_BLOCK, 1)
        weights = np.zeros((n_blocks * _ROWS_PER_BLOCK, WIDTH), np.float32)
        return cls(counts, n_tokens, n_distinct, frequent, weights)

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts, with one pseudocount for all out-of-vocabulary words."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def _shared(self) -> Callable[[], tuple[_FrequentVocabulary, np.ndarray]]:
        state = self.frequent, self.total_mass, self.weights
        return cache_per_worker(
            self.counts.sparkSession,
            state,
            lambda s: (_FrequentVocabulary(*s[:2]), s[2]),
        )

    def trained_on(self, docs: DataFrame, learning_rate: float) -> Self:
        """Train one round, averaging each weight row's per-task deltas weighted by update count."""
        get_state = self._shared()
        schema = arrow_schema(_BLOCKS_SCHEMA)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab, initial_weights = get_state()
            weights = initial_weights.copy()
            n_updates = np.zeros(len(initial_weights), np.int64)
            for tokens in map(Tokens, _iter_text_blocks(batch[0] for batch in batches)):
                for batch in vocab.batches(tokens, vocab.places(tokens), len(weights)):
                    maxent.apply_gradient_step(weights, n_updates, batch, learning_rate)
            weights -= initial_weights
            blocks = zip(
                _split_into_blocks(weights), _split_into_blocks(n_updates[:, None])
            )
            updates = (
                (i, np.hstack([n, n * delta]))
                for (i, delta), (_, n) in blocks
                if n.any()
            )
            yield from _serialize_blocks(updates, schema)

        def average_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    block = np.frombuffer(content.as_buffer(), np.float32).reshape(
                        -1, 1 + WIDTH
                    )
                    sums[block_id] = sums.get(block_id, 0) + block.astype(float)
            means = ((i, s[:, 1:] / np.maximum(s[:, :1], 1)) for i, s in sums.items())
            yield from _serialize_blocks(means, schema)

        deltas = (
            docs.select(sanitized_text())
            .mapInArrow(train_partition, _BLOCKS_SCHEMA)
            .repartition("block")
        )
        mean_delta = _joined(
            deltas.mapInArrow(average_deltas, _BLOCKS_SCHEMA), len(self.weights)
        )
        return replace(self, weights=self.weights + mean_delta)

    def _partial_scores(self, docs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Compute map-side score terms and list the ``rare`` words whose counts require a join."""
        limit_arrow_batch_size(docs.sparkSession)
        get_state = self._shared()
        schema = arrow_schema(_PARTIAL_SCORES_SCHEMA)

        def score_block(tokens: Tokens) -> pa.StructArray:
            vocab, weights = get_state()
            word_idx = vocab.places(tokens)
            batches = vocab.batches(tokens, word_idx, len(weights))
            token_idx = word_idx[tokens.ids]
            n_rare = tokens.per_text(token_idx < 0)
            rare_words = tokens.words.take(tokens.ids[token_idx < 0])
            columns = [
                np.diff(tokens.bounds),
                n_rare,
                tokens.per_text(vocab.log_counts[token_idx]),
                tokens.per_text(
                    np.concatenate(
                        [maxent.compute_log_lifts(weights, b) for b in batches]
                    )
                ),
                pa.ListArray.from_arrays(np.append(0, n_rare.cumsum()), rare_words),
            ]
            return make_record_batch(columns, schema).to_struct_array()

        @F.arrow_udf(StructType.fromDDL(_PARTIAL_SCORES_SCHEMA))
        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = [
                score_block(Tokens(block)) for block in _iter_text_blocks([texts])
            ]
            return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

        return docs.select(
            F.struct(*keep_cols).alias("kept"),
            F.inline(F.array(score_texts(sanitized_text()))),
        )

    def score(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keep_cols`` plus ``n_tokens, n_known, base_score, score``.

        Both scores are log10 probabilities of the whole text: ``base_score`` without context and
        ``score`` with it. ``n_known`` is the number of tokens seen in training.
        """
        row_id = F.monotonically_increasing_id()
        log_count = F.log10(F.col("n") + SMOOTHING)
        partials = materialize(
            self._partial_scores(docs, keep_cols).withColumn("row", row_id)
        )
        rare_tokens = partials.select("row", F.explode("rare").alias("token"))
        rare_totals = (
            skew_join(rare_tokens, self.counts.hint("merge"), ["token"], "inner")
            .groupBy("row")
            .agg(F.count("*").alias("n_found"), F.sum(log_count).alias("found"))
        )
        joined = partials.join(rare_totals.hint("merge"), "row", "left").fillna(
            0, ["n_found", "found"]
        )
        n_tokens = F.col("n_tokens")
        n_unknown = F.col("n_rare") - F.col("n_found")
        log_counts = F.col("log_counts") + F.col("found") + n_unknown * log10(SMOOTHING)
        base_score = log_counts - n_tokens * log10(self.total_mass)
        score_cols = {
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_unknown,
            "base_score": base_score,
            "score": F.least(base_score + F.col("lift"), F.lit(0.0)),
        }
        passthrough = (
            F.col("kept")[name].alias(name)
            for name in keep_cols
            if name not in score_cols
        )
        return joined.select(
            *passthrough, *(col.alias(name) for name, col in score_cols.items())
        )

    def save(self, path: str) -> None:
        """Write the model under ``path``, which must not already contain a model."""
        spark = self.counts.sparkSession
        schema = arrow_schema(_BLOCKS_SCHEMA)
        blocks = pa.Table.from_batches(
            _serialize_blocks(_split_into_blocks(self.weights), schema)
        ).combine_chunks()
        self.counts.write.parquet(filesystem.join(path, "counts"))
        spark.createDataFrame(self.frequent).write.parquet(
            filesystem.join(path, "frequent")
        )
        spark.createDataFrame(blocks).write.parquet(filesystem.join(path, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        names = "counts", "frequent", "weights"
        counts, frequent, blocks = (
            spark.read.parquet(filesystem.join(path, n)) for n in names
        )
        model = cls.untrained(counts, frequent.count(), max_weight_rows=0)
        return replace(model, weights=_joined(blocks, blocks.count() * _ROWS_PER_BLOCK))


def train_language_model(
    docs: DataFrame,
    n_rounds: int = 2,
    learning_rate: float = 0.4,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    max_weight_rows: int = MAX_WEIGHT_ROWS,
) -> LanguageModel:
    """Count all tokens, then train the weights for one epoch split across ``n_rounds`` rounds.

    The two limits cap the broadcast size without dropping data: with lower limits, more words are
    looked up by join and more features share a weight row. If the corpus is empty, every word is
    out of vocabulary and has probability 1.
    """
    counts = materialize(count_tokens(docs))
    model = LanguageModel.untrained(counts, max_frequent_words, max_weight_rows)
    # Each task emits a full table of deltas, so its input should be much larger than that table.
    n_full_tasks = model.n_tokens // (
        n_rounds * len(model.weights) * _TASK_TOKENS_PER_ROW
    )
    n_tasks = max(n_full_tasks, docs.sparkSession.sparkContext.defaultParallelism)
    for round_idx in range(n_rounds):
        round_docs = docs.where(F.pmod(F.xxhash64("text"), n_rounds) == round_idx)
        model = model.trained_on(round_docs.coalesce(n_tasks), learning_rate)
    return model
