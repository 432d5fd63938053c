"""Compress vectors to one byte per subvector using product quantisation in exact integers.

A component ``x`` is converted to ``floor(scale * x)`` and all later arithmetic is exact, so codes
are deterministic across partitionings and retries. Each training round is a single scan that sends
the codebooks to the tasks and gets one set of partial sums from each. Vectors are never shuffled.

The input has ``vec_id`` and ``embedding`` columns; other columns are passed through. Rows whose
vector is null, or has a null or non-finite component, are dropped. Vectors are right-padded with
zeros to the longest length, rounded up to a multiple of the number of subvectors.
Rows are not deduplicated, and null ids sort last. Empty input returns an empty result.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.llm import hadamard
from playledger.llm.model_files import load_model, save_model
from playledger.llm.tasks import (
    arrow_schema,
    make_record_batch,
    limit_arrow_batch_size,
    cache_per_worker,
)

MAX_ENTRIES = 256
MAX_COMPONENTS = 2**16

_BLOCK_ROWS = 2048
_LIMB_BITS = 32
_CODES_SCHEMA = "code binary, error bigint"
_TOTALS_SCHEMA = "place bigint, limb int, amount bigint"


def _embedding_column() -> Column:
    return F.col("embedding").cast("array<double>")


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose vector has only finite components."""
    return vectors.where(
        F.forall(_embedding_column(), lambda x: F.abs(x) < float("inf"))
    )


def _to_fixed_point(vectors: pa.Array, n_components: int, scale: int) -> np.ndarray:
    """Convert vectors to fixed-point rows, using Python ints if distances could overflow int64."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    if lengths.max(initial=0) > n_components:
        raise ValueError(
            f"these codebooks are for vectors of up to {n_components} components"
        )
    if np.abs(values).max(initial=0) < 2**29 / n_components / scale:
        fixed_point = np.floor(values * scale).astype(np.int64)
    else:
        ratios = map(float.as_integer_ratio, values.tolist())
        fixed_point = np.array([num * scale // denom for num, denom in ratios], object)
    rows = np.zeros((len(vectors), n_components), fixed_point.dtype)
    rows[np.arange(n_components) < lengths[:, None]] = fixed_point
    return rows


def _downcast_if_safe(entries: np.ndarray) -> np.ndarray:
    n_parts, _, width = entries.shape
    fits_int64 = np.abs(entries).max(initial=0) * n_parts * width < 2**29
    return entries.astype(np.int64 if fits_int64 else object)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by subvector, centroid and component."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """The SHA-256 digest of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def _shared(self, df: DataFrame) -> Callable[[], Self]:
        return cache_per_worker(
            df.sparkSession, vars(self), lambda fields: Codebooks(**fields)
        )

    def _assigned(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's subvectors, codes and errors, indexed by subvector and then row."""
        n_parts, _, width = self.entries.shape
        for start in range(0, len(vectors), _BLOCK_ROWS):
            rows = _to_fixed_point(
                vectors[start : start + _BLOCK_ROWS], n_parts * width, self.scale
            )
            subvectors = rows.reshape(len(rows), n_parts, width).swapaxes(0, 1)
            yield subvectors, *map(
                np.array, zip(*map(hadamard.nearest, subvectors, self.entries))
            )

    def refined(self, vectors: DataFrame) -> Self:
        """Run one k-means iteration and return the updated codebooks.

        Each centroid becomes the floored mean of its subvectors, or is unchanged if it has none.
        """
        shape = (*self.entries.shape[:2], self.entries.shape[2] + 1)
        get_codebooks = self._shared(vectors)
        schema = arrow_schema(_TOTALS_SCHEMA)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            for batch in batches:
                for subvectors, codes, _ in get_codebooks()._assigned(batch[0]):
                    sums = np.zeros(shape, subvectors.dtype)
                    indices = np.arange(len(subvectors))[:, None], codes
                    np.add.at(sums, indices, np.insert(subvectors, 0, 1, axis=2))
                    totals += sums.astype(object)
            # Split totals into fixed-width limbs so Spark can sum arbitrarily large integers.
            signs = np.sign(totals.ravel())
            remaining = np.abs(totals.ravel())
            limb = 0
            while len(indices := np.flatnonzero(remaining)):
                amounts = (signs * (remaining % 2**_LIMB_BITS))[indices]
                yield make_record_batch(
                    [indices, np.full(len(indices), limb), amounts], schema
                )
                remaining = remaining >> _LIMB_BITS
                limb = limb + 1

        limbs = (
            filter_finite_vectors(vectors)
            .select(_embedding_column())
            .mapInArrow(sum_partition, _TOTALS_SCHEMA)
        )
        limb_sums = limbs.groupBy("place", "limb").sum("amount").toArrow()
        index, limb, amount = (column.to_numpy() for column in limb_sums.columns)
        totals = np.zeros(shape, object)
        np.add.at(
            totals.ravel(),
            index,
            amount.astype(object) << _LIMB_BITS * limb.astype(object),
        )
        counts, sums = totals[..., :1], totals[..., 1:]
        means = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.entries.astype(object)
        )
        return replace(self, entries=_downcast_if_safe(means))

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with their ``code`` (one byte per subvector) and ``error``.

        ``error`` is the squared distance to the assigned centroids, or null on bigint overflow.
        """
        limit_arrow_batch_size(vectors.sparkSession)
        get_codebooks = self._shared(vectors)
        schema = arrow_schema(_CODES_SCHEMA)

        @F.arrow_udf(StructType.fromDDL(_CODES_SCHEMA))
        def encode_batch(batch: pa.Array) -> pa.Array:
            codes, errors = [], []
            for _, indices, distances in get_codebooks()._assigned(batch):
                codes += map(bytes, indices.T.astype(np.uint8, order="C"))
                errors += distances.sum(axis=0).tolist()
            errors = [error if error < 2**63 else None for error in errors]
            return make_record_batch([codes, errors], schema).to_struct_array()

        valid_df = filter_finite_vectors(vectors).drop(*schema.names)
        return valid_df.select(
            "*", F.inline(F.array(encode_batch(_embedding_column())))
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the vector reconstructed from ``code``, or null for a null code."""
        get_codebooks = self._shared(encoded_df)
        n_parts, _, width = self.entries.shape

        @F.arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
            centroids = get_codebooks().entries[
                np.arange(n_parts), indices.reshape(-1, n_parts)
            ]
            midpoints = (centroids.astype(float).ravel() + 0.5) / get_codebooks().scale
            offsets = np.append(0, np.cumsum(codes.is_valid())) * n_parts * width
            return pa.ListArray.from_arrays(offsets, midpoints, mask=codes.is_null())

        return encoded_df.withColumn("decoded", decode_batch("code"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a directory that does not already contain any."""
        table = pa.table(
            {"component": pa.array(map(str, self.entries.ravel()), pa.string())}
        )
        save_model(
            spark, _SerializedCodebooks(table, self.entries.shape, self.scale), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by `save`."""
        saved = _SerializedCodebooks(**load_model(spark, path))
        components = np.array([*map(int, saved.table["component"].to_pylist())], object)
        return cls(_downcast_if_safe(components.reshape(saved.shape)), saved.scale)


@dataclass(frozen=True)
class _SerializedCodebooks:
    table: pa.Table
    shape: tuple[int, ...]
    scale: int


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Seed centroids from the ``n_entries`` vectors with the lowest ids, then run k-means on all.

    Ties on id are broken by ascending vector. Fewer than ``n_entries`` vectors give fewer centroids.
    Codebook size is bounded by `MAX_ENTRIES` and `MAX_COMPONENTS`, regardless of table size.
    """
    if not (
        0 < n_entries <= MAX_ENTRIES
        and n_parts > 0
        and scale == hadamard.padded_width(scale)
    ):
        raise ValueError(
            f"need a part, 1 to {MAX_ENTRIES} entries and a power of two as scale"
        )
    limit_arrow_batch_size(vectors.sparkSession)
    valid_df = filter_finite_vectors(vectors).select(
        "vec_id", _embedding_column().alias("embedding")
    )
    max_dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    if max_dim > MAX_COMPONENTS:
        raise ValueError(
            f"a vector has {max_dim} components, and at most {MAX_COMPONENTS} may"
        )
    width = -(-max_dim // n_parts)
    seed_rows = (
        valid_df.sort(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    seeds = _to_fixed_point(
        seed_rows["embedding"].combine_chunks(), n_parts * width, scale
    )
    codebooks = Codebooks(
        _downcast_if_safe(seeds.reshape(-1, n_parts, width).swapaxes(0, 1)), scale
    )
    for _ in range(n_rounds):
        codebooks = codebooks.refined(valid_df)
    return codebooks
