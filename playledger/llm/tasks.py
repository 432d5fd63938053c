"""Helpers for processing text with Python in Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.llm.corpus import sanitized_text

BLOCK_BYTES = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few blocks, unless the session sets a limit.

    Spark's default suits narrow rows. With text columns, the copies of one batch in the JVM and
    in the Python worker use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 8 * BLOCK_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def make_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one list or array per field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_size``, or hold one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        end = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield slice(start, end)
        start = end


def blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield non-null ``texts`` in order as UTF-8 bytes, in blocks of about `BLOCK_BYTES`."""
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        yield texts[chunk].cast(pa.large_binary()).to_pylist()


def annotate_texts(
    docs: DataFrame, annotate: Callable[[list[bytes]], Sequence[Any]], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``annotate`` on each block of texts.

    Only the text column is sent to Python, and only once, regardless of how the new columns
    are used.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fields = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def annotate_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            make_record_batch(annotate(block), fields).to_struct_array()
            for block in blocks(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return docs.drop(*fields.names).select(
        "*", F.inline(F.array(annotate_udf(sanitized_text())))
    )


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Built] = lambda data: data
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter that caches ``build(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
