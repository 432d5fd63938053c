"""Corpus table definitions and helpers for loading and cleaning documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.sources import filesystem
from playledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")

_MIN_BYTES_PER_TASK = 2**20
_SMALLEST_SPLIT_BYTES = 4 * 2**20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning it if it is too small for one input split per core."""
    docs = DOCUMENTS.load(spark, data_dir)
    n_bytes = filesystem.total_bytes(spark, DOCUMENTS.path(data_dir))
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    if n_partitions > 1 and n_bytes < n_cores * _SMALLEST_SPLIT_BYTES:
        return docs.repartition(n_partitions, "doc_id")
    return docs


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id``, cast to a string, hashes (CRC-32) to ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with a null ID.

    IDs are counted first, so the text is shuffled only if there are duplicates.
    """
    has_id = F.col("doc_id").isNotNull()
    if docs.where(has_id).groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    last_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    deduplicated = (
        docs.where(has_id).groupBy("doc_id").agg(last_row.alias("row")).select("row.*")
    )
    return deduplicated.union(docs.where(~has_id))
