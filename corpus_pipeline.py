"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py <data folder> <output folder>

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data folder with ``labels``, ``benchmark`` and the original texts. Every stage
except the last preserves its input columns, whatever their names, and returns an empty DataFrame
for empty input. Texts are never truncated on read.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, load_documents
from playledger.llm.decontamination import find_contamination
from playledger.llm.line_dedup import remove_repeated_lines
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.packing import pack, explode_pieces
from playledger.llm.quality import train_quality, with_features
from playledger.llm.queries import PACKED_END_ID, VOCABULARY, training_labels
from playledger.llm.tokens import tokenizer_file
from playledger.settings import session_builder
from playledger.sources import filesystem
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop documents below its threshold.

    Null and blank texts are always dropped; without training data, nothing else is. Documents
    that score exactly at the threshold are kept. Duplicate rows and rows with a null id are scored
    like any other.
    """
    features_df = with_features(_nest_rows(docs))
    model = train_quality(features_df, training_labels(spark, sf_dir))
    return model.score(features_df).where(F.col("predicted") == 1).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of three lines or over 50 words, and documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Null and empty texts and rows with a null id pass
    through unchanged. For duplicate ids, the row whose text sorts last is kept.
    """
    text = F.col("text")
    row = F.col("row")
    is_modified = F.col("n_removed") > 0
    new_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        new_row = new_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_repeated_lines(_nest_rows(docs)).where(
        ~is_modified | text.rlike(r"\S")
    )
    return deduped_df.select(
        F.when(is_modified, new_row).otherwise(row).alias("row")
    ).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents shortened by the previous stage are also compared by their original text, so that
    fragments of near duplicates are dropped too. Null and empty texts form one cluster, and rows
    with a null id are all kept. For duplicate ids, the row whose text sorts last is used.
    """
    return drop_near_duplicates(docs, uncut=DOCUMENTS.load(spark, sf_dir))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts count as clean. Duplicate rows and null ids are checked like any other.
    """
    flagged_df = find_contamination(_nest_rows(docs), BENCHMARK.load(spark, sf_dir))
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk with its ids and position in a sequence.

    A null or empty text yields only the end token id. Duplicate rows and null ids are packed as is.
    """
    return explode_pieces(pack(docs, tokenizer_file(VOCABULARY), PACKED_END_ID))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _fingerprint(spark: SparkSession, sf_dir: str) -> int | None:
    """Hash the path, size and modification time of every input file that has rows."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    hash_dfs = (
        table.load(spark, sf_dir).select(file_hash)
        for table in (DOCUMENTS, LABELS, BENCHMARK)
    )
    return (
        reduce(DataFrame.union, hash_dfs)
        .distinct()
        .toDF("file")
        .agg(F.bit_xor("file"))
        .first()[0]
    )


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's table under ``output`` and return the final one.

    Each table is labelled with the input fingerprint and reused only if that still matches. An
    interrupted run therefore resumes, while changed input recomputes every stage.
    """
    docs = load_documents(spark, sf_dir)
    fingerprint = _fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        store = Store(spark, filesystem.join(output, name))
        label = f"from{fingerprint}"
        if not store.n_versions() or store.latest().label != label:
            with store.publish(label) as version:
                version.write("rows", stage(spark, docs, sf_dir))
        docs = store.latest().read("rows")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the documents in ``sf_dir`` and return the packed chunks."""
    return run_into(spark, sf_dir, scratch_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run_into(
        session_builder("corpus").getOrCreate(), arguments.data_dir, arguments.output
    )
