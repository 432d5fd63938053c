"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.corpus import BENCHMARK, EMBEDDINGS, LABELS, in_fold, load_documents
from playledger.llm.decontamination import find_contamination
from playledger.llm.divergence import audit_sources
from playledger.llm.exact_dedup import find_exact_duplicates
from playledger.llm.language import train_languages
from playledger.llm.line_dedup import remove_repeated_lines
from playledger.llm.lm_scoring import train_language_model
from playledger.llm.near_duplicates import find_near_duplicates
from playledger.llm.packing import pack, explode_pieces
from playledger.llm.quality import train_quality, with_features
from playledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from playledger.llm.token_files import read_tokens, write_tokens
from playledger.llm.tokens import tokenizer_file
from playledger.llm.toxicity import train_toxicity
from playledger.llm.vector_codes import train_codebooks
from playledger.plans.skew import with_group_aggregates
from playledger.sources.scratch import materialize, scratch_folder

VOCABULARY = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 1

_SCORE_AT_QUALITY_THRESHOLD = 0.3


def _label_is_held_out() -> Column:
    return in_fold(0, 5).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the classifier training labels, excluding the 20% held out for evaluation."""
    return LABELS.load(spark, data_dir).where(~_label_is_held_out())


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and contaminated spans."""
    overlaps = find_contamination(
        load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _listed(F.col("passages"), "start", "end").alias("passages"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as token shards, then read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(
        load_documents(spark, data_dir),
        output_dir,
        tokenizer_file(VOCABULARY),
        STORED_END_ID,
    )
    tokens = read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _listed(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, with colons between fields."""
    formatted = F.transform(
        structs, lambda struct: F.concat_ws(":", *(struct[f] for f in fields))
    )
    return F.array_join(formatted, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, and the spans of all its findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(
            _listed(filter_by_kind(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _listed(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of three lines or over 50 words from each document's text."""
    return remove_repeated_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (5-word shingles, 0.8 similarity)."""
    return find_near_duplicates(load_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    sequences = pack(
        load_documents(spark, data_dir), tokenizer_file(VOCABULARY), PACKED_END_ID
    )
    return explode_pieces(sequences).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = train_languages(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy kept by exact deduplication."""
    duplicates = find_exact_duplicates(load_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its toxic sentences."""
    docs = load_documents(spark, data_dir)
    scored = train_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    toxic_spans = _listed(F.col("sentences"), "start", "end").alias("sentences")
    return scored.select(
        "doc_id", _label_is_held_out(), "score", "predicted", toxic_spans
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, where 0.3 is the threshold for keeping it."""
    docs = load_documents(spark, data_dir)
    features_df = materialize(with_features(docs).select("doc_id", "features"))
    model = train_quality(features_df, training_labels(spark, data_dir))
    scored = model.score(features_df, _SCORE_AT_QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", _label_is_held_out(), "score", "predicted", "strength"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte code, quantization error and its label's total error."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct so that null is treated as a regular key.
    label = F.struct("label").alias("label")
    code = F.lower(F.hex("code")).alias("code")
    encoded = materialize(
        codebooks.encode(vectors).select("vec_id", code, "error", label)
    )
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    with_totals = with_group_aggregates(
        encoded, ["label"], "vec_id", label_error=total_error
    )
    return with_totals.drop("label").withColumn(
        "codebooks_sha256", F.lit(codebooks.sha256)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the documents."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from the rest and its most overrepresented terms."""
    return audit_sources(load_documents(spark, data_dir))
