"""Jobs that run each corpus operator with its production parameters, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillroll.llm.corpus import in_fold, read_corpus_table
from tillroll.llm.decontamination import measure_contamination
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.jaccard_join import jaccard_components
from tillroll.llm.language_model import fit_language_model
from tillroll.llm.packing import pack_pieces
from tillroll.llm.paragraph_dedup import remove_duplicate_paragraphs
from tillroll.llm.quality_classifier import QualityModel, fit_quality_model
from tillroll.llm.quality_rules import clean_lines
from tillroll.llm.repeated_spans import remove_repeated_spans
from tillroll.llm.sharding import assign_shards
from tillroll.llm.tokens import tokenize_into_chunks
from tillroll.runtime.sizing import repartition_if_small

N_SHARDS = 24
SEQUENCE_TOKENS = 2048
MIN_QUALITY_SCORE = 0.3

# Holdout set of each model as (fold, number of folds). These documents are excluded from training for evaluation.
QUALITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (2, 7)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_if_small(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row count and return each document's shard, slot, size and checksum."""
    content = coalesce("text", lit("")).cast("binary")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(metadata, N_SHARDS, key=metadata.columns).select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    return clean_lines(_read_documents(spark, data_dir)).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a hash of the matching item IDs."""
    contamination = measure_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a trigram model trained without the `held_out` rows."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_HOLD_OUT)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return docs.withColumn("scores", model.score("text")).select(
        "doc_id",
        "held_out",
        "scores.n_tokens",
        "scores.n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
        "scores.perplexity",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-substring deduplication metrics and a hash of the remaining text."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the `held_out` labels."""
    docs = _read_documents(spark, data_dir)
    score = train_quality_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", in_fold(*QUALITY_HOLD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        checksummed_pieces(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, returning each document's cleaned text and removal counts."""
    cleaned = remove_duplicate_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = (col("n_chars") - length("text")).alias("n_removed")
    return cleaned.select(
        "doc_id", "n_chars", n_removed, "n_paragraphs_removed", "text"
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on `docs` with the labels in `data_dir`, excluding the holdout fold."""
    return fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_HOLD_OUT)),
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents with `tokenize_into_chunks` and add a checksum of each piece's token IDs."""
    return tokenize_into_chunks(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )
