"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
materialized to Parquet and read back, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.corpus import quoted, read_corpus_table
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.packing import pack_pieces
from tillroll.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    checksummed_pieces,
    train_quality_model,
)
from tillroll.llm.repeated_spans import remove_repeated_spans
from tillroll.runtime.scratch import materialize_with_cleanup
from tillroll.runtime.sizing import repartition_if_small


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by quality classifier score. Rows are scored independently; all are kept if there are no labels."""
    docs = repartition_if_small(docs, "doc_id")
    return docs.where(
        train_quality_model(spark, docs, sf_dir).score("text") >= MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept.

    This stage also deduplicates rows by `doc_id` and drops rows where it is null.
    """
    return drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long substrings that occur earlier in the corpus and recompute `n_chars`. Null text becomes empty."""
    deduped_df = remove_repeated_spans(docs, details=False)
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *map(quoted, docs.columns)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows of documents with less than 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ids and sequence positions. Null or empty text yields a single end token."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_spans),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
