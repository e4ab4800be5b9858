"""Helpers for reading corpus tables and for deduplicating and filtering documents by `doc_id`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from tillroll.runtime.scratch import materialize_with_cleanup

_ROW_OVERHEAD_BYTES = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Otherwise Spark may recompute it per element inside a lambda."""
    return transform(array(value), body)[0]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Rows with a null id are dropped.

    Checks the ids first to avoid shuffling the text when there are no duplicates.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (
        None,
        1,
    ):
        return docs_with_id
    other_cols = [
        quoted(name) for name in docs.columns if name not in ("doc_id", "text")
    ]
    row = struct("text", *other_cols)
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        max_by(row, struct("text", to_json(row))).alias("row")
    )
    return deduplicated.select("doc_id", "row.*").select(*map(quoted, docs.columns))


def deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null text with an empty string, and apply `deduplicate_documents`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_documents(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    )


def text_bytes(docs: DataFrame) -> int:
    """Compute the total text size in bytes, including a fixed per-row overhead."""
    return (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)).first()[
            0
        ]
        or 0
    )


def exclude_documents(
    docs: DataFrame, find_excluded: Callable[[], DataFrame]
) -> DataFrame:
    """Drop rows whose `doc_id` is returned by `find_excluded`. Only those ids stay on disk, not its scratch data."""
    excluded_ids = materialize_with_cleanup(
        docs.sparkSession, lambda: find_excluded().select("doc_id").hint("rebalance")
    )
    return docs.join(excluded_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
