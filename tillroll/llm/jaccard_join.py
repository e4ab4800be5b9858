"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Intersection sizes are computed as a blocked sparse product of the document-by-n-gram incidence matrix. Prefix filtering
keeps that product small: at threshold t, a document with n shingles must share `ceil(t * n)` of them with any match, so
it must share one of its `n - ceil(t * n) + 1` rarest (Chaudhuri, Ganti and Kaushik, 2006). If no other document
contains any of those, its row is pruned; otherwise they determine which blocks it is compared against.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import RaggedArray
from tillroll.llm.chunks import Chunks, KeyCounts
from tillroll.llm.corpus import (
    deduplicate_documents,
    deduplicated_texts,
    exclude_documents,
)
from tillroll.llm.similar_sets import (
    SET_COLUMNS,
    cluster_similar_sets,
    prefix_filter,
    build_set_columns,
)
from tillroll.llm.words import shingle_sets, word_hashes
from tillroll.runtime.scratch import materialize, releasing_shuffles


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    Each document is represented by its distinct shingles of `shingle_words` words, ASCII-lowercased and compared by
    64-bit hash; a shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at least
    `min_percent` percent (inclusive). `component_id` is the smallest `doc_id` in the component.

    A text that is null or has no words has no shingles and no links; texts are never truncated. Rows are deduplicated
    by `doc_id`, and rows with a null `doc_id` are dropped. Empty input yields empty output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent from 1 to 100"
        )

    def get_shingles(chunk: pa.Table) -> RaggedArray:
        return shingle_sets(
            word_hashes(RaggedArray.of_bytes(chunk["text"])), shingle_words
        )

    def build_rows(chunk: pa.Table, key_counts: KeyCounts) -> pa.Table:
        sets = get_shingles(chunk)
        members, keys = prefix_filter(
            sets, sets.sizes, key_counts(sets.values), min_percent
        )
        return pa.table(
            {"id": chunk["doc_id"], **build_set_columns(sets, members, keys)}
        )

    chunks = Chunks(deduplicated_texts(docs))
    sets_df = chunks.with_key_counts(
        lambda chunk: get_shingles(chunk).values,
        build_rows,
        f"id bigint, {SET_COLUMNS}",
    )
    with releasing_shuffles(docs.sparkSession):
        materialized_df = materialize(sets_df)
    return cluster_similar_sets(materialized_df, min_percent, count_links).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_components` component, preserving all columns."""

    def find_duplicates() -> DataFrame:
        return jaccard_components(
            docs, shingle_words, min_percent, count_links=False
        ).where("doc_id != component_id")

    return exclude_documents(deduplicate_documents(docs), find_duplicates)
