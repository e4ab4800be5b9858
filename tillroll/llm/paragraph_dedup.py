"""Remove near-duplicate paragraphs using MinHash LSH with exact verification.

Paragraphs whose MinHash signatures match in any band become candidates (Leskovec, Rajaraman and Ullman, "Mining of
Massive Datasets", chapter 3). Candidates are joined and verified by the exact Jaccard similarity of their shingles.
Matches are clustered into connected components, and only the first paragraph of each component is retained.

Paragraph-level similarity misses passages copied into the middle of another paragraph. To catch these, excerpts are
selected by winnowing (Schleimer, Wilkerson and Aiken, 2003) and clustered too: identical excerpts form a component.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    zeroifnull,
    zip_with,
)

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_argmin,
    mix,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    window_hashes,
)
from tillroll.llm.chunks import Chunks, KeyCounts
from tillroll.llm.corpus import let, deduplicated_texts
from tillroll.llm.similar_sets import (
    SET_COLUMNS,
    cluster_similar_sets,
    build_set_columns,
)
from tillroll.llm.words import shingle_sets, word_bounds, word_hashes
from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    releasing_shuffles,
)

_SHINGLE_BATCH_SIZE = 1 << 16
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


class Banding(NamedTuple):
    """LSH parameters that split a MinHash signature into `n_bands` bands of `n_rows` hashes each."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(
        cls, similarity: float, min_recall: float, max_hashes: int = 128
    ) -> Banding:
        """Return the most selective banding whose collision probability at `similarity` is at least `min_recall`."""
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if (banding := cls(n_bands, n_rows)).collision_rate(
                    similarity
                ) >= min_recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {min_recall} at a similarity of {similarity}"
        )

    def collision_rate(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Compute one hash per band for each set. Sets must be non-empty."""
        multipliers = (
            mix(np.arange(self.n_bands * self.n_rows)).astype(np.uint32).reshape(self)
            | 1
        )
        batch_keys = []
        for batch in sets.slices(_SHINGLE_BATCH_SIZE):
            values = batch.values.astype(np.uint32)
            starts = batch.offsets[:-1]
            bands = np.repeat(
                np.arange(self.n_bands, dtype=np.uint64)[:, None], len(starts), axis=1
            )
            for band, band_multipliers in zip(bands, multipliers):
                for multiplier in band_multipliers:
                    band *= GOLDEN_GAMMA
                    band += np.minimum.reduceat(values * multiplier, starts)
            batch_keys.append(mix(bands.T.ravel()))
        return RaggedArray(
            np.concatenate(batch_keys), np.arange(len(sets.offsets)) * self.n_bands
        )


def find_duplicate_parts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    min_recall: float = 0.9999,
    passage_words: int = 50,
) -> DataFrame:
    """Return each duplicate `part` to remove, along with the `first` part of its component, which is retained.

    Both are structs of `doc_id`, `start` and `end`, with offsets in UTF-8 bytes. `is_paragraph` distinguishes
    paragraphs (a line including its newline) from excerpts.

    Two paragraphs match if the Jaccard similarity of their ASCII-lowercased word shingles is at least `min_percent`.
    A pair exactly at the threshold is found with probability at least `min_recall`, and exact duplicates are always
    found. Paragraphs with fewer than `shingle_words` words, such as headings, never match.

    Excerpts are four fifths of `passage_words` long. Any repeated run of at least `passage_words` words is covered by
    duplicate excerpts, except for at most a fifth of `passage_words` at each end.
    """
    banding = Banding.tuned(min_percent / 100, min_recall)

    def compute_keys(chunk: pa.Table) -> np.ndarray:
        parts = _Parts(chunk)
        (_, sets), (_, hashes) = parts.paragraphs(shingle_words), parts.excerpts(
            passage_words
        )
        return np.concatenate((banding.keys(sets).values, hashes))

    def find_candidates(chunk: pa.Table, key_counts: KeyCounts) -> pa.Table:
        parts = _Parts(chunk)
        spans, sets = parts.paragraphs(shingle_words)
        bands = banding.keys(sets)
        shared = bands.where(key_counts(bands.values) > 1)
        rows = np.flatnonzero(shared.sizes)
        sets = sets.take(rows)
        # IDs are content hashes, so identical parts share an ID and task retries are deterministic.
        paragraphs = _spans_with_ids(
            spans, rows, sets.reduce(np.add)
        ) | build_set_columns(sets, sets, shared.take(rows))
        spans, hashes = parts.excerpts(passage_words)
        is_duplicate = key_counts(hashes) > 1
        excerpts = _spans_with_ids(spans, is_duplicate, hashes[is_duplicate])
        return pa.concat_tables(
            [pa.table(paragraphs), pa.table(excerpts)], promote_options="default"
        )

    chunks = Chunks(deduplicated_texts(docs))
    with releasing_shuffles(docs.sparkSession):
        candidates = materialize(
            chunks.with_key_counts(
                compute_keys,
                find_candidates,
                f"{_SPAN_SCHEMA}, id bigint, {SET_COLUMNS}",
            )
        )
    is_paragraph = col("size").isNotNull()
    clustered = cluster_similar_sets(
        candidates.where(is_paragraph), min_percent, count_links=False
    )
    members = materialize(
        clustered.unionByName(
            candidates.where(~is_paragraph).withColumn("component", col("id")),
            allowMissingColumns=True,
        ).select(
            struct("doc_id", "start", "end").alias("part"),
            is_paragraph.alias("is_paragraph"),
            "component",
        )
    )
    first_occurrences = members.groupBy("component").agg(F.min("part").alias("first"))
    return (
        join_parent(members, first_occurrences, "component")
        .where("part != first")
        .drop("component")
    )


def remove_duplicate_paragraphs(docs: DataFrame, **options: float) -> DataFrame:
    """Remove duplicate parts, returning `doc_id`, the original `n_chars`, `n_paragraphs_removed` and the cleaned `text`.

    `options` are passed to `find_duplicate_parts`. Each component retains the part with the lowest `doc_id` and then
    the lowest offset, so duplicates within a document are also removed.

    Null text is treated as empty, and text is never truncated. Rows with the same `doc_id` count as one document, and
    rows with a null `doc_id` are dropped. Empty input produces empty output. Other columns are ignored.
    """

    def aggregate_duplicate_spans() -> DataFrame:
        return (
            find_duplicate_parts(docs, **options)
            .groupBy("part.doc_id")
            .agg(
                count_if("is_paragraph").alias("n_paragraphs"),
                *(
                    sort_array(collect_list(f"part.{bound}")).alias(f"{bound}s")
                    for bound in ("start", "end")
                ),
            )
        )

    with releasing_shuffles(docs.sparkSession):
        duplicate_spans = materialize_with_cleanup(
            docs.sparkSession, aggregate_duplicate_spans
        )
    starts, ends = (coalesce(bounds, array()) for bounds in ("starts", "ends"))

    def remove_spans(text_bytes: Column) -> Column:
        # Even if spans overlap, no span covers the gap between the nth sorted end and the (n + 1)th sorted start.
        segments = zip_with(
            array_prepend(ends, lit(0).cast("bigint")),
            array_append(starts, octet_length(text_bytes).cast("bigint")),
            lambda start, end: substr(
                text_bytes, start + 1, greatest(end - start, lit(0))
            ).cast("string"),
        )
        return let(array_join(segments, ""), strip_trailing_newline)

    def strip_trailing_newline(text: Column) -> Column:
        return left(text, length(text) - text.endswith("\n").cast("int"))

    return (
        deduplicated_texts(docs)
        .join(duplicate_spans, "doc_id", "left")
        .select(
            "doc_id",
            length("text").cast("bigint").alias("n_chars"),
            zeroifnull("n_paragraphs").alias("n_paragraphs_removed"),
            let(concat("text", lit("\n")).cast("binary"), remove_spans).alias("text"),
        )
    )


class _Parts:
    """Extracts paragraphs and excerpts from a chunk of documents, with their spans as `_SPAN_SCHEMA` columns."""

    def __init__(self, chunk: pa.Table):
        self._doc_ids = chunk["doc_id"].to_numpy()
        self._texts = RaggedArray.of_bytes(chunk["text"])
        lines = pc.split_pattern(chunk["text"], "\n")
        line_bytes = RaggedArray.of_bytes(pc.list_flatten(lines))
        self._line_sizes = RaggedArray.of_sizes(
            line_bytes.sizes + 1, pc.list_value_length(lines).to_numpy()
        )
        self._line_words = word_hashes(line_bytes)

    def paragraphs(self, shingle_words: int) -> tuple[list[np.ndarray], RaggedArray]:
        """Return the spans and shingle sets of lines with at least `shingle_words` words."""
        doc_idx = self._line_sizes.owners
        line_offsets = sizes_to_offsets(self._line_sizes.values)
        starts = line_offsets[:-1] - line_offsets[self._line_sizes.offsets[doc_idx]]
        eligible = np.flatnonzero(self._line_words.sizes >= shingle_words)
        spans = [
            column[eligible]
            for column in (
                self._doc_ids[doc_idx],
                starts,
                starts + self._line_sizes.values,
            )
        ]
        return spans, shingle_sets(self._line_words.take(eligible), shingle_words)

    def excerpts(self, passage_words: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the span and hash of the minimum-hash excerpt in each window of `passage_words` words."""
        width = passage_words - passage_words // 5
        words = RaggedArray(
            self._line_words.values, self._line_words.offsets[self._line_sizes.offsets]
        )
        hashes = mix(window_hashes(words.values, width))
        window_starts = concat_ranges(
            words.offsets[:-1], (words.sizes - passage_words + 1).clip(0)
        )
        selected = sliding_argmin(hashes, passage_words - width + 1)[window_starts]
        first = selected[run_starts(selected)]
        doc_idx = np.searchsorted(words.offsets, first, "right") - 1
        last = first + width - 1
        (starts, lengths), doc_start = (
            word_bounds(self._texts),
            self._texts.offsets[doc_idx],
        )
        return [
            self._doc_ids[doc_idx],
            starts[first] - doc_start,
            starts[last] + lengths[last] - doc_start,
        ], hashes[first]


def _spans_with_ids(
    spans: list[np.ndarray], rows: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: column[rows] for name, column in zip(("doc_id", "start", "end"), spans)
    } | {"id": ids.view(np.int64)}
