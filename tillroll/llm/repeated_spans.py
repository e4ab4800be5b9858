"""Exact substring deduplication: remove every byte of a long substring that also occurs earlier in the corpus.

The corpus is too large to index in one task, so the index is partitioned by content. Each substring of `min_length`
bytes has an anchor, its half-length substring with the lowest hash; equal substrings have equal anchors. Consecutive
substrings usually share an anchor and form a segment. Segments with a repeated anchor are shuffled by that anchor, so
all occurrences of a substring land in one small `RunLengthIndex`, whose matching statistics identify the duplicates.
Hashes are only used for partitioning: every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    RaggedArray,
    uint64_windows,
    factorize,
    is_run_start,
    sliding_argmin,
    mix,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    row_hashes,
    row_slices,
    run_starts,
    window_hashes,
)
from tillroll.llm.chunks import Chunks, KeyCounts
from tillroll.llm.corpus import quoted, deduplicate_documents
from tillroll.llm.parcels import (
    MESSAGE_SCHEMA,
    Records,
    get_group_address,
    empty_messages,
    decode_messages,
)
from tillroll.llm.run_length_index import RunLengthIndex

# Anchors with more segments are hot keys. To avoid skew, each of their substrings is routed by its own hash.
MAX_ANCHOR_SEGMENTS = 16_384

# Approximate batch sizes, in bytes, for scanning text and indexing segments.
_SCAN_BYTES = 1 << 16
_INDEX_BYTES = 1 << 18

_RESULT_SCHEMA = "text string, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 100,
    details: bool = True,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove duplicate substrings from the documents. `details` adds the `n_bytes`, `spans` and `kept` columns.

    A byte of UTF-8 text is removed if it lies in a substring of `min_length` bytes that also occurs in a document with
    a smaller `doc_id`, or earlier in the same document; occurrences may overlap. `spans` holds the maximal removed
    ranges and `kept` exactly the remaining bytes. The output `text` also drops characters split by a span boundary, so
    it stays valid UTF-8. `max_anchor_segments` only bounds task memory and does not affect the result.

    Null texts become empty; texts are not truncated. Rows are deduplicated by `doc_id` and null ids are dropped. Empty
    input gives empty output. Other columns pass through, unless replaced by an output column of the same name.
    """
    if not 1 <= min_length <= _SCAN_BYTES:
        raise ValueError(f"min_length must be from 1 to {_SCAN_BYTES}")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    output_columns = result_schema.names if details else ["text"]
    passthrough = struct(*map(quoted, docs.drop(*output_columns).columns)).alias(
        "others"
    )
    texts = deduplicate_documents(docs).select(
        col("doc_id").cast("bigint"), col("text").cast("string"), passthrough
    )
    chunks = Chunks(texts)
    route = chunks.route
    passthrough_type = to_arrow_type(texts.schema["others"].dataType)

    def get_anchor_keys(chunk: pa.Table) -> np.ndarray:
        return _find_segments(RaggedArray.of_bytes(chunk["text"]), min_length).keys

    def emit_candidates(chunk: pa.Table, counts: KeyCounts) -> pa.Table:
        candidates = _find_candidates(chunk, counts, min_length, max_anchor_segments)
        if candidates is None:
            return empty_messages()
        shard = (candidates.keys >> 32).view(np.int64) % route.n_addresses
        shard, records = _deduplicate_segments(
            shard,
            candidates._replace(keys=candidates.keys.astype(np.uint32)),
            range(route.n_addresses),
        )
        return route.send(get_group_address(chunk), shard, *records)

    def search_shard(messages: pa.Table) -> pa.Table:
        spans = _find_repeats_in_shard(
            _Candidates(*decode_messages(messages)), min_length
        )
        return route.send(get_group_address(messages), spans.chunk, *spans)

    def apply_removals(chunk: pa.Table, messages: pa.Table) -> pa.Table:
        # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
        return _remove_spans(chunk, messages).add_column(
            0, "others", chunk["others"].cast(passthrough_type)
        )

    shards = route.group(
        route.relay(
            chunks.with_key_counts(get_anchor_keys, emit_candidates, MESSAGE_SCHEMA),
            _deduplicate_segments,
        )
    )
    result_df = chunks.receive(
        shards.applyInArrow(search_shard, MESSAGE_SCHEMA),
        apply_removals,
        StructType([texts.schema["others"], *result_schema]),
    )
    return result_df.select("others.*", *output_columns)


class _Segments(NamedTuple):
    """Runs of consecutive substrings in a chunk, each with its byte offset, substring count and shuffle key."""

    starts: np.ndarray
    n_strings: np.ndarray
    keys: np.ndarray


class _Spans(NamedTuple):
    """Byte ranges of documents, with the chunk that holds each document."""

    chunk: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, indices: np.ndarray) -> _Spans:
        return _Spans(*(column[indices] for column in self))

    def merged(self, *others: _Spans) -> _Spans:
        """Return the sorted union of all spans, merging those that are adjacent or overlap."""
        spans = _Spans(*map(np.concatenate, zip(self, *others)))
        spans = spans.take(np.lexsort((spans.start, spans.doc_id)))
        # Offset each document so that spans from different documents never merge.
        starts = (np.cumsum(is_run_start(spans.doc_id)) << 32) + spans.start
        max_ends = np.maximum.accumulate(starts + spans.length)
        first_rows = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
        return spans.take(first_rows)._replace(
            length=np.maximum.reduceat(max_ends, first_rows) - starts[first_rows]
        )


class _Candidates(NamedTuple):
    """Segments with their content, key and span. Empty content marks a known duplicate."""

    content: pa.Array
    keys: np.ndarray
    chunk: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[_Candidates]) -> _Candidates:
        contents, *columns = zip(*parts)
        return cls(pa.concat_arrays(contents), *map(np.concatenate, columns))

    @property
    def spans(self) -> _Spans:
        return _Spans(*self[2:])

    def take(self, indices: np.ndarray) -> _Candidates:
        return _Candidates(*(column.take(indices) for column in self))

    def firsts(self) -> tuple[np.ndarray, _Spans]:
        """Return the index of each segment's first occurrence, in corpus order, and the spans of all duplicates."""
        corpus_order = np.lexsort((self.start, self.doc_id))
        first_rows = corpus_order[factorize(self.content.take(corpus_order))[1]]
        first_rows = first_rows[
            RaggedArray.of_bytes(self.content).sizes[first_rows] > 0
        ]
        return (
            first_rows,
            self.spans.take(
                np.delete(np.arange(len(corpus_order)), first_rows)
            ).merged(),
        )

    def with_repeats(self, repeats: _Spans) -> _Candidates:
        empty_content = pa.repeat(pa.scalar(b""), len(repeats.start))
        return self.joined(
            [
                self,
                _Candidates(
                    empty_content,
                    np.zeros(len(empty_content), self.keys.dtype),
                    *repeats,
                ),
            ]
        )


def _find_segments(texts: RaggedArray, min_length: int) -> _Segments:
    """Find the runs of substrings that share one anchor occurrence, keyed by the anchor's hash."""
    anchor_length = (min_length + 1) // 2
    segments = [_Segments(*np.empty((2, 0), np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(texts.values) - min_length + 1, _SCAN_BYTES):
        data = texts.values[base : base + _SCAN_BYTES + min_length - 1]
        hashes = _substring_hashes(data, anchor_length)
        anchors = sliding_argmin(hashes, min_length - anchor_length + 1)

        boundaries = (
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [base + 1, base + len(data)]))
            ]
            - base
        )
        cross_doc_starts = np.maximum(
            boundaries - min_length + 1, np.append(0, boundaries)[:-1]
        )
        anchors[
            concat_ranges(
                cross_doc_starts,
                (np.minimum(boundaries, len(anchors)) - cross_doc_starts).clip(0),
            )
        ] = -1
        starts = run_starts(anchors)
        within_doc = anchors[starts] >= 0
        sizes = np.diff(starts, append=len(anchors))
        segments.append(
            _Segments(
                base + starts[within_doc],
                sizes[within_doc],
                mix(hashes[anchors[starts[within_doc]]]),
            )
        )
    return _Segments(*map(np.concatenate, zip(*segments)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, bytes_per_hash = (
        (mix(uint64_windows(data)[:-8]), 8) if length >= 8 else (row_hashes(data), 1)
    )
    return window_hashes(hashes, length, bytes_per_hash)


def _find_candidates(
    chunk: pa.Table, counts: KeyCounts, min_length: int, max_count: int
) -> _Candidates | None:
    """Return the chunk's segments whose anchor occurs more than once, or None if there are none."""
    # Row order is nondeterministic. Sort so that a retried task splits and deduplicates its segments identically.
    chunk = chunk.select(["address", "doc_id", "text"]).sort_by("doc_id")
    texts = RaggedArray.of_bytes(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    segments = _find_segments(texts, min_length)
    frequency = counts(segments.keys)
    if not (frequency > 1).any():
        return None

    n_candidates = np.where(frequency > max_count, segments.n_strings, frequency > 1)
    windows = sliding_window_view(
        np.pad(texts.values, (0, 2 * min_length)),
        2 * min_length - (min_length + 1) // 2,
    )
    results = []
    for batch in row_slices(sizes_to_offsets(n_candidates), _SCAN_BYTES):
        segment_idx = np.repeat(np.arange(batch.start, batch.stop), n_candidates[batch])
        is_hot = frequency[segment_idx] > max_count
        starts = concat_ranges(segments.starts[batch], n_candidates[batch])
        lengths = np.where(is_hot, 1, segments.n_strings[segment_idx]) + min_length - 1
        padded = windows[starts]
        keys = segments.keys[segment_idx]
        keys[is_hot] = row_hashes(*padded[is_hot, :min_length].T)
        content = RaggedArray.of_sizes(
            padded[np.arange(padded.shape[1]) < lengths[:, None]], lengths
        ).to_binary()
        doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        location = (
            np.full(len(doc_idx), get_group_address(chunk)),
            doc_ids[doc_idx],
            starts - texts.offsets[doc_idx],
        )
        candidates = _Candidates(content, keys, *location, lengths)
        first_rows, repeats = candidates.firsts()
        results.append(candidates.take(first_rows).with_repeats(repeats))
    return _Candidates.joined(results)


def _deduplicate_segments(
    shards: np.ndarray, records: Records, reach: range
) -> tuple[np.ndarray, _Candidates]:
    """Route each segment's first occurrence to its shard. Duplicates become spans, which any shard can forward."""
    candidates = _Candidates(*records)
    first_rows, repeats = candidates.firsts()
    addresses = np.concatenate(
        (shards[first_rows], reach.start + repeats.chunk % len(reach))
    )
    return addresses, candidates.take(first_rows).with_repeats(repeats)


def _find_repeats_in_shard(candidates: _Candidates, min_length: int) -> _Spans:
    """Find the repeated spans in a shard. Only distinct segments that share a key with another are indexed."""
    content = candidates.content
    keys = candidates.keys
    spans = candidates.spans
    first_rows, repeats = candidates.firsts()
    first_rows = first_rows[np.argsort(keys[first_rows], kind="stable")]
    groups = RaggedArray(
        first_rows, np.append(run_starts(keys[first_rows]), len(first_rows))
    )
    groups = groups.take(np.flatnonzero(groups.sizes > 1))
    matched_spans = []
    for batch in groups.slices(_INDEX_BYTES // min_length):
        if len(batch.values):
            index = RunLengthIndex(RaggedArray.of_bytes(content.take(batch.values)))
            segment_idx, offset = index.later_occurrences(min_length)
            runs = run_starts(segment_idx, offset - np.arange(len(offset)))
            matches = spans.take(batch.values[segment_idx[runs]])
            n_strings = np.diff(runs, append=len(offset))
            matched_spans.append(
                matches._replace(
                    start=matches.start + offset[runs],
                    length=n_strings + min_length - 1,
                )
            )
    return repeats.merged(*matched_spans)


def _remove_spans(chunk: pa.Table, messages: pa.Table) -> pa.Table:
    """Remove the spans listed in `messages` from the chunk's documents."""
    texts = RaggedArray.of_bytes(chunk["text"])
    spans = _Spans(*(decode_messages(messages) or np.empty((4, 0), np.int64))).merged()
    doc_idx = lookup_indices(spans.doc_id, chunk["doc_id"].to_numpy())
    row_order = np.argsort(doc_idx, kind="stable")
    spans = spans.take(row_order)
    doc_idx = doc_idx[row_order]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))

    def drop_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        run_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.values)
        )
        remaining_bytes = texts.values[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return RaggedArray(
            remaining_bytes,
            texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        ).to_binary()

    starts = texts.offsets[doc_idx] + spans.start
    aligned_starts = starts.copy()
    aligned_ends = starts + spans.length
    for _ in range(3):
        aligned_starts -= (
            aligned_starts > texts.offsets[doc_idx]
        ) & _is_utf8_continuation(texts.values, aligned_starts)
        aligned_ends += (
            aligned_ends < texts.offsets[doc_idx + 1]
        ) & _is_utf8_continuation(texts.values, aligned_ends)
    removed_ranges = pa.StructArray.from_arrays(
        [spans.start, spans.start + spans.length], ["start", "end"]
    )
    return pa.table(
        {
            "text": drop_ranges(
                np.maximum(aligned_starts, np.append(0, aligned_ends)[:-1]),
                aligned_ends,
            ).view(pa.string()),
            "n_bytes": texts.sizes,
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), removed_ranges
            ),
            "kept": drop_ranges(starts, starts + spans.length),
        }
    )


def _is_utf8_continuation(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return data.take(positions, mode="clip") & 0xC0 == 0x80
