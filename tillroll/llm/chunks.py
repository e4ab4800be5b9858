"""Partition a corpus into bounded-size chunks that can look up corpus-wide counts for their keys.

Most shingles, bands or substrings occur only once and can be discarded as soon as that is known. Each chunk
pre-aggregates its keys, sends the partial counts to each key's reducer, and receives totals only for duplicate keys.
Even a hot key that appears in a third of all documents therefore costs just one record per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lookup_indices, run_starts
from tillroll.llm.corpus import text_bytes
from tillroll.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_group_address,
    decode_messages,
)
from tillroll.runtime.shipping import ship_library

# Bytes of text that a task processes at once. The derived arrays use about 20 times as much memory.
CHUNK_BYTES = 8 << 20
_MIN_CHUNK_BYTES = 256 << 10

KeyCounts = Callable[[np.ndarray], np.ndarray]


def count_chunks(docs: DataFrame) -> int:
    """Compute the number of chunks from the total text size, splitting a small corpus further to use all cores."""
    n_bytes = max(text_bytes(docs), 1)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_bytes / CHUNK_BYTES),
        min(2 * n_cores, math.ceil(n_bytes / _MIN_CHUNK_BYTES)),
    )


class Chunks:
    """Documents hash-partitioned into chunks by `doc_id`. Each chunk is an Arrow table with its index in `address`.

    All uses of the chunks within one Spark action share a single shuffle of the text. To partition other kinds of
    rows, set `id_column` to their key column and `content` to their string or binary payload column.
    """

    def __init__(
        self, docs: DataFrame, id_column: str = "doc_id", content: str = "text"
    ):
        ship_library(docs.sparkSession)
        self.route = ShuffleRoute.to(
            count_chunks(docs.select(col(content).alias("text")))
        )
        address = pmod(xxhash64(id_column), lit(self.route.n_addresses)).cast("int")
        self._chunks = self.route.group(docs.withColumn("address", address))

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func(chunk, chunk_messages)` to each chunk. The messages must have been sent through `route`."""

        def apply_and_release_memory(
            chunk: pa.Table, chunk_messages: pa.Table
        ) -> pa.Table:
            result = func(chunk, chunk_messages)
            # Workers are reused across tasks, and Arrow's pool would retain freed memory that the executor may need.
            pa.default_memory_pool().release_unused()
            return result

        return self._chunks.cogroup(
            self.route.group(self.route.relay(messages))
        ).applyInArrow(apply_and_release_memory, schema)

    def with_key_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, KeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func(chunk, counts)` to each chunk, where `counts(keys)` returns the global counts of its keys.

        Keys are 64-bit hashes but are counted by a shorter fingerprint, so collisions inflate the count for about one
        key in 3,000. Counts are never underestimated, and every chunk receives the same count for a given key.
        """
        route = self.route

        def fingerprint_keys(keys: np.ndarray) -> np.ndarray:
            """Combine each key's reducer index (in the high bits) with its low 32 bits."""
            return ((keys >> 32) * route.n_addresses) >> 32 << 32 | keys.astype(
                np.uint32
            )

        def send_partial_counts(chunk: pa.Table) -> pa.Table:
            fingerprints, counts = np.unique(
                fingerprint_keys(extract_keys(chunk)), return_counts=True
            )
            records = (
                fingerprints.astype(np.uint32),
                counts.astype(np.uint32),
                np.full(len(fingerprints), get_group_address(chunk), "i4"),
            )
            return route.send(get_group_address(chunk), fingerprints >> 32, *records)

        def merge_counts(messages: pa.Table) -> pa.Table:
            fingerprints, counts, senders = decode_messages(messages)
            order = np.argsort(fingerprints)
            starts = run_starts(fingerprints[order])
            totals = np.add.reduceat(counts[order], starts, dtype=np.int64).repeat(
                np.diff(starts, append=len(order))
            )
            duplicate_indices = order[totals > 1]
            full_fingerprints = (
                fingerprints[duplicate_indices].astype(np.uint64)
                | get_group_address(messages) << 32
            )
            return route.send(
                get_group_address(messages),
                senders[duplicate_indices],
                full_fingerprints,
                totals[totals > 1],
            )

        def apply_with_counts(chunk: pa.Table, messages: pa.Table) -> pa.Table:
            fingerprints, totals = decode_messages(messages) or (
                np.empty(0, np.uint64),
                np.empty(0, np.int64),
            )
            return func(
                chunk,
                lambda keys: np.append(totals, 1)[
                    lookup_indices(fingerprint_keys(keys), fingerprints)
                ],
            )

        partial_counts = route.group(
            route.relay(self._chunks.applyInArrow(send_partial_counts, MESSAGE_SCHEMA))
        )
        return self.receive(
            partial_counts.applyInArrow(merge_counts, MESSAGE_SCHEMA),
            apply_with_counts,
            schema,
        )
