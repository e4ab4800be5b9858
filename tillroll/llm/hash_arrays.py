"""A read-only map from 64-bit hashes to counts, stored as sorted arrays in files that workers memory-map.

All workers on a node share one copy in the page cache. Each task writes one shard, so the map is never collected in a
single process.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, starmap
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillroll.llm.arrays import (
    apply_blockwise,
    stable_argsort,
    factorize,
    mix,
    sizes_to_offsets,
    approximate_argsort,
    row_hashes,
    run_starts,
)

_KEYS_PER_SLOT = 32
_MAX_MAPPED_SHARDS = 16_384
_LOOKUP_BATCH_SIZE = 8192


class Shard(NamedTuple):
    """Sorted hashes and their dictionary-encoded rows of counts. A hash's leading bits are implied by its slot."""

    slot_starts: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    distinct_rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A sharded map stored in the files `<folder>/<name>-<shard>`.

    `folder` is a full Hadoop URI, such as `file:/mnt/x` or `s3a://b/x`. With `key_bits=32`, lookups of missing hashes
    have a false positive rate of about one in 200 million. With `key_bits=64`, lookups are exact.
    """

    folder: str
    name: str
    n_shards: int
    n_columns: int
    key_bits: int = 32

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.n_shards) >> 32

    def write(
        self, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard of distinct hashes. The write is atomic and idempotent, so task retries are safe."""
        keys = apply_blockwise(mix, hashes)
        order = stable_argsort(keys)
        slot_bits = max((len(keys) // _KEYS_PER_SLOT).bit_length(), 1)
        slots, keys = self._split(keys[order], slot_bits)
        codes, first_indices = factorize(apply_blockwise(row_hashes, *columns)[order])
        rows = np.column_stack(
            [column[order[first_indices]] for column in columns]
        ).ravel()
        slot_starts = sizes_to_offsets(np.bincount(slots, minlength=1 << slot_bits))
        arrays = Shard(_downcast(slot_starts), keys, _downcast(codes), _downcast(rows))
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
            Shard._fields,
        )

        file_system, folder = _file_system(self.folder)
        temp_path = f"{folder}/_pending-{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        file_system.move(temp_path, f"{folder}/{self.name}-{shard_id}")

    def read(self, shard_id: int) -> Shard:
        folder = _mounted_path(self.folder) or SparkFiles.get(
            posixpath.basename(self.folder)
        )
        shard = _mmap_shard(f"{folder}/{self.name}-{shard_id}")
        return shard._replace(
            distinct_rows=shard.distinct_rows.reshape(-1, self.n_columns)
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one array of counts per stored column, with zeros for missing hashes."""
        counts, inverse = self.lookup_folded(hashes)
        return counts.take(inverse, axis=1)

    def lookup_folded(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate and look up hashes, returning the count columns and each input hash's index into them.

        Hashes are sorted into file order, so duplicates share one search and each shard is read sequentially.
        """
        order = approximate_argsort(apply_blockwise(self._file_position, hashes))
        sorted_hashes = hashes.take(order)
        starts = run_starts(sorted_hashes)
        inverse = np.empty(len(hashes), np.int64)
        inverse[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(hashes))
        )

        query_hashes = sorted_hashes.take(starts)
        counts = np.empty((self.n_columns, len(query_hashes)), np.int64)
        for start in range(0, len(query_hashes), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            counts[:, batch] = self._search(query_hashes[batch])
        return counts, inverse

    def _file_position(self, hashes: np.ndarray) -> np.ndarray:
        shard_bits = self.n_shards.bit_length()
        return self.shard_of(hashes) << (64 - shard_bits) | mix(hashes) >> shard_bits

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        """Binary search each hash's slot. Steps are vectorized across shards, so the per-shard overhead is small."""
        shard_ids = self.shard_of(hashes)
        bounds = np.append(run_starts(shard_ids), len(hashes))
        spans = list(starmap(slice, pairwise(bounds.tolist())))
        slot_starts, stored_keys, codes, rows = zip(
            *(_pad_empty_shard(self.read(i)) for i in shard_ids[bounds[:-1]].tolist())
        )

        def gather(arrays: Sequence[np.ndarray], indices: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    array.take(indices[span], axis=0, mode="clip")
                    for array, span in zip(arrays, spans)
                ]
            )

        slot_bits = np.array(
            [(len(starts) - 1).bit_length() - 1 for starts in slot_starts], np.uint64
        )
        slots, keys = self._split(mix(hashes), np.repeat(slot_bits, np.diff(bounds)))
        low = gather(slot_starts, slots).astype(np.int64)
        size = gather(slot_starts, slots + 1).astype(np.int64) - low
        for _ in range((int(size.max()) - 1).bit_length()):
            half = size >> 1
            size -= half
            low += half * (gather(stored_keys, low + half) <= keys)
        found = (size > 0) & (gather(stored_keys, low) == keys)
        return gather(rows, gather(codes, low)).T * found

    def _split(
        self, keys: np.ndarray, slot_bits: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        remainder = (keys << slot_bits) >> (64 - self.key_bits)
        return (keys >> (64 - slot_bits)).view(np.int64), remainder.astype(
            f"u{self.key_bits // 8}"
        )


def distribute_for_mmap(spark: SparkSession, folder: str) -> None:
    """Make a fully written folder available to memory-map. Spark copies it to each node unless it is mounted there."""
    if not _mounted_path(folder) and folder not in spark.sparkContext.listFiles:
        spark.sparkContext.addFile(folder, recursive=True)


def _mounted_path(uri: str) -> str | None:
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    path = _mounted_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _pad_empty_shard(shard: Shard) -> Shard:
    """Pad an empty shard with a dummy key so it can be indexed. The key is in no slot, so it never matches."""
    if len(shard.keys):
        return shard
    zero = np.zeros(1, np.uint8)
    return Shard(
        shard.slot_starts,
        zero,
        zero,
        np.zeros((1, shard.distinct_rows.shape[1]), np.uint8),
    )


@lru_cache(maxsize=_MAX_MAPPED_SHARDS)
def _mmap_shard(path: str) -> Shard:
    with pa.memory_map(path) as file:
        return Shard(
            *(
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            )
        )
