"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.runtime.scratch import materialize
from tillroll.runtime.shipping import ship_library


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = 32_768
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within a sequence of at most `capacity` tokens.

    Each piece must have a `length` from 1 to `capacity`. Pieces are hash-partitioned into groups of about
    `pieces_per_group`, so each group follows the length distribution of the corpus. Each group is packed independently
    by one task, at the cost of about one partially filled sequence per group.

    Duplicate pieces are all packed. Among pieces of equal length, the last one read is packed first. Other columns
    pass through, including nulls, but existing `sequence_id` and `offset` columns are overwritten. Empty input produces
    empty output.
    """
    ship_library(pieces.sparkSession)
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    # A surrogate key distributes even identical rows across groups. Materialize it so recomputation cannot change it.
    keyed = materialize(nested.withColumn("serial", monotonically_increasing_id()))
    n_groups = max(math.ceil(keyed.count() / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("serial")
        lengths = group["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, items in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += lengths[item]
        sequence_ids = bin_ids * n_groups + group["group"][0].as_py()
        return pa.table(
            {"serial": group["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    bucketed = keyed.select(
        "serial", "piece.length", pmod(xxhash64("serial"), lit(n_groups)).alias("group")
    )
    groups = bucketed.repartition(n_groups, "group").groupBy("group")
    assignments = groups.applyInArrow(
        pack_group, "serial bigint, sequence_id bigint, offset bigint"
    )
    return keyed.join(assignments, "serial").select("piece.*", "sequence_id", "offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_chunks` rows by `sequence_id` into concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items of each bin as indexes into `lengths`.

    Each bin is filled greedily with the longest item that fits. If capacity remains, the shortest item is swapped for
    the best-fitting pair of unpacked items, provided that the swap reduces the unused space.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[items[-1]]
        if remaining and (
            pair := unpacked.best_pair(shortest + 1, shortest + remaining)
        ):
            unpacked.put(items.pop(), shortest)
            items += map(unpacked.take, pair)
        yield items


class _UnpackedItems:
    """Unpacked items indexed by length. Search cost depends on the number of distinct lengths, at most the capacity."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: defaultdict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to `max_length`, or 0 if there is none."""
        n_fitting = bisect_right(self.lengths, max_length)
        return self.lengths[n_fitting - 1] if n_fitting else 0

    def best_pair(self, min_sum: int, max_sum: int) -> tuple[int, int] | None:
        """Return the lengths of the two items with the largest sum in [`min_sum`, `max_sum`], or None."""
        best = None
        low = 0
        high = bisect_right(self.lengths, max_sum) - 1
        while min_sum <= max_sum and (
            low < high or (low == high and len(self._items[self.lengths[low]]) > 1)
        ):
            total = self.lengths[low] + self.lengths[high]
            if total > max_sum:
                high -= 1
                continue
            if total >= min_sum:
                best = (self.lengths[high], self.lengths[low])
                min_sum = total + 1
            low += 1
        return best
