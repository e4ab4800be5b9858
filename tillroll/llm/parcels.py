"""Batch many small integer records into messages that are each shuffled as a single row.

Shuffling a Spark row costs about 20 bytes and a microsecond, which is excessive for a four-byte fingerprint. To
amortize this overhead, each task groups its records by destination `address` and serializes each group as compressed
columns. Spark still performs the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillroll.llm.arrays import RaggedArray, run_starts

MESSAGE_SCHEMA = "address int, content binary"

# Maximum number of messages per task, so that messages stay large regardless of the number of addresses.
MAX_FAN_OUT = 1024

# Use one Spark task per address up to this limit. Beyond it, `spark.sql.shuffle.partitions` controls the task count.
_MAX_DEDICATED_TASKS = 4096

_STRING_BYTES_TYPECODE = "*"

# Records in columnar form: NumPy integer arrays or Arrow binary arrays.
Records = Sequence[np.ndarray | pa.Array]

# Pre-aggregates records between shuffles. Takes their addresses, the records and the range of reachable addresses.
Combiner = Callable[[np.ndarray, Records, range], tuple[np.ndarray, Records]]


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan for `n_addresses` destinations, with one stage per factor of `MAX_FAN_OUT` and at least one.

    After the stage with stride s, each record is within the aligned block of s addresses that contains its destination.
    """

    n_addresses: int
    strides: tuple[int, ...]

    @classmethod
    def to(cls, n_addresses: int) -> ShuffleRoute:
        n_shuffles = next(n for n in count(1) if MAX_FAN_OUT**n >= n_addresses)
        radix = math.ceil(n_addresses ** (1 / n_shuffles))
        return cls(
            n_addresses, tuple(radix**power for power in reversed(range(n_shuffles)))
        )

    def send(
        self, sender_id: int, addresses: np.ndarray, *records: np.ndarray | pa.Array
    ) -> pa.Table:
        """Encode records as `MESSAGE_SCHEMA` rows. `sender_id` must be unique per task and stable across retries."""
        return _encode_messages(
            sender_id, addresses.astype(np.int64, copy=False), records, self.strides[0]
        )

    def relay(self, messages: DataFrame, combiner: Combiner | None = None) -> DataFrame:
        """Route messages through every shuffle stage except the last, which `group` performs."""

        def shuffle_stage(
            stage_input: DataFrame, stride: int, next_stride: int
        ) -> DataFrame:
            def reroute(received: pa.Table) -> pa.Table:
                current_address, (*records, address_offsets) = get_group_address(
                    received
                ), decode_messages(received)
                address_range = range(self.n_addresses)[
                    current_address - current_address % stride :
                ][:stride]
                addresses = address_range.start + address_offsets
                if combiner:
                    addresses, records = combiner(addresses, records, address_range)
                return _encode_messages(
                    current_address, addresses, records, next_stride
                )

            return self.group(stage_input).applyInArrow(reroute, MESSAGE_SCHEMA)

        for strides in pairwise(self.strides):
            messages = shuffle_stage(messages, *strides)
        return messages

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by `address`. Tasks process one address at a time, so memory use is independent of partitioning."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(
            max(min(self.n_addresses, _MAX_DEDICATED_TASKS), n_partitions), "address"
        ).groupBy("address")


def get_group_address(group: pa.Table) -> int:
    """Return the address shared by all rows in the group."""
    return group["address"][0].as_py()


def group_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct address with its row indexes, preserving row order."""
    downcast = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    starts = run_starts(downcast[order])
    return zip(downcast[order[starts]].tolist(), np.split(order, starts[1:]))


def empty_messages() -> pa.Table:
    return _encode_messages(0, np.empty(0, np.int64), [], 1)


def decode_messages(messages: pa.Table) -> list[np.ndarray | pa.Array]:
    """Deserialize messages and concatenate their records by column. Return no columns if there are no messages."""
    columns = zip(
        *(deserialize_columns(content.as_py()) for content in messages["content"])
    )
    return [
        (pa.concat_arrays if isinstance(chunks[0], pa.Array) else np.concatenate)(
            chunks
        )
        for chunks in columns
    ]


def _encode_messages(
    sender_id: int, addresses: np.ndarray, records: Records, stride: int
) -> pa.Table:
    if stride > 1:
        records = [*records, addresses % stride]
        addresses = addresses - records[-1] + sender_id % stride
    payloads = {
        address: serialize_columns([column.take(rows) for column in records])
        for address, rows in group_by_address(addresses)
    }
    return pa.table(
        {
            "address": pa.array(payloads, pa.int32()),
            "content": pa.array(payloads.values(), pa.binary()),
        }
    )


def serialize_columns(columns: Records) -> bytes:
    """Serialize columns, which may differ in length, to bytes.

    Sorted arrays are delta-encoded. Leading zero bytes are dropped, and each byte plane is compressed separately.
    """
    header, planes = [], []
    for typecode, array in (
        part for column in columns for part in _to_integer_arrays(column)
    ):
        values = np.ascontiguousarray(array).view(f"u{array.itemsize}")
        if is_sorted := bool((values[1:] >= values[:-1]).all()):
            values = np.concatenate((values[:1], values[1:] - values[:-1]))
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += ord(typecode), len(values), width, is_sorted
        planes += (
            values.view(np.uint8)[byte_idx :: values.itemsize].copy()
            for byte_idx in range(width)
        )
    compressed = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return b"".join([np.array([len(header), *header], "<u4").tobytes(), *compressed])


def deserialize_columns(content: bytes) -> list[np.ndarray | pa.Array]:
    """Deserialize columns written by `serialize_columns`."""
    header = np.frombuffer(
        content, "<u4", int.from_bytes(content[:4], "little"), offset=4
    ).reshape(-1, 4)
    n_bytes = sum(length * width for _, length, width, _ in header.tolist())
    planes = np.frombuffer(
        (
            pa.decompress(content[4 + header.nbytes :], n_bytes, "zstd")
            if n_bytes
            else b""
        ),
        np.uint8,
    )
    columns = []
    for typecode, length, width, is_sorted in header.tolist():
        dtype = np.dtype(
            np.uint8 if chr(typecode) == _STRING_BYTES_TYPECODE else chr(typecode)
        )
        values = np.zeros(length, f"u{dtype.itemsize}")
        for byte_idx in range(width):
            values.view(np.uint8)[byte_idx :: values.itemsize], planes = (
                planes[:length],
                planes[length:],
            )
        values = (np.cumsum(values, dtype=values.dtype) if is_sorted else values).view(
            dtype
        )
        columns.append(
            RaggedArray.of_sizes(values, columns.pop()).to_binary()
            if chr(typecode) == _STRING_BYTES_TYPECODE
            else values
        )
    return columns


def _to_integer_arrays(column: np.ndarray | pa.Array) -> list[tuple[str, np.ndarray]]:
    """Convert a column to (typecode, array) pairs. Strings are encoded as their lengths followed by their bytes."""
    if isinstance(column, np.ndarray):
        return [(column.dtype.char, column)]
    strings = RaggedArray.of_bytes(column)
    return [
        *_to_integer_arrays(strings.sizes),
        (_STRING_BYTES_TYPECODE, strings.values),
    ]
