"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of row numbers with cycle walking.

The cipher is the generalised Feistel network of Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.corpus import quoted
from tillroll.runtime.scratch import materialize

FEISTEL_ROUNDS = 8

# Rows are numbered within 2**bits hash ranges. Range offsets are broadcast, so the range count is capped at 2**20.
MAX_RANGE_BITS = 20
RANGES_PER_PARTITION = 16

# A cycle walk visits each out-of-range value at most once. If there are more than 64 such values, they make up under
# 1/16 of the cipher's domain, so the probability of a longer walk is below 2**-256. Exceeding the limit fails the job.
MAX_CYCLE_WALK_STEPS = 64

_ADDED_COLUMNS = ("row_number", "shard", "slot")


def assign_shards(
    df: DataFrame, n_shards: int, key: Sequence[str] = ("doc_id", "text"), seed: int = 0
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` (the position within the shard), each numbered consecutively from 0.

    Shard sizes differ by at most one row. The result depends only on `seed` and the values of `key`, not on input
    order or partitioning. Rows are shuffled once, by the hash of the full key, so the key should be mostly unique
    to avoid skew.

    Every row gets a unique slot, regardless of its text or of nulls in its key. Rows with duplicate keys are assigned
    their slots in arbitrary order. Existing columns with the same names as the three new ones are replaced. Empty
    input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered_df, n_rows = _with_row_numbers(df.drop(*_ADDED_COLUMNS), key)
    return numbered_df.withColumn(
        "place", permute_index(col("row_number"), n_rows, seed)
    ).select(
        "row.*",
        "row_number",
        (col("place") % n_shards).cast("int").alias("shard"),
        _div(col("place"), n_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write `assign_shards` output to a new directory per shard. Reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map `index` through a pseudo-random permutation of 0 to `size - 1`.

    The cipher's domain is `size` rounded up to a perfect square. Out-of-range results are re-encrypted until they
    are in range (cycle walking), which keeps the mapping bijective.
    """
    radix = math.isqrt(max(size, 1) - 1) + 1

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left, right = _div(value, radix), value % radix
        round_hash = pmod(
            xxhash64(lit(seed).cast("bigint"), round_number, right), lit(radix)
        )
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    return aggregate(
        array_repeat(lit(0), min(radix * radix - size, MAX_CYCLE_WALK_STEPS)),
        encrypt(index.cast("bigint")),
        lambda value, _: when(value < size, value).otherwise(encrypt(value)),
        lambda value: when(value < size, value).otherwise(
            raise_error("a walk did not end; use another seed")
        ),
    )


def _with_row_numbers(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows as `row` structs with a global `row_number` ordered by key hash, and the total row count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min((n_partitions * RANGES_PER_PARTITION).bit_length(), MAX_RANGE_BITS)
    hashed_df = df.select(
        struct("*").alias("row"), xxhash64(*map(quoted, key)).alias("hash")
    )
    hashed_df = hashed_df.withColumn("range", shiftright("hash", 64 - bits))

    range_counts = materialize(hashed_df.groupBy("range").count().coalesce(1))
    offsets = range_counts.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - col("count")).alias("before"),
    )
    range_window = Window.partitionBy("range").orderBy(
        "hash", *(col("row")[name] for name in key)
    )
    row_number = col("before") + F.row_number().over(range_window) - 1
    numbered_df = hashed_df.join(broadcast(offsets), "range").select(
        "row", row_number.alias("row_number")
    )
    return numbered_df, range_counts.agg(F.sum("count")).first()[0] or 0


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
