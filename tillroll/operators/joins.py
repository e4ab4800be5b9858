"""Skew-aware joins that salt hot keys and broadcast only small tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.operators.sketches import heavy_hitters
from tillroll.runtime.sizing import is_broadcastable

# Less frequent keys are left to Spark's adaptive skew handling, so at most 1,000 keys are ever salted.
MIN_HOT_KEY_SHARE = 0.001

# Salted keys are hash-partitioned and can collide, so each salt must cover far fewer rows than one partition.
SALTS_PER_PARTITION = 24


def join_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join child rows to their parent (many-to-one). `how` is `inner`, `left`, `left_semi` or `left_anti`.

    `parent_df` is broadcast if it is known to be small. Otherwise both sides are shuffled: the child rows of
    each hot key are salted across many partitions, and the parent row is replicated for each salt.

    Hot keys are found in one scan of the child key columns. If `child_df` is itself the result of a join, pass
    its source table as `keys_from` to scan that instead. The salt is a hash of that DataFrame's first column
    not in `on`, which should be the row id, so it is deterministic across task retries.
    """
    return join_parents(
        child_df,
        {on if isinstance(on, str) else tuple(on): parent_df},
        how,
        keys_from=keys_from,
    )


def join_parents(
    child_df: DataFrame,
    parents: Mapping[str | tuple[str, ...], DataFrame],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each parent on its join keys in turn, as in `join_parent`. One scan finds the hot keys for all joins."""
    source_df = child_df if keys_from is None else keys_from
    parents_by_keys = {
        (on,) if isinstance(on, str) else on: parent_df
        for on, parent_df in parents.items()
    }
    hot_keys = _find_hot_keys(
        source_df,
        [
            keys
            for keys, parent_df in parents_by_keys.items()
            if not is_broadcastable(parent_df)
        ],
    )
    for keys, parent_df in parents_by_keys.items():
        if hot_keys.get(keys):
            child_df = _salted_join(
                child_df, parent_df, keys, how, hot_keys[keys], source_df
            )
        else:
            child_df = child_df.join(
                parent_df if keys in hot_keys else broadcast(parent_df), list(keys), how
            )
    return child_df


def join_large_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join as in `join_parent` but never broadcast, for jobs with many lookup tables that grow with their input.

    Each broadcast passes through the driver, where a table takes many times the space of its Parquet files.
    """
    keys = (on,) if isinstance(on, str) else tuple(on)
    source_df = child_df if keys_from is None else keys_from
    hinted_parents = parent_df.hint("merge")
    if hot_keys := _find_hot_keys(source_df, [keys])[keys]:
        return _salted_join(child_df, hinted_parents, keys, how, hot_keys, source_df)
    return child_df.join(hinted_parents, list(keys), how)


def _salted_join(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Mapping[int, float],
    source_df: DataFrame,
) -> DataFrame:
    n_salts = math.ceil(
        max(hot_keys.values()) * _get_shuffle_partitions(child_df) * SALTS_PER_PARTITION
    )
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    row_id = next(
        (
            column
            for column in source_df.columns
            if column not in keys and column in child_df.columns
        ),
        keys[0],
    )
    child_salt = when(is_hot, pmod(F.hash(row_id), lit(n_salts))).otherwise(0)
    parent_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    # Equal keys have equal hashes only if they also have the same type.
    key_casts = {
        column: col(column).try_cast(dtype)
        for column, dtype in child_df.dtypes
        if column in keys
    }
    salted_parents = parent_df.withColumns(key_casts).withColumn("_salt", parent_salts)
    return (
        child_df.withColumn("_salt", child_salt)
        .join(salted_parents, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(
    df: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], dict[int, float]]:
    """For each set of key columns, map the hash of each hot key to its approximate share of the rows."""
    shares = {keys: {} for keys in key_sets}
    if key_sets and not is_broadcastable(df):
        hashes = df.select(
            *(xxhash64(*keys).alias(str(index)) for index, keys in enumerate(key_sets))
        )
        for row in heavy_hitters(
            hashes,
            hashes.columns,
            max(0.5 / _get_shuffle_partitions(df), MIN_HOT_KEY_SHARE),
        ).collect():
            shares[key_sets[int(row.column_name)]][row.key_value] = (
                row.approx_rows / row.n_rows
            )
    return shares


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a `left_semi` or `left_anti` join on `keys` using null-safe equality."""
    right_keys = right.selectExpr(*(f"`{key}` AS `_their_{key}`" for key in keys))
    return left.join(
        right_keys,
        expr(" AND ".join(f"`{key}` <=> `_their_{key}`" for key in keys)),
        how,
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `keys_df` on `keys` if `keys_df` can be broadcast; otherwise return `df` unchanged.

    This never shuffles `df`, so it is a cheap prefilter before an exact join or aggregation.
    """
    return (
        null_safe_filter_join(df, broadcast(keys_df), keys, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )
