"""Join-based merges of a batch into a target table: insert-if-absent and partial upsert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
)
from pyspark.sql.types import IntegralType

from tillroll.operators.joins import prefilter_by_keys
from tillroll.runtime.scratch import materialize_partitions
from tillroll.runtime.sizing import is_broadcastable, ensure_size_known

# Ids are compared in blocks of 2**12 consecutive values, so a billion consecutive ids span about 250,000 blocks.
ID_BLOCK_BITS = 12


def prune_to_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune `target` to the rows whose id or date `key` may occur in the batch, without shuffling `target`.

    This keeps the cost of a load from growing with history. A day's ids are far too many to broadcast, but they
    are clustered: their range is pushed down to the scan, and their blocks filter the remaining rows. No matching
    row is dropped, but false positives are possible, so the caller must follow with an exact join.
    """
    if is_broadcastable(target):
        return target
    key_col = col(key)
    block = (
        shiftright(key, ID_BLOCK_BITS)
        if isinstance(target.schema[key].dataType, IntegralType)
        else key_col
    )
    blocks = ensure_size_known(
        batch.groupBy(block.alias("_block")).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
    )
    low, high, has_null = blocks.agg(
        F.min("low"), F.max("high"), bool_or(isnull("_block"))
    ).first()
    in_range = target.where(
        key_col.between(lit(low), lit(high)) | (key_col.isNull() & lit(bool(has_null)))
    )
    return prefilter_by_keys(
        in_range.withColumn("_block", block), blocks, ["_block"]
    ).drop("_block")


def compute_key_bounds(
    batch: DataFrame, targets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """For each id column in `targets`, compute bounds to pass to `prune_to_batch_keys` in place of the batch.

    The minimum and maximum id of each block cover the same range and blocks as all ids, and one scan finds them for
    all columns. Small tables are never pruned, so they need no bounds.
    """
    bounds = dict.fromkeys(targets, batch)
    keys = [key for key, target in targets.items() if not is_broadcastable(target)]
    if len(keys) > 1:
        block_bounds = (
            batch.unpivot([], keys, "key_column", "id")
            .groupBy("key_column", shiftright("id", ID_BLOCK_BITS))
            .agg(array(F.min("id"), F.max("id")).alias("ends"))
            .select("key_column", explode(array_distinct("ends")).alias("id"))
        )
        for key, ids in materialize_partitions(
            block_bounds, "key_column", keys
        ).items():
            # A single partition is aggregated without a shuffle.
            bounds[key] = (ids.coalesce(1) if is_broadcastable(ids) else ids).toDF(key)
    return bounds


def filter_new_rows(
    batch: DataFrame, target: DataFrame, key: str, *, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `target`. `batch` must have one row per key.

    `keys_from` can be a DataFrame with the same keys as `batch` that is cheaper to scan.
    """
    existing_keys = prune_to_batch_keys(
        target.select(key), batch if keys_from is None else keys_from, key
    )
    return batch.join(existing_keys, key, "left_anti")


def insert_if_absent(
    target: DataFrame, batch: DataFrame, key: str, *, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return all target rows unchanged, plus the batch rows with new keys, which are flagged `is_new`."""
    inserted = filter_new_rows(batch, target, key, keys_from=keys_from)
    return target.withColumn("is_new", lit(False)).unionByName(
        inserted.withColumn("is_new", lit(True))
    )


def join_old_and_new(
    target: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on `key`, with the target row as the struct `old` and the batch row as `new`. A missing side is null."""

    def pack_struct(df: DataFrame, name: str) -> DataFrame:
        struct_fields = ", ".join(
            f"`{column}`" for column in df.columns if column != key
        )
        return df.select(key, expr(f"struct({struct_fields}) AS {name}"))

    return pack_struct(target, "old").join(pack_struct(batch, "new"), key, how)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    update_columns: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Insert batch rows with new keys; for existing keys, overwrite only `update_columns`, even with nulls.

    The added `action` column is `inserted`, `updated` (a value changed) or `unchanged`. If `how` is `right`, only
    the keys in the batch are returned.
    """

    def build_merge_expr(column: str) -> str:
        # Null-check the row rather than the value, so that a null in the batch overwrites the target value.
        preferred, fallback = (
            ("new", "old") if column in update_columns else ("old", "new")
        )
        return f"if({preferred} IS NULL, {fallback}.`{column}`, {preferred}.`{column}`) AS `{column}`"

    is_unchanged = " AND ".join(
        f"old.`{column}` <=> new.`{column}`" for column in update_columns
    )
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    merge_exprs = (
        build_merge_expr(column) for column in target.columns if column != key
    )
    return join_old_and_new(target, batch, key, how).selectExpr(
        f"`{key}`", *merge_exprs, f"{action} AS action"
    )
