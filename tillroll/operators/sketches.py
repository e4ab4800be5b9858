"""Single-pass approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

# 2**14 HyperLogLog registers give a relative standard error of about 0.8%.
REGISTER_BITS = 14

# With this many counters, the error of a frequent-items sketch is below 0.03% of the row count.
TRACKED_ITEMS = 10_000

# At this accuracy, the rank error of a quantile summary is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

# Per-task sketches are first merged into this many groups, since a single task cannot merge a million of them.
N_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values of an integer column into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, REGISTER_BITS)


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, the exact `n_non_null` and the estimated `approx_distinct` for columns of any type."""
    hashes = df.selectExpr(
        *(
            f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
            for name in columns
        )
    )
    return (
        _build_partial_sketches(hashes, f"hll_sketch_agg({{}}, {REGISTER_BITS})")
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_non_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Find the values estimated to account for at least `min_share` of their column's non-null rows.

    The columns must have the same type. Returns `column_name`, `key_value`, the column's exact non-null count
    `n_rows`, and the value's estimated count `approx_rows`.
    """
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {math.ceil(1 / min_share) + 1})"
    return (
        _build_partial_sketches(
            df.select(*columns), f"approx_top_k_accumulate({{}}, {TRACKED_ITEMS})"
        )
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n_rows"), expr(top_k_sql).alias("top"))
        .select(
            "column_name", "n_rows", inline("top").alias("key_value", "approx_rows")
        )
        .where(f"key_value IS NOT NULL AND approx_rows >= n_rows * {min_share}D")
        .select("column_name", "key_value", "n_rows", "approx_rows")
    )


def approx_percentiles(
    df: DataFrame, group_by: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of `column`, returning its `value` and the exact `n_rows` per group and `percentile`."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        df.dropna(subset=[group_by, column])
        .groupBy(group_by)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(column, fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    percentile_values = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "percentile", "value"
    )
    return summaries.select(group_by, "n_rows", percentile_values).select(
        group_by, "percentile", "n_rows", "value"
    )


def _build_partial_sketches(df: DataFrame, agg_template: str) -> DataFrame:
    """Build a `sketch` and a non-null count (`n_rows`) per `column_name` and group of partitions.

    `agg_template` is a SQL aggregate expression with `{}` as the column placeholder.
    """
    grouped_df = df.withColumn("_group", spark_partition_id() % N_MERGE_GROUPS)
    # Add an all-null row so that even an empty table has one group. Nulls do not affect the sketches.
    padded_df = grouped_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).toDF("_group"), allowMissingColumns=True
    )
    partials = padded_df.groupBy("_group").agg(
        *(
            expr(
                f"struct(count(`{name}`) AS n_rows, {agg_template.format(f'`{name}`')} AS sketch) AS `{name}`"
            )
            for name in df.columns
        )
    )
    return partials.unpivot([], df.columns, "column_name", "partial").select(
        "column_name", "partial.*"
    )
