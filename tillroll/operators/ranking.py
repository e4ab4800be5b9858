"""Row numbers and running totals over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tillroll.runtime.scratch import materialize
from tillroll.runtime.sizing import is_broadcastable, ensure_size_known

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, order_by: Order, within: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a running total of each of `values`, including the current row, ordered by `order_by` within each group.

    `order_by` must have no ties, and neither the values nor the `within` columns may be null.

    A window processes a whole group in one task, so it is applied directly only to inputs known to be small.
    Larger inputs are range-partitioned and summed in parallel, then each partition is offset by the totals of the
    preceding ones. The partitions are materialized first because their boundaries come from a random sample.
    """
    df = ensure_size_known(df)
    if is_broadcastable(df):
        return _with_window_sums(df, within, order_by, values)

    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*within, "_range"]
    sums = partitioned_df.groupBy(*keys).agg(
        *(F.sum(value).alias(f"_sum_{name}") for name, value in values.items())
    )
    offsets = _with_window_sums(
        sums, within, ["_range"], {name: col(f"_sum_{name}") for name in values}
    ).select(
        *keys,
        *(
            (col(name) - col(f"_sum_{name}")).alias(f"_before_{name}")
            for name in values
        ),
    )
    return _with_window_sums(
        partitioned_df.join(offsets, keys), keys, order_by, values
    ).select(
        *df.columns,
        *((col(name) + col(f"_before_{name}")).alias(name) for name in values),
    )


def with_position(
    df: DataFrame, order_by: Order, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Number the rows of each group from 1 by `order_by`, like `row_number` but for groups of any size."""
    return with_running_totals(df, order_by, within, **{name: lit(1)})


def with_report_position(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `position` in the report as a 32-bit integer."""
    return with_position(df, order_by, within).withColumn(
        "position", col("position").cast("int")
    )


def _with_window_sums(
    df: DataFrame, within: Sequence[str], order_by: Order, values: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )
