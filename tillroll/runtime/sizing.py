"""Size checks for choosing between small-input and large-input query plans.

Every broadcast and single-partition window in the library is guarded by `is_broadcastable`. Setting
`spark.sql.autoBroadcastJoinThreshold` to -1 therefore forces the large-input plans everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tillroll.runtime.scratch import materialize


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def _iter_input_sizes(df: DataFrame) -> Iterator[tuple[int, float]]:
    """Yield each input table's size in bytes and the ratio of the DataFrame's row width to that table's."""
    plan = df._jdf.queryExecution().analyzed()
    scans = plan.collectLeaves()
    row_width = plan.schema().defaultSize()
    for scan in map(scans.apply, range(scans.size())):
        yield int(scan.computeStats().sizeInBytes()), row_width / max(
            scan.schema().defaultSize(), 1
        )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size from file metadata. Sources of unknown size are treated as very large."""
    return sum(n_bytes for n_bytes, _ in _iter_input_sizes(df))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all that the frame reads, widened to its own columns, fits `spark.sql.autoBroadcastJoinThreshold`.

    This bounds the frame itself as long as it filters, aggregates or looks up rows. Materialize a frame that
    multiplies its rows before asking.
    """
    upper_bound = sum(
        n_bytes * max(width_ratio, 1) for n_bytes, width_ratio in _iter_input_sizes(df)
    )
    return upper_bound <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def ensure_size_known(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame so `is_broadcastable` sees its actual size, unless it is already broadcastable."""
    return df if is_broadcastable(df) else materialize(df)


def materialize_sparse(df: DataFrame) -> DataFrame:
    """Materialize the result of a selective filter, rebalancing large inputs to avoid one small file per task."""
    return materialize(df if is_broadcastable(df) else df.hint("rebalance"))


def repartition_if_small(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a small input, which may be a single row group, across all cores before expensive per-row work.

    Larger inputs already have many splits and are not shuffled.
    """
    if estimate_input_bytes(df) > _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if len(df.inputFiles()) >= parallelism
        else df.repartition(parallelism, partition_column)
    )


def write_partitioned(df: DataFrame, partition_column: str, target: str) -> None:
    """Write a new Parquet table partitioned by `partition_column`, using all cores and keeping the file count low.

    Large inputs are rebalanced, which splits skewed partitions across tasks. Small inputs are repartitioned
    instead, because rebalancing would coalesce them into a single task that writes every partition sequentially.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = (
        df.repartition(parallelism, partition_column)
        if is_broadcastable(df)
        else df.hint("rebalance", partition_column)
    )
    repartitioned_df.write.partitionBy(partition_column).parquet(target)
