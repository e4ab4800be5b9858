"""Helpers for unpivoting and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, stack


def melt(
    df: DataFrame,
    column_groups: Mapping[str, Sequence[Column | str]],
    aliases: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column group, with the `keep` columns, the group name and its values.

    Like `DataFrame.unpivot`, but with multiple value columns. `aliases` names the group column and the value columns.
    """
    stack_args = [
        value
        for name, values in column_groups.items()
        for value in (lit(name), *values)
    ]
    return df.select(*keep, stack(lit(len(column_groups)), *stack_args).alias(*aliases))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union the DataFrames, prepending a `tag_column` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{name!r} AS {tag_column}", "*") for name, df in dfs.items()
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals, such as report row labels, without the Python tasks of `createDataFrame`."""
    rows_array = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rows_array))
