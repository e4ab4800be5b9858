"""Deterministic deduplication: keep the first row per key by column order rather than physical order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def get_first_rows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the `columns` of each key's first row by `order_by`, plus any `aggregates` over all of its rows.

    All `columns` come from that same row, including nulls; `dropDuplicates` would keep an arbitrary row.
    Partial aggregation shuffles only one row per key and task, even for hot keys.
    """
    struct_fields = ", ".join(
        f"`{column}`" for column in dict.fromkeys([*order_by, *columns])
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys).agg(
        expr(f"min(struct({struct_fields})) AS _first"), *extra_aggs
    )
    return grouped.select(
        *keys,
        *(expr(f"_first.`{column}` AS `{column}`") for column in columns),
        *aggregates,
    )
