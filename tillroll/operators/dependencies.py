"""Functional dependency checks: whether rows with the same key agree on their other columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tillroll.operators.joins import join_parent
from tillroll.operators.profiling import encode_cell
from tillroll.operators.reshape import literal_rows, union_all, union_tagged
from tillroll.runtime.scratch import (
    materialize,
    materialize_partitions,
    releasing_shuffles,
)
from tillroll.runtime.sizing import is_broadcastable, materialize_sparse

# Keys with more rows than this are aggregated across many tasks. This affects parallelism, never the result.
MAX_GATHERED_ROWS = 10_000

_REPEATS_SCHEMA = "key_column string, column_name string, n_repeats bigint, n_broken_keys bigint, n_rows_off bigint"


@dataclass(frozen=True)
class _KeyFilter:
    """A filter for rows whose `key` is in `listed` or, if `is_listed` is false, is non-null and not in `listed`.

    `n_rows` is an upper bound on the number of matching rows.
    """

    key: str
    n_rows: int
    listed: DataFrame
    is_listed: bool = True


def find_inconsistent_keys(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the keys with conflicting values in any attribute, with distinct counts as `n_<attribute>`."""
    # Deduplicate first, because multiple distinct aggregations expand every input row.
    distinct_rows = df.select(key, *attributes).dropna(subset=key).distinct()
    counts = distinct_rows.groupBy(key).agg(
        *(count_distinct(column).alias(f"n_{column}") for column in attributes)
    )
    return counts.where(" OR ".join(f"`n_{column}` > 1" for column in attributes))


def measure_key_dependencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Measure how well each key determines each other column, over the `n_rows` rows where both are non-null.

    Of `n_keys` distinct key values, `n_broken_keys` map to multiple values. `n_rows_off` is the number of rows
    that would have to change for the dependency to hold.
    """
    all_columns = list(dict.fromkeys([*columns, *keys]))
    with releasing_shuffles(df.sparkSession):
        null_patterns, duplicate_keys = _count_patterns_and_duplicate_keys(
            df, keys, all_columns
        )
        (n_rows,) = null_patterns.selectExpr("ifnull(sum(count), 0)").first()
        duplicate_stats = _compute_duplicate_stats(
            df, n_rows, duplicate_keys, all_columns
        )
    return (
        _count_non_null_pairs(null_patterns, keys, columns)
        .join(duplicate_stats, ["key_column", "column_name"], "left")
        .fillna(0)
        .selectExpr(
            "key_column",
            "column_name",
            "n_rows",
            "n_rows - n_repeats AS n_keys",
            "n_broken_keys",
            "n_rows_off",
            "n_broken_keys = 0 AS holds",
        )
    )


def _count_patterns_and_duplicate_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Count rows per non-null pattern (`filled`) and per duplicated `_key` of each key column, in one scan."""
    non_null_flags = array(*(col(f"`{column}`").isNotNull() for column in columns))
    aliases = {key: f"key_{index}" for index, key in enumerate(keys)}
    group_columns = ["filled", *aliases.values()]
    counts = (
        df.select(non_null_flags, *(_to_sortable(df, key) for key in aliases))
        .toDF(*group_columns)
        .groupingSets([[column] for column in group_columns], *group_columns)
        .count()
        .where("count > 1 OR filled IS NOT NULL")
        .withColumn(
            "part",
            coalesce(
                *(when(isnotnull(column), lit(column)) for column in group_columns)
            ),
        )
    )
    partitions = materialize_partitions(counts.hint("rebalance"), "part", group_columns)
    flags_struct = struct(
        *(col("filled")[index].alias(column) for index, column in enumerate(columns))
    )
    duplicate_keys = {
        key: partitions[alias].selectExpr(f"{alias} AS _key", "count")
        for key, alias in aliases.items()
    }
    return (
        partitions["filled"].select(flags_struct.alias("filled"), "count"),
        duplicate_keys,
    )


def _count_non_null_pairs(
    null_patterns: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each `key_column` and other `column_name`, count the rows where both are non-null as `n_rows`."""
    pairs = (
        f"struct('{key}' AS key_column, '{column}' AS column_name, "
        f"sum(if(filled.`{key}` AND filled.`{column}`, count, 0)) AS n_rows)"
        for key in keys
        for column in columns
        if key != column
    )
    return null_patterns.selectExpr(f"array({', '.join(pairs)}) AS pairs").select(
        inline("pairs")
    )


def _compute_duplicate_stats(
    df: DataFrame,
    n_rows: int,
    duplicate_keys: Mapping[str, DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Compute duplicate-key statistics per key column and column. `n_repeats` counts rows after each key's first."""
    is_hot = col("count") > MAX_GATHERED_ROWS
    hot_keys = {
        key: materialize_sparse(counts.where(is_hot))
        for key, counts in duplicate_keys.items()
    }
    broadcastable = {
        key: counts
        for key, counts in duplicate_keys.items()
        if is_broadcastable(counts)
    }
    key_counts = union_tagged(
        {
            key: counts.select("count")
            for key, counts in (hot_keys | broadcastable).items()
        },
        "key_column",
    )
    row_totals = key_counts.groupBy("key_column").agg(
        F.sum("count"), F.sum(when(is_hot, col("count")).otherwise(0))
    )
    n_duplicated, n_hot = Counter(), Counter()
    for key, *totals in row_totals.collect():
        n_duplicated[key], n_hot[key] = totals

    collected_filters, distributed_filters = [], []
    for key in duplicate_keys:
        n_non_hot = n_duplicated[key] - n_hot[key]
        if key in broadcastable and n_non_hot * len(columns) <= n_rows:
            # With no more cells than the table has rows, skip the separate scan and process them with the hot keys.
            distributed_filters.append(
                _KeyFilter(key, n_duplicated[key], broadcastable[key])
            )
            continue
        distributed_filters.append(_KeyFilter(key, n_hot[key], hot_keys[key]))
        # Unique keys cannot violate a dependency, so drop them before the shuffle if the duplicates can be broadcast.
        if key in broadcastable:
            collected_filters.append(
                _KeyFilter(key, n_non_hot, broadcastable[key].where(~is_hot))
            )
        else:
            collected_filters.append(
                _KeyFilter(key, n_rows - n_hot[key], hot_keys[key], is_listed=False)
            )

    results = [
        materialize(_compute_batch_duplicate_stats(df, batch, columns, count_values))
        for key_filters, count_values in (
            (collected_filters, _count_values_collected),
            (distributed_filters, _count_values_distributed),
        )
        for batch in _batch_key_filters(key_filters, n_rows)
    ]
    if not results:
        return literal_rows(df.sparkSession, [], _REPEATS_SCHEMA)
    sums = (
        F.sum(name).alias(name) for name in ("n_repeats", "n_broken_keys", "n_rows_off")
    )
    return union_all(results).groupBy("key_column", "column_name").agg(*sums)


def _batch_key_filters(
    key_filters: Sequence[_KeyFilter], n_rows: int
) -> list[list[_KeyFilter]]:
    """Group the non-empty filters into batches that share one scan and one key type.

    A batch selects at most the table's `n_rows`, so neither tasks nor the disk hold more than one copy of the table.
    """

    def estimate_rows(key_filter: _KeyFilter) -> int:
        # A key list too large to broadcast forces a shuffle of all rows.
        return key_filter.n_rows if is_broadcastable(key_filter.listed) else n_rows

    batches, open_batches = [], {}
    for key_filter in sorted(
        (key_filter for key_filter in key_filters if key_filter.n_rows),
        key=estimate_rows,
    ):
        key_type = key_filter.listed.schema["_key"].dataType
        if (
            key_type not in open_batches
            or sum(map(estimate_rows, [*open_batches[key_type], key_filter])) > n_rows
        ):
            open_batches[key_type] = []
            batches.append(open_batches[key_type])
        open_batches[key_type].append(key_filter)
    return batches


def _compute_batch_duplicate_stats(
    df: DataFrame,
    batch: Sequence[_KeyFilter],
    columns: Sequence[str],
    count_values: Callable[..., DataFrame],
) -> DataFrame:
    """Compute the `_compute_duplicate_stats` metrics for one batch of key filters in a single scan."""
    cells = {column: f"_cell_{index}" for index, column in enumerate(columns)}
    sortable = df.select(
        *(_to_sortable(df, column).alias(cell) for column, cell in cells.items())
    )
    keyed = _apply_key_filters(
        sortable, {cells[key_filter.key]: key_filter for key_filter in batch}
    )
    keys = [key_filter.key for key_filter in batch]
    # A single key column needs neither an index nor a comparison with itself.
    by, key_no = (["key_no"], col("key_no")) if len(keys) > 1 else ([], lit(0))
    value_columns = [column for column in columns if keys != [column]]
    totals = (
        count_values(keyed, by, [cells[column] for column in value_columns])
        .groupBy(*by, "pos")
        .agg(
            expr("sum(n_rows - 1) AS n_repeats"),
            expr("count_if(n_usual < n_rows) AS n_broken_keys"),
            expr("sum(n_rows - n_usual) AS n_rows_off"),
        )
    )
    labels = {
        "key_column": get(lit(keys), key_no),
        "column_name": get(lit(value_columns), "pos"),
    }
    return totals.withColumns(labels).drop(*by, "pos")


def _apply_key_filters(
    df: DataFrame, key_filters: Mapping[str, _KeyFilter]
) -> DataFrame:
    """Return each row once per matching filter, with the filter's index as `key_no` and the key value as `_key`."""
    flagged = df.dropna("all", subset=list(key_filters))
    keys = []
    for column, key_filter in key_filters.items():
        listed_keys = key_filter.listed.selectExpr(
            f"_key AS {column}", f"true AS {column}_listed"
        )
        flagged = join_parent(flagged, listed_keys, column, "left")
        keys.append(
            when(isnotnull(f"{column}_listed") == key_filter.is_listed, col(column))
        )
    exploded = flagged.select(
        *df.columns, posexplode(array(*keys)).alias("key_no", "_key")
    )
    return exploded.where("_key IS NOT NULL")


def _to_sortable(df: DataFrame, column: str) -> Column:
    """Return the column in a sortable type: integers, decimals and dates unchanged, anything else cast to string."""
    dtype = df.schema[column].dataType
    value = col(f"`{column}`")
    return (
        value
        if isinstance(dtype, (IntegralType, DecimalType, DateType))
        else value.cast("string")
    )


def _count_values_collected(
    keyed: DataFrame, by: Sequence[str], cells: Sequence[str]
) -> DataFrame:
    """Count non-null values (`n_rows`) and occurrences of the mode (`n_usual`) per key, `by` and cell index `pos`.

    Rows are shuffled whole, because one row per cell would take many times the space. Each key's values are sorted
    in one task, so the mode is the longest run of equal values.
    """

    def count_values(column: str) -> Column:
        merge_lambda = (
            f"(best, at) -> if({column}[at] = {column}[at - best], best + 1, best)"
        )
        longest_run = f"aggregate(sequence(1, size({column}) - 1), 1, {merge_lambda})"
        mode_count = f"if(get({column}, 0) <=> try_element_at({column}, -1), size({column}), {longest_run})"
        return expr(f"struct(size({column}) AS n_rows, {mode_count} AS n_usual)")

    sorted_lists = (sort_array(collect_list(cell)).alias(cell) for cell in cells)
    # Repartition first: partial lists built before the shuffle would be larger than the rows they contain.
    grouped = keyed.repartition("_key").groupBy("_key", *by).agg(*sorted_lists)
    counts = grouped.select(*by, array(*map(count_values, cells)).alias("tallies"))
    return (
        counts.select(*by, posexplode_outer("tallies"))
        .select(*by, "pos", "col.*")
        .where("n_rows > 0")
    )


def _count_values_distributed(
    keyed: DataFrame, by: Sequence[str], cells: Sequence[str]
) -> DataFrame:
    """Like `_count_values_collected`, but skew-safe: count values across the cluster, then combine counts per key."""
    encoded_cells = (encode_cell(keyed, cell) for cell in cells)
    values = array(
        *(
            struct(number.alias("number"), text.alias("text"))
            for number, text in encoded_cells
        )
    )
    return (
        keyed.select("_key", *by, posexplode(values))
        .select("_key", *by, "pos", "col.*")
        .dropna("all", subset=["number", "text"])
        .groupBy("_key", *by, "pos", "number", "text")
        .count()
        .groupBy("_key", *by, "pos")
        .agg(F.sum("count").alias("n_rows"), F.max("count").alias("n_usual"))
        .drop("_key")
    )
