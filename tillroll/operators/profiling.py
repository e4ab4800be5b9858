"""Exact data profiling for any table. Strings are compared exactly, and nulls are never counted as values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    least,
    lit,
    posexplode,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tillroll.functions.measures import to_cents, report_percent, integer_divide
from tillroll.functions.text import is_blank
from tillroll.operators.joins import join_parent
from tillroll.operators.ranking import with_report_position
from tillroll.operators.reshape import literal_rows, union_all
from tillroll.runtime.sizing import ensure_size_known


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Aggregate all columns in one pass, returning one row per `column_no` and `column_name`.

    `agg_templates` maps output names to SQL aggregate expressions, with `{0}` as the column placeholder.
    """
    array_exprs = (
        f"array({', '.join(template.format(f'`{column}`') for column in columns)}) AS {name}"
        for name, template in agg_templates.items()
    )
    return (
        df.selectExpr(*array_exprs)
        .select("*", posexplode(lit(list(columns))).alias("column_no", "column_name"))
        .selectExpr(
            "column_no",
            "column_name",
            *(f"{name}[column_no] AS {name}" for name in agg_templates),
        )
    )


def encode_cell(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Encode a column as a (bigint, string) pair so that columns of different types can be counted together.

    The unused element is null. Two values of a column have the same encoding if and only if they are equal.
    Integers, dates and decimals of up to 18 digits avoid the cost of a string cast.
    """
    data_type = df.schema[column].dataType
    value = col(f"`{column}`")
    if isinstance(data_type, DateType):
        value = unix_date(value)
    elif isinstance(data_type, DecimalType) and data_type.precision <= 18:
        value = value * 10**data_type.scale
    elif not isinstance(data_type, IntegralType):
        return lit(None).cast("bigint"), value.cast("string")
    return value.cast("bigint"), lit(None).cast("string")


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, including nulls, with `column_name`, a string `label_text` and `n_rows` = 1.

    Downstream reports sum `n_rows`, so they also accept the pre-aggregated output of `count_cells`.
    """
    text_df = df.selectExpr(
        *(f"string(`{column}`) AS `{column}`" for column in columns)
    )
    return text_df.unpivot([], list(columns), "column_name", "label_text").withColumn(
        "n_rows", lit(1)
    )


def count_cells(
    df: DataFrame, columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `unpivot_as_text` in one pass, for reuse across reports.

    Nulls, blanks and all values of `categorical_columns` get one row each. A column's remaining values are
    grouped under `other`, with their distinct count in `n_distinct`.
    """
    counts = (
        unpivot_as_text(df, columns)
        .groupBy("column_name", "label_text")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    text = col("label_text")
    keep_value = (
        col("column_name").isin(*categorical_columns) | text.isNull() | is_blank(text)
    )
    return (
        counts.groupBy(
            "column_name", when(keep_value, text).otherwise("other").alias("_shown")
        )
        .agg(F.sum("n_rows").alias("n_rows"), count(text).alias("n_distinct"))
        .withColumnRenamed("_shown", "label_text")
    )


def count_distinct_cells(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return `column_no` and `count` for each distinct non-null value, per column and `within` group.

    Columns of the same type are counted together to avoid casting values to strings.
    """
    dtypes = dict(df.dtypes)

    def count_for_type(dtype: str) -> DataFrame:
        column_indices = [
            column_no
            for column_no, column in enumerate(columns)
            if dtypes[column] == dtype
        ]
        columns_sql = ", ".join(
            f"`{columns[column_no]}`" for column_no in column_indices
        )
        return (
            df.selectExpr(
                *within, f"posexplode(array({columns_sql})) AS (_index, _value)"
            )
            .where("_value IS NOT NULL")
            .groupBy(*within, "_index", "_value")
            .count()
            .selectExpr(
                *within,
                f"array({', '.join(map(str, column_indices))})[_index] AS column_no",
                "count",
            )
        )

    return union_all(
        map(count_for_type, dict.fromkeys(dtypes[column] for column in columns))
    )


def count_non_null_and_distinct(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return `n_non_null` and the exact `n_distinct` per `column_no`. All-null columns are omitted."""
    return (
        count_distinct_cells(df, columns, within)
        .groupBy(*within, "column_no")
        .agg(expr("sum(count) AS n_non_null"), expr("count(*) AS n_distinct"))
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], order_by: str, cell_counts: DataFrame
) -> DataFrame:
    """Return each column's position, type, non-null, null and distinct counts, and an example value.

    The example comes from the first row by `order_by`. `cell_counts` is the output of `count_cells` for `df`.
    """
    dtypes = dict(df.dtypes)
    first_row = df.where(col(order_by) == df.agg(F.min(order_by)).scalar())
    examples = _aggregate_per_column(
        first_row, columns, {"example": "max(CAST({0} AS string))"}
    )
    counts = cell_counts.groupBy("column_name").agg(
        expr("sum(if(label_text IS NULL, 0, n_rows)) AS n_non_null"),
        expr("sum(if(label_text IS NULL, n_rows, 0)) AS n_null"),
        expr("sum(n_distinct) AS n_distinct"),
    )
    return (
        examples.join(counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            expr("column_no + 1 AS position"),
            get(lit([dtypes[column] for column in columns]), "column_no").alias(
                "column_type"
            ),
            *counts.columns[1:],
            "example",
        )
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute only the `n_non_null` and `n_null` counts of `column_profile`, without shuffling the input rows."""
    return _aggregate_per_column(
        df, columns, {"n_non_null": "count({0})", "n_null": "count(*) - count({0})"}
    )


def missing_values(counts: DataFrame) -> DataFrame:
    """Return `n_missing` and `pct_missing` per column with nulls, from `count_nulls` or `column_profile` output."""
    pct_missing = report_percent(
        col("n_null"), col("n_null") + col("n_non_null")
    ).alias("pct_missing")
    return counts.where("n_null > 0").select(
        "column_name", col("n_null").alias("n_missing"), pct_missing
    )


def blank_values(
    cells: DataFrame, columns: Sequence[str], checked_columns: Sequence[str]
) -> DataFrame:
    """Count empty and blank strings per column in `unpivot_as_text` output. `n_blank` includes `n_empty`.

    For `checked_columns`, `missing_or_blank` is the null count, or the blank count if there are no nulls.
    """
    text = col("label_text")
    counts = (
        cells.where(text.isNull() | is_blank(text))
        .groupBy("column_name")
        .agg(
            expr("sum(if(label_text = '', n_rows, 0)) AS n_empty"),
            expr("sum(if(label_text IS NULL, 0, n_rows)) AS n_blank"),
            expr("sum(if(label_text IS NULL, n_rows, 0)) AS n_null"),
        )
    )
    missing_or_blank = when(
        col("column_name").isin(*checked_columns),
        expr("if(n_null = 0, n_blank, n_null)"),
    )
    return (
        literal_rows(
            cells.sparkSession,
            ({"column_name": column} for column in columns),
            "column_name string",
        )
        .join(counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "n_empty",
            "n_blank",
            missing_or_blank.alias("missing_or_blank"),
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null values of string columns as `n_rows` per `column_name`, `label_text` and `within` group."""
    return (
        df.unpivot(list(within), list(columns), "column_name", "label_text")
        .where("label_text IS NOT NULL")
        .groupBy("column_name", "label_text", *within)
        .agg(count("*").alias("n_rows"))
    )


def value_frequencies(counts: DataFrame) -> DataFrame:
    """Add each column's cardinality (`n_values`) and a `position` by descending frequency to `value_counts` output."""
    counts = ensure_size_known(counts)
    cardinalities = counts.groupBy("column_name").agg(count("*").alias("n_values"))
    joined_df = join_parent(counts, ensure_size_known(cardinalities), "column_name")
    return with_report_position(
        joined_df, [desc("n_rows"), "label_text"], within=["column_name"]
    )


def group_size_distribution(df: DataFrame, key: str, counted: str) -> DataFrame:
    """Count the groups (`n_groups`) of each `size`, numbered by ascending size.

    A group's size is its number of non-null values in the `counted` column.
    """
    group_sizes = df.dropna(subset=key).groupBy(key).agg(count(counted).alias("size"))
    return with_report_position(
        group_sizes.groupBy("size").agg(count("*").alias("n_groups")), ["size"]
    )


def money_histogram(
    df: DataFrame, column: str, n_bins: int, weight: str = "1"
) -> DataFrame:
    """Count rows in `n_bins` equal-width bins between the minimum and maximum amount, including empty bins.

    Bins include `lower_edge` and exclude `upper_edge`, except the last, which includes both. Binning uses integer
    cents. A constant column gets a range of one currency unit around its value. Rows are weighted by `weight`.
    """
    amounts = df.selectExpr(column, f"{weight} AS _weight").dropna()
    min_amount, max_amount = amounts.agg(F.min(column), F.max(column)).first()
    if min_amount is None:
        return literal_rows(
            df.sparkSession,
            [],
            "bin int, lower_edge double, upper_edge double, n_rows bigint",
        )
    padding = Decimal("0.5") if min_amount == max_amount else 0
    min_cents = int((min_amount - padding) * 100)
    range_cents = int((max_amount - min_amount + 2 * padding) * 100)

    def get_bin_edge(index: Column) -> Column:
        return (index * range_cents + min_cents * n_bins) / (100 * n_bins)

    bin_index = least(
        integer_divide((to_cents(column) - min_cents) * n_bins, lit(range_cents)),
        lit(n_bins - 1),
    )
    counts = amounts.groupBy(bin_index.alias("id")).agg(F.sum("_weight").alias("count"))
    return (
        df.sparkSession.range(0, n_bins, 1, 1)
        .join(counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            get_bin_edge(col("id")).alias("lower_edge"),
            get_bin_edge(col("id") + 1).alias("upper_edge"),
            coalesce("count", lit(0)).alias("n_rows"),
        )
    )


def preview(df: DataFrame, order_by: str, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows by the unique column `order_by`, with `position` as the first column."""
    position = expr(f"row_number() OVER (ORDER BY `{order_by}`) AS position")
    return df.orderBy(order_by).limit(n_rows).select(position, "*")


def preview_table(df: DataFrame, order_by: str, n_rows: int) -> DataFrame:
    """Preview a wide stored table, first scanning only `order_by` to find a bound for row group pruning."""
    upper_bound = (
        df.select(order_by)
        .orderBy(order_by)
        .limit(n_rows)
        .agg(F.max(order_by))
        .scalar()
    )
    return preview(df.where(col(order_by) <= upper_bound), order_by, n_rows)
