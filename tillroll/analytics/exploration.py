"""The exploratory analysis of the flat export: the general profiling operators, applied to its columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, expr, lit

from tillroll.functions.measures import is_discounted, report_ratio
from tillroll.model import (
    CATEGORICAL_COLUMNS,
    CONTACT_COLUMNS,
    CUSTOMERS,
    EXPORT_COLUMNS,
    MONEY_TYPE,
    PRODUCTS,
)
from tillroll.operators import profiling
from tillroll.operators.dependencies import find_inconsistent_keys
from tillroll.operators.ranking import with_report_position
from tillroll.runtime.scratch import materialize
from tillroll.runtime.session import run_concurrently
from tillroll.runtime.sizing import materialize_sparse, repartition_if_small
from tillroll.warehouse.offers import PROFILE_COLUMNS, filter_dated_rows

N_PRICE_BINS = 30

# Contact details and sale totals are often left out, so they are watched for nulls as well as for blanks.
_MONITORED_COLUMNS = (*CONTACT_COLUMNS, "total_amount")
_CHART_COLUMNS = ("category", "country", "channel", "age_range")


def column_profile(export: DataFrame, tally: DataFrame | None = None) -> DataFrame:
    """Each column's type, its filled, null and distinct counts, and its value in the file's first row."""
    return profiling.column_profile(
        export,
        EXPORT_COLUMNS,
        "line_no",
        _count_cell_values(export) if tally is None else tally,
    )


def missing_values(export: DataFrame) -> DataFrame:
    """The columns that have nulls, with their number and percentage."""
    return profiling.missing_values(profiling.count_nulls(export, EXPORT_COLUMNS))


def blank_values(export: DataFrame) -> DataFrame:
    """Empty and blank text per column."""
    examined = [
        name
        for name, kind in export.dtypes
        if kind == "string" or name in _MONITORED_COLUMNS
    ]
    return profiling.blank_values(
        profiling.unpivot_as_text(export, examined), EXPORT_COLUMNS, _MONITORED_COLUMNS
    )


def basket_sizes(export: DataFrame) -> DataFrame:
    """Sales by their number of lines, whatever the quantities."""
    return profiling.group_size_distribution(export, "sale_id", counted="item_id").toDF(
        "n_items", "n_sales", "position"
    )


def inconsistent_products(export: DataFrame) -> DataFrame:
    """The products whose rows disagree on a name, label or price."""
    return find_inconsistent_keys(export, PRODUCTS.key, PRODUCTS.attributes)


def inconsistent_customers(export: DataFrame) -> DataFrame:
    """The customers whose rows disagree. Names and email are expected to change, so they are not examined."""
    return find_inconsistent_keys(export, CUSTOMERS.key, PROFILE_COLUMNS)


def label_frequencies(export: DataFrame) -> DataFrame:
    """The values of the nine categorical columns, most frequent first."""
    return profiling.value_frequencies(
        profiling.value_counts(export, CATEGORICAL_COLUMNS)
    )


def discount_frequencies(export: DataFrame) -> DataFrame:
    """The percentages as the shop wrote them, unparsed, with the rows among them that really have a discount."""
    counts = (
        export.where("discount_percent IS NOT NULL")
        .groupBy("discount_percent")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(is_discounted()).alias("n_discounted"),
        )
    )
    return with_report_position(counts, [desc("n_rows"), "discount_percent"])


def line_breakdowns(export: DataFrame) -> DataFrame:
    """Lines per category, country and channel, tallest bar first, and per age band in the bands' own order."""
    return _with_chart_position(profiling.value_counts(export, _CHART_COLUMNS))


def _with_chart_position(counts: DataFrame) -> DataFrame:
    height = expr("if(column_name = 'age_range', 0, n_rows)")
    return with_report_position(
        counts, [height.desc(), "label_text"], within=["column_name"]
    )


def price_histogram(export: DataFrame) -> DataFrame:
    """The prices before discount, in bins of equal width."""
    return profiling.money_histogram(export, "original_price", N_PRICE_BINS)


def daily_sales(export: DataFrame) -> DataFrame:
    """The distinct sales of each day that has rows, in date order."""
    days = (
        filter_dated_rows(export)
        .groupBy("sale_date")
        .agg(count_distinct("sale_id").alias("n_sales"))
    )
    return with_report_position(days, ["sale_date"])


def build_reports(export: DataFrame) -> dict[str, DataFrame]:
    """Every report by its name. The six that follow from the counts of single cells share one pass for those."""
    tally = materialize_sparse(_count_cell_values(export))

    def counts_of(*columns: str) -> DataFrame:
        return (
            tally.where(col("column_name").isin(*columns)).dropna().drop("n_distinct")
        )

    profile = materialize(column_profile(export, tally))
    prices = counts_of("original_price").withColumn(
        "price", col("label_text").try_cast(MONEY_TYPE)
    )
    makers = {
        "column_profile": lambda: profile,
        "missing_values": lambda: profiling.missing_values(profile),
        "blank_values": lambda: profiling.blank_values(
            tally, EXPORT_COLUMNS, _MONITORED_COLUMNS
        ),
        "label_frequencies": lambda: profiling.value_frequencies(
            counts_of(*CATEGORICAL_COLUMNS)
        ),
        "line_breakdowns": lambda: _with_chart_position(counts_of(*_CHART_COLUMNS)),
        "price_histogram": lambda: profiling.money_histogram(
            prices, "price", N_PRICE_BINS, weight="n_rows"
        ),
    }
    for report in (
        basket_sizes,
        inconsistent_products,
        inconsistent_customers,
        discount_frequencies,
        daily_sales,
    ):
        makers[report.__name__] = partial(report, export)
    return dict(
        zip(
            makers,
            run_concurrently(export.sparkSession, lambda make: make(), makers.values()),
        )
    )


def _count_cell_values(export: DataFrame) -> DataFrame:
    return profiling.count_cells(
        repartition_if_small(export, "line_no"),
        EXPORT_COLUMNS,
        [*CATEGORICAL_COLUMNS, "original_price"],
    )


def summarize_reports(export: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """The analysis in one row. All that needs a shuffle is taken from the finished `all_reports`."""
    distinct = reports["column_profile"].selectExpr(
        "map_from_entries(collect_list(struct(column_name, n_distinct)))"
    )
    figures = export.agg(
        F.count("*").alias("n_rows"),
        count_if(is_discounted()).alias("n_discounted"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ).withColumn("n_distinct", distinct.scalar())

    def n_distinct(column: str) -> Column:
        return col("n_distinct")[column]

    def length_of(report: str) -> Column:
        return reports[report].agg(F.count("*")).scalar()

    def ratio(count: Column, per: Column) -> Column:
        return report_ratio(count, per).cast("decimal(20,1)")

    n_rows = col("n_rows")
    return figures.select(
        n_rows,
        lit(len(EXPORT_COLUMNS)).alias("n_columns"),
        n_distinct("item_id").alias("n_items"),
        n_distinct("sale_id").alias("n_sales"),
        n_distinct("product_id").alias("n_products"),
        n_distinct("customer_id").alias("n_customers"),
        n_distinct("channel").alias("n_channels"),
        ratio(n_rows, n_distinct("sale_id")).alias("items_per_sale"),
        ratio(n_rows, n_distinct("customer_id")).alias("rows_per_customer"),
        ratio(n_rows, n_distinct("product_id")).alias("rows_per_product"),
        length_of("missing_values").cast("int").alias("columns_with_nulls"),
        length_of("inconsistent_products").alias("inconsistent_products"),
        length_of("inconsistent_customers").alias("inconsistent_customers"),
        "n_discounted",
        ratio(col("n_discounted") * 100, n_rows).alias("discounted_pct"),
        "first_date",
        "last_date",
        n_distinct("sale_date").alias("n_days"),
    )
