"""Jobs that profile the raw export, including duplicate, undated and invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import exploration
from tillroll.functions.measures import is_discounted
from tillroll.model import EXPORT_COLUMNS
from tillroll.operators import dependencies, profiling, sketches
from tillroll.sources.store import Replace, TableStore
from tillroll.sources.tables import read_export


def profile_export(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish all profiling reports to `target` in a single commit, and return their summary metrics."""
    export = read_export(spark, data_dir)
    reports = {
        name: Replace(report)
        for name, report in exploration.build_reports(export).items()
    }
    return exploration.summarize_reports(
        export, TableStore(spark, target).latest().commit(reports)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export column's type, non-null, null and exact distinct counts, and its value in the first row."""
    return exploration.column_profile(read_export(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each export column that contains nulls."""
    return exploration.missing_values(read_export(spark, data_dir))


def blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty and whitespace-only strings in each export column."""
    return exploration.blank_values(read_export(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's sales by number of line items."""
    return exploration.basket_sizes(read_export(spark, data_dir))


def product_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with conflicting names, labels or prices across rows."""
    return exploration.inconsistent_products(read_export(spark, data_dir))


def customer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers with conflicting gender, age band, signup date or country values across rows."""
    return exploration.inconsistent_customers(read_export(spark, data_dir))


def key_dependencies(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = (
        "item_id",
        "sale_id",
        "customer_id",
        "product_id",
        "channel",
    ),
) -> DataFrame:
    """Measure each column's functional dependency on each key, to check the assumptions behind normalization."""
    return dependencies.measure_key_dependencies(
        read_export(spark, data_dir), keys, EXPORT_COLUMNS
    )


def domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of the nine categorical columns, most frequent first."""
    return exploration.label_frequencies(read_export(spark, data_dir))


def discounted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with a positive discount, regardless of the source's discount flag."""
    return (
        read_export(spark, data_dir)
        .where(is_discounted())
        .select(
            "line_no",
            "item_id",
            "sale_id",
            "sale_date",
            "product_id",
            "quantity",
            "original_price",
            "discount_applied",
            "discount_percent",
        )
    )


def discount_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each raw discount percentage, and how many of them are actually discounted."""
    return exploration.discount_frequencies(read_export(spark, data_dir))


def line_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items by category, country, channel and age band, in bar chart order."""
    return exploration.line_breakdowns(read_export(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of original prices with 30 equal-width bins."""
    return exploration.price_histogram(read_export(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's distinct sales per day."""
    return exploration.daily_sales(read_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, *, n_rows: int = 5) -> DataFrame:
    """Return the first rows of the export in file order."""
    return profiling.preview_table(read_export(spark, data_dir), "line_no", n_rows)


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each export column's distinct count in one pass, without shuffling the input rows."""
    return sketches.approx_cardinalities(read_export(spark, data_dir), EXPORT_COLUMNS)


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the original price in each category."""
    quantiles = sketches.approx_percentiles(
        read_export(spark, data_dir), "category", "original_price", percentiles
    )
    return quantiles.withColumnRenamed("value", "price")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0075
) -> DataFrame:
    """Find the customer, product and sale keys that are frequent enough to cause data skew in a load.

    The default `min_share` leaves a wide margin for sketch error, so every key with 1% of the rows is reported.
    """
    return sketches.heavy_hitters(
        read_export(spark, data_dir),
        ["customer_id", "product_id", "sale_id"],
        min_share,
    )
