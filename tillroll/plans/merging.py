"""Jobs that preview a load by merging the export into one table at a time, without validation.

Each writes the merged table, with its audit columns, as a new Parquet dataset at `target`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.scratch import save
from tillroll.sources.tables import read_export
from tillroll.warehouse import single_table
from tillroll.warehouse.catalog import open_warehouse


def merge_lookups(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new labels in order of first appearance, leaving existing keys unchanged."""
    return save(
        single_table.merged_lookups(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )


def merge_channels(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert new channels with their first campaign, and count the rows with a conflicting campaign."""
    return save(
        single_table.merged_channels(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert new customers, and update existing ones with their latest names and email."""
    return save(
        single_table.merge_customers(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )


def merge_products(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert new products. Existing products keep their prices and labels."""
    return save(
        single_table.merged_products(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )


def merge_sales(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert new sales. A duplicate sale id keeps its first date, customer and channel."""
    return save(
        single_table.merged_sales(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )


def merge_sale_items(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert the first export row for each new item, and count the skipped rows."""
    return save(
        single_table.merge_items(
            open_warehouse(spark, data_dir), read_export(spark, data_dir)
        ),
        target,
    )
