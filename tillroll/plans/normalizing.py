"""Jobs that split the flat export into normalized tables, without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.model import CUSTOMERS, PRODUCTS, SALES, Table
from tillroll.operators.ranking import with_report_position
from tillroll.runtime.scratch import scratch_path
from tillroll.sources.store import Replace, TableStore
from tillroll.sources.tables import read_export
from tillroll.warehouse.catalog import open_warehouse
from tillroll.warehouse.day_sets import count_daily_dataset_rows, write_daily_datasets
from tillroll.warehouse.labels import get_label_ids, read_stored_labels, with_label_ids
from tillroll.warehouse.offers import (
    get_daily_candidates,
    filter_dated_rows,
    get_label_candidates,
)
from tillroll.warehouse.third_normal_form import (
    get_incomplete_rows,
    denormalize_tables,
    normalize_export,
)


def split_days(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a dataset of daily candidate rows for each of the eleven tables, and count the rows written per day."""
    return count_daily_dataset_rows(
        write_daily_datasets(
            read_export(spark, data_dir), target or scratch_path(spark, "day-sets")
        )
    )


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's distinct labels and channel-campaign pairs in order of first appearance."""
    candidates = with_report_position(
        get_label_candidates(read_export(spark, data_dir)),
        ["line_no"],
        within=["sale_date", "lookup_name"],
    )
    return candidates.selectExpr(
        "sale_date",
        "lookup_name",
        "position",
        "label_text",
        "campaign_name",
        "line_no AS first_line_no",
    )


def _resolve_daily_candidates(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Return the first row per day and key with labels mapped to stored ids; `resolved` is false if a lookup fails."""
    label_ids = get_label_ids(
        read_stored_labels(open_warehouse(spark, data_dir), table.label_parents)
    )
    candidates = get_daily_candidates(
        filter_dated_rows(read_export(spark, data_dir), table.key), table
    )
    resolved_sql = " AND ".join(
        f"{parent.key} IS NOT NULL" for parent in table.label_parents
    )
    value_columns = [column for column in table.columns[1:] if column != "sale_date"]
    return with_label_ids(candidates, label_ids, table.label_parents).select(
        "sale_date",
        table.key,
        "line_no",
        *value_columns,
        expr(resolved_sql).alias("resolved"),
    )


def resolve_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the age band and country of each day's customers to stored ids, keeping unmatched rows."""
    return _resolve_daily_candidates(spark, data_dir, CUSTOMERS)


def resolve_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the four labels of each day's products to stored ids, keeping unmatched rows."""
    return _resolve_daily_candidates(spark, data_dir, PRODUCTS)


def resolve_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the channel of each day's sales to its stored id, joining on name only and keeping unmatched rows."""
    return _resolve_daily_candidates(spark, data_dir, SALES)


def split_3nf(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the export as five tables in third normal form, plus `rows_set_aside`, and join them back together."""
    export = read_export(spark, data_dir)
    tables = normalize_export(export) | {"rows_set_aside": get_incomplete_rows(export)}
    return denormalize_tables(
        TableStore(spark, target)
        .latest()
        .commit({name: Replace(df) for name, df in tables.items()})
    )
