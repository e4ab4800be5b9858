"""Change history of customer contact details, which the warehouse itself overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from tillroll.model import CONTACT_COLUMNS
from tillroll.operators.firsts import get_first_rows
from tillroll.warehouse.offers import filter_dated_rows


def _customer_date_window() -> WindowSpec:
    # The input has at most one row per customer per day, so even the guest account's partition stays small.
    return Window.partitionBy("customer_id").orderBy("sale_date")


def get_daily_contacts(export: DataFrame) -> DataFrame:
    """Return the first `contact` details per `customer_id` and `sale_date`, with the customer's `previous` ones."""
    return (
        get_first_rows(
            filter_dated_rows(export, "customer_id"),
            ["customer_id", "sale_date"],
            CONTACT_COLUMNS,
            ["line_no"],
        )
        .select("customer_id", "sale_date", struct(*CONTACT_COLUMNS).alias("contact"))
        .withColumn("previous", lag("contact").over(_customer_date_window()))
    )


def build_contact_history(export: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each `version` spans `valid_from` (inclusive) to `valid_to` (exclusive).

    `n_days` counts the days with rows in that interval. The current version has a null `valid_to`.
    """
    running_change_count = count_if(~col("contact").eqNullSafe(col("previous"))).over(
        _customer_date_window()
    )
    versions = (
        get_daily_contacts(export)
        .select(
            "customer_id",
            running_change_count.cast("int").alias("version"),
            "contact.*",
            "sale_date",
        )
        .groupBy("customer_id", "version", *CONTACT_COLUMNS)
        .agg(F.min("sale_date").alias("sale_date"), count("*").alias("n_days"))
    )
    return versions.select(
        "customer_id",
        "version",
        *CONTACT_COLUMNS,
        col("sale_date").alias("valid_from"),
        lead("sale_date").over(_customer_date_window()).alias("valid_to"),
        "n_days",
    )
