"""Normalisation of flat export rows into candidate rows for each of the eleven tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_distinct, lit, struct

from tillroll.functions.constraints import trim_excess_padding
from tillroll.functions.measures import discount_or_zero
from tillroll.model import (
    CHANNELS,
    CONTACT_COLUMNS,
    CUSTOMERS,
    LABEL_TABLES,
    LOAD_ORDER,
    LOADED_FIELDS,
    SALE_ITEMS,
    Table,
)
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.reshape import melt

# Customer attributes that are set by the first load and never updated.
PROFILE_COLUMNS = tuple(
    column for column in CUSTOMERS.attributes if column not in CONTACT_COLUMNS
)


def conform(rows: DataFrame) -> DataFrame:
    """Conform rows to the warehouse format: trim padding beyond length limits and replace null discounts with zero."""
    trimmed_columns = {
        field.name: trim_excess_padding(field)
        for field in LOADED_FIELDS
        if field.max_length
    }
    return rows.withColumns(trimmed_columns | {"discount_applied": discount_or_zero()})


def filter_dated_rows(rows: DataFrame, *required_columns: str) -> DataFrame:
    """Return the rows where `sale_date` and all `required_columns` are non-null."""
    return rows.where(
        " AND ".join(
            f"{column} IS NOT NULL" for column in ("sale_date", *required_columns)
        )
    )


def get_source_columns(table: Table) -> tuple[str, ...]:
    """Return the export columns that populate the table, starting with its natural key."""
    if table is CHANNELS:
        return ("channel", "channel_campaigns")
    return (table.label,) if table.label else (table.key, *table.attributes)


def get_daily_candidates(
    rows: DataFrame, table: Table, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each day's candidate rows for the table: `sale_date`, the source `line_no` and the source columns.

    Null labels and null ids are retained so that downstream validation can reject them.
    """
    columns = [column for column in get_source_columns(table) if column != "sale_date"]
    candidates = filter_dated_rows(rows)
    if table.label:
        candidates = candidates.groupBy("sale_date", *columns).agg(
            F.min("line_no").alias("line_no")
        )
        return candidates.select("sale_date", "line_no", *columns)
    if table is not SALE_ITEMS:
        candidates = get_first_rows(
            candidates,
            ["sale_date", table.key],
            ["line_no", *columns[1:], *carry],
            ["line_no"],
        )
    return candidates.select("sale_date", "line_no", *columns, *carry)


def unpivot_labels(
    rows: DataFrame, keep: Sequence[str] = (), tables: Sequence[Table] = LABEL_TABLES
) -> DataFrame:
    """Unpivot non-null labels into rows of `lookup_name`, `label_text` and, for channels, `campaign_name`."""
    null_campaign = lit(None).cast("string")
    columns_by_table = {
        table.name: (
            table.label,
            "channel_campaigns" if table is CHANNELS else null_campaign,
        )
        for table in tables
    }
    return melt(
        rows, columns_by_table, ["lookup_name", "label_text", "campaign_name"], keep
    ).where("label_text IS NOT NULL")


def get_label_candidates(
    rows: DataFrame,
    load_column: str = "sale_date",
    tables: Sequence[Table] = LABEL_TABLES,
) -> DataFrame:
    """Return each load's distinct labels with their first `line_no` and `n_rows`, for all tables in one pass."""
    return (
        unpivot_labels(
            rows.where(f"{load_column} IS NOT NULL"), [load_column, "line_no"], tables
        )
        .groupBy(load_column, "lookup_name", "label_text", "campaign_name")
        .agg(F.min("line_no").alias("line_no"), count("*").alias("n_rows"))
    )


def get_insert_candidates(
    rows: DataFrame,
    table: Table,
    order_by: Sequence[str] = LOAD_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the row to insert for each key of an entity table: its first dated row according to `order_by`."""
    return get_first_rows(
        filter_dated_rows(rows, table.key),
        [table.key],
        table.attributes,
        order_by,
        **aggregates,
    )


def build_latest_contact_sort_key(load_column: str = "sale_date") -> Column:
    """Build a sort key that is highest for the first row of a customer's last load, which sets the contact details."""
    return struct(
        col(load_column).alias("load"), bitwise_not("line_no").alias("reversed_line")
    )


def get_customer_candidates(
    rows: DataFrame,
    first_load_column: str = "sale_date",
    last_load_column: str = "sale_date",
    **aggregates: Column,
) -> DataFrame:
    """Return one row per customer, with the profile from their first load and the contact details from their last."""
    latest_contact = F.max(
        struct(build_latest_contact_sort_key(last_load_column), *CONTACT_COLUMNS)
    )
    customers = get_first_rows(
        filter_dated_rows(rows, "customer_id"),
        ["customer_id"],
        PROFILE_COLUMNS,
        [first_load_column, "line_no"],
        contact=latest_contact,
        **aggregates,
    )
    contact_fields = (f"contact.{column}" for column in CONTACT_COLUMNS)
    return customers.selectExpr(
        "customer_id", *contact_fields, *PROFILE_COLUMNS, *aggregates
    )


def build_candidate_count_aggregates() -> list[Column]:
    """Build aggregates that count a day's rows and its distinct candidate keys, whether or not they get inserted."""
    return [
        count("*").alias("rows_matched"),
        count_distinct("customer_id").alias("customers_offered"),
        count_distinct("product_id").alias("products_offered"),
        count_distinct("sale_id").alias("sales_offered"),
    ]
