"""Incremental aggregations over the export stream. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, lit, struct

from tillroll.functions.measures import discount_or_zero, item_total, total
from tillroll.model import (
    CATEGORIES,
    CONTACT_COLUMNS,
    LOAD_ORDER,
    MONEY_TYPE,
    SALE_ITEMS,
    TOTAL_TYPE,
)
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parent
from tillroll.operators.merge import filter_new_rows
from tillroll.sources.store import Append, Change, ReplaceKeys, Snapshot
from tillroll.streaming.runner import (
    StoredStream,
    merge_partial_aggregates,
    get_unseen_rows,
)
from tillroll.warehouse import Warehouse
from tillroll.warehouse.faults import find_cell_errors
from tillroll.warehouse.labels import with_label_texts
from tillroll.warehouse.offers import filter_dated_rows, build_latest_contact_sort_key

# Each stream writes its result to a table with the same name.
RESULT_SCHEMAS = {
    "new_items": (
        "item_id bigint, line_no bigint, sale_date date, sale_id bigint, product_id bigint, quantity int, "
        f"original_price {MONEY_TYPE}, discount_applied {MONEY_TYPE}, n_copies bigint"
    ),
    "daily_sales": "sale_date date, n_rows bigint, n_sales bigint",
    "customer_contacts": (
        "customer_id bigint, first_name string, last_name string, email string, first_date date, last_date date, "
        "line_no bigint, n_rows bigint"
    ),
    "fault_counts": "sale_date date, column_name string, rule string, n_faults bigint, first_line_no bigint",
    "category_revenue": f"window_start date, category string, n_rows bigint, units bigint, revenue {TOTAL_TYPE}",
}


def new_items(export: DataFrame, stored_items: DataFrame) -> StoredStream:
    """Keep the earliest row for each item not in `stored_items`, with the item's total row count in `n_copies`."""
    columns = ["line_no", "sale_date", *SALE_ITEMS.attributes]

    def combine(df: DataFrame) -> DataFrame:
        return get_first_rows(
            df, ["item_id"], columns, LOAD_ORDER, n_copies=F.sum("n_copies")
        )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        new_rows = filter_new_rows(
            combine(batch), stored_items, "item_id", keys_from=batch
        )
        return merge_partial_aggregates(
            snapshot, "new_items", new_rows, ["item_id"], combine
        )

    rows = filter_dated_rows(export, "item_id").withColumn(
        "discount_applied", discount_or_zero()
    )
    return StoredStream(
        "new_items",
        rows.selectExpr("item_id", *columns, "1 AS n_copies"),
        process_batch,
    )


def daily_sales(export: DataFrame) -> StoredStream:
    """Count rows and exact distinct sales per day, keeping deduplication state in `counted_sales`."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("sale_date").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_sales").alias("n_sales")
        )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        new_sales = get_unseen_rows(
            snapshot, "counted_sales", batch.where("sale_id IS NOT NULL")
        )
        increments = batch.selectExpr(
            "sale_date", "1 AS n_rows", "0 AS n_sales"
        ).unionByName(new_sales.selectExpr("sale_date", "0 AS n_rows", "1 AS n_sales"))
        daily_changes = merge_partial_aggregates(
            snapshot, "daily_sales", combine(increments), ["sale_date"], combine
        )
        return {"counted_sales": Append(new_sales)} | daily_changes

    return StoredStream(
        "daily_sales",
        filter_dated_rows(export).select("sale_id", "sale_date"),
        process_batch,
    )


def customer_contacts(export: DataFrame) -> StoredStream:
    """Track each customer's first and last sale dates, with names and email from the first row of the latest date."""
    latest_columns = [*CONTACT_COLUMNS, "last_date", "line_no"]

    def combine(df: DataFrame) -> DataFrame:
        latest = F.max(
            struct(build_latest_contact_sort_key("last_date"), *latest_columns)
        )
        customers = df.groupBy("customer_id").agg(
            latest.alias("latest"),
            F.min("first_date").alias("first_date"),
            F.sum("n_rows").alias("n_rows"),
        )
        return customers.select(
            "customer_id",
            *(f"latest.{name}" for name in latest_columns),
            "first_date",
            "n_rows",
        )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        return merge_partial_aggregates(
            snapshot, "customer_contacts", combine(batch), ["customer_id"], combine
        )

    rows = filter_dated_rows(export, "customer_id").selectExpr(
        "customer_id",
        *CONTACT_COLUMNS,
        "sale_date AS first_date",
        "sale_date AS last_date",
        "line_no",
        "1 AS n_rows",
    )
    return StoredStream("customer_contacts", rows, process_batch)


def fault_counts(export: DataFrame) -> StoredStream:
    """Count validation errors per day, column and rule. Groups are bounded per day, so they fit Spark's state store."""
    keys = ["sale_date", "column_name", "rule"]
    counts = (
        find_cell_errors(export)
        .groupBy(*keys)
        .agg(count("*").alias("n_faults"), F.min("line_no").alias("first_line_no"))
    )

    def process_batch(_: Snapshot, updated_counts: DataFrame) -> dict[str, Change]:
        return {"fault_counts": ReplaceKeys(updated_counts, keys)}

    return StoredStream("fault_counts", counts, process_batch, output_mode="update")


def category_revenue(
    export: DataFrame, warehouse: Warehouse, window_days: int = 7
) -> StoredStream:
    """Aggregate row count, units and revenue per warehouse category over `window_days` windows that slide by a day.

    Rows are deduplicated against `counted_lines`. Unknown products are grouped under a null category.
    """
    products = with_label_texts(warehouse["products"], warehouse, [CATEGORIES]).select(
        "product_id", "category"
    )
    keys = ("window_start", "category")

    def combine(df: DataFrame, by: Sequence[str] = keys) -> DataFrame:
        return df.groupBy(*by).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Change]:
        new_lines = get_unseen_rows(snapshot, "counted_lines", batch)
        line_metrics = join_parent(
            new_lines, products, "product_id", "left"
        ).withColumns(
            {"n_rows": lit(1), "units": col("quantity"), "revenue": item_total()}
        )
        # Pre-aggregate by day before exploding into windows. Date arithmetic avoids time zone issues.
        windows = (
            combine(line_metrics, by=["sale_date", "category"])
            .withColumn("days_in", expr(f"explode(sequence(0, {window_days - 1}))"))
            .withColumn("window_start", date_sub("sale_date", "days_in"))
        )
        revenue_changes = merge_partial_aggregates(
            snapshot, "category_revenue", combine(windows), keys, combine
        )
        return {"counted_lines": Append(new_lines)} | revenue_changes

    valid_rows = filter_dated_rows(
        export, "item_id", "product_id", "original_price"
    ).where("quantity > 0")
    rows = valid_rows.select(
        "item_id",
        "sale_date",
        "product_id",
        "quantity",
        "original_price",
        discount_or_zero().alias("discount_applied"),
    )
    return StoredStream("category_revenue", rows, process_batch)
