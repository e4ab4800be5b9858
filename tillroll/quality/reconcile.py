"""Reconciliation checks between the warehouse and the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from tillroll.functions.measures import discount_or_zero, total
from tillroll.model import LOAD_ORDER, LOADED_COLUMNS
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parent
from tillroll.operators.merge import prune_to_batch_keys
from tillroll.operators.reshape import melt
from tillroll.runtime.sizing import ensure_size_known
from tillroll.warehouse import Warehouse
from tillroll.warehouse.offers import filter_dated_rows
from tillroll.warehouse.views import build_star_view


def find_cell_mismatches(warehouse: Warehouse, export_df: DataFrame) -> DataFrame:
    """Return the cells that differ between an item's first export row and the star view, for items present in both."""
    columns = [column for column in LOADED_COLUMNS if column != "item_id"]
    pruned_df = prune_to_batch_keys(
        export_df, warehouse["sale_items"], "item_id"
    ).withColumn("discount_applied", discount_or_zero())
    items_df = ensure_size_known(
        get_first_rows(pruned_df, ["item_id"], ["line_no", *columns], ["line_no"])
    )
    star_df = build_star_view(
        {
            **warehouse,
            "sale_items": prune_to_batch_keys(
                warehouse["sale_items"], items_df, "item_id"
            ),
        }
    )
    joined_df = items_df.alias("exported").join(star_df.alias("stored"), "item_id")
    mismatch_exprs = {
        column: [
            expr(
                f"if(exported.{column} <=> stored.{column}, NULL, CAST({side}.{column} AS string))"
            )
            for side in ("exported", "stored")
        ]
        for column in columns
    }
    return (
        melt(
            joined_df,
            mismatch_exprs,
            ["column_name", "export_text", "warehouse_text"],
            keep=["item_id", "line_no"],
        )
        .where("export_text IS NOT NULL OR warehouse_text IS NOT NULL")
        .select("item_id", "column_name", "line_no", "export_text", "warehouse_text")
    )


def find_load_gaps(warehouse: Warehouse, export_df: DataFrame) -> DataFrame:
    """Count items missing from the warehouse per export day, with a `status`: complete, incomplete or never_loaded."""
    dated_df = filter_dated_rows(export_df)
    items_df = dated_df.groupBy("item_id", "sale_date").agg(
        F.min("line_no").alias("line_no")
    )
    stored_df = prune_to_batch_keys(
        warehouse["sale_items"], dated_df, "item_id"
    ).selectExpr("item_id", "true AS is_stored")
    is_missing = "item_id IS NOT NULL AND is_stored IS NULL"
    daily_items_df = (
        items_df.join(stored_df, "item_id", "left")
        .groupBy("sale_date")
        .agg(
            count("item_id").alias("n_items"),
            expr(f"count_if({is_missing}) AS n_missing"),
            expr(f"min(if({is_missing}, line_no, NULL)) AS first_missing_line"),
        )
    )
    daily_sales_df = (
        warehouse["sales"].groupBy("sale_date").agg(count("*").alias("n_stored_sales"))
    )
    status = "CASE WHEN n_missing = 0 THEN 'complete' WHEN n_stored_sales = 0 THEN 'never_loaded' ELSE 'incomplete' END"
    counts_df = daily_items_df.join(daily_sales_df, "sale_date", "left").fillna(
        0, ["n_stored_sales"]
    )
    return counts_df.withColumn("status", expr(status))


def find_stale_prices(warehouse: Warehouse, export_df: DataFrame) -> DataFrame:
    """Return stored products that were sold at a catalog price or cost that differs from the warehouse value.

    `cost_gap` is the amount by which warehouse reports understate the cost of those `n_stale` items.
    """
    price_columns = ["catalog_price", "cost_price"]
    value_columns = ["product_id", "quantity", *price_columns]
    dated_df = filter_dated_rows(export_df, "item_id", *value_columns)
    items_df = get_first_rows(
        dated_df, ["item_id"], [*LOAD_ORDER, *value_columns], LOAD_ORDER
    )
    stored_df = warehouse["products"].selectExpr(
        "product_id", *(f"{column} AS stored_{column}" for column in price_columns)
    )
    is_stale = expr(
        "catalog_price != stored_catalog_price OR cost_price != stored_cost_price"
    )
    return (
        join_parent(items_df, stored_df, "product_id", keys_from=dated_df)
        .groupBy(*stored_df.columns)
        .agg(
            *(
                max_by(column, struct(*LOAD_ORDER)).alias(f"latest_{column}")
                for column in price_columns
            ),
            F.min(when(is_stale, col("sale_date"))).alias("stale_since"),
            count_if(is_stale).alias("n_stale"),
            total(expr("quantity * (cost_price - stored_cost_price)")).alias(
                "cost_gap"
            ),
        )
        .where("n_stale > 0")
    )
