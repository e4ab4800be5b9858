"""Corrections to stored items from re-sent export rows, which a regular load would ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tillroll.functions.measures import discount_or_zero, item_total, total
from tillroll.model import TOTAL_TYPE
from tillroll.operators.joins import join_parent, prefilter_by_keys
from tillroll.operators.merge import prune_to_batch_keys
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import Append, ReplaceKeys, Snapshot
from tillroll.warehouse.reports import write_report
from tillroll.warehouse.views import aggregate_sale_totals

CORRECTION_LOG = "item_corrections"

_VALUE_COLUMNS = ("product_id", "quantity", "original_price", "discount_applied")

# Reasons to reject a correction to a stored item, in priority order. The first match is reported.
_REJECTION_RULES = {
    "other_sale": "NOT sale_id <=> stored_sale_id",
    "unknown_product": "known_product IS NULL",
    "not_positive": "(quantity > 0) IS NOT TRUE",
    "no_price": "original_price IS NULL",
}


def correct_items(warehouse: Snapshot, export: DataFrame) -> DataFrame:
    """Update each stored item's product, quantity and amounts from its last valid row, and return the changes.

    The updates are committed together with their `old` and `new` values in the `item_corrections` table. Rows that
    match a stored item but fail validation are written to the `unusable_corrections` report.
    """
    items = warehouse["sale_items"]
    matched_rows = materialize(_match_stored_items(warehouse, export))
    write_report(
        warehouse.store,
        "unusable_corrections",
        matched_rows.select("line_no", "item_id", "objection").dropna(),
    )
    latest_corrections = (
        matched_rows.where("objection IS NULL")
        .groupBy("item_id")
        .agg(F.max(struct("line_no", "sale_id", "old", "new")).alias("last"))
    )
    change_log = materialize(
        latest_corrections.select("item_id", "last.*").where("old != new")
    )
    if not change_log.isEmpty():
        corrected = change_log.select("item_id", "sale_id", "new.*").select(
            *items.columns
        )
        warehouse.commit(
            {
                "sale_items": ReplaceKeys(corrected, ["item_id"]),
                CORRECTION_LOG: Append(change_log),
            }
        )

    sale_deltas = materialize(
        change_log.groupBy("sale_id").agg(
            total(expr("new.item_total - old.item_total")).alias("shift")
        )
    )
    sales = aggregate_sale_totals(
        prefilter_by_keys(items, sale_deltas, ["sale_id"])
    ).join(sale_deltas, "sale_id")
    return join_parent(change_log, materialize(sales), "sale_id").selectExpr(
        "item_id",
        "sale_id",
        "line_no",
        *(f"new.{column}" for column in _VALUE_COLUMNS),
        "old.item_total AS old_item_total",
        "new.item_total AS new_item_total",
        "total_amount AS old_sale_total",
        f"CAST(total_amount + shift AS {TOTAL_TYPE}) AS new_sale_total",
    )


def _build_values_struct() -> Column:
    return struct(*_VALUE_COLUMNS, item_total().alias("item_total"))


def _match_stored_items(warehouse: Snapshot, export: DataFrame) -> DataFrame:
    """Join export rows to stored items, returning `old` and `new` values and any rejection reason as `objection`."""
    stored_items = prune_to_batch_keys(
        warehouse["sale_items"], export, "item_id"
    ).select(
        "item_id",
        col("sale_id").alias("stored_sale_id"),
        _build_values_struct().alias("old"),
    )
    products = warehouse["products"].selectExpr("product_id", "true AS known_product")
    matched_rows = join_parent(
        export.withColumn("discount_applied", discount_or_zero()),
        stored_items,
        "item_id",
    )
    rejection_reason = coalesce(
        *(
            when(expr(condition), reason)
            for reason, condition in _REJECTION_RULES.items()
        )
    )
    return join_parent(
        matched_rows, products, "product_id", "left", keys_from=export
    ).select(
        "line_no",
        "item_id",
        "sale_id",
        "old",
        _build_values_struct().alias("new"),
        rejection_reason.alias("objection"),
    )
