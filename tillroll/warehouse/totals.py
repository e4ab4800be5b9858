"""A materialized table of sale totals, updated incrementally without re-aggregating processed items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillroll.functions.measures import discount_or_zero, total_or_zero
from tillroll.model import SALE_ITEMS, TOTAL_TYPE
from tillroll.operators.merge import filter_new_rows, prune_to_batch_keys
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import (
    Append,
    Change,
    Replace,
    ReplaceKeys,
    Snapshot,
    TableStore,
)
from tillroll.warehouse.offers import filter_dated_rows, get_insert_candidates
from tillroll.warehouse.views import aggregate_sale_totals

SALE_TOTALS_TABLE = "sale_totals"
PROCESSED_ITEMS_TABLE = "counted_items"


def initialize_totals(store: TableStore, items: Change) -> Snapshot:
    """Publish `items` (from a warehouse's `copy_of`) with their sale totals, unless the store already has totals."""
    snapshot = store.latest()
    return snapshot or snapshot.commit(
        {
            SALE_TOTALS_TABLE: Replace(aggregate_sale_totals(items.rows)),
            PROCESSED_ITEMS_TABLE: items,
        }
    )


def refresh_totals(snapshot: Snapshot, export: DataFrame) -> DataFrame:
    """Add the export's unprocessed items to the stored totals.

    Return `n_new_items`, `old_total` and `new_total` for each sale with new items.
    """
    valid_df = filter_dated_rows(export, "sale_id", "original_price").where(
        "quantity > 0"
    )
    candidates = get_insert_candidates(
        valid_df.withColumn("discount_applied", discount_or_zero()), SALE_ITEMS
    )
    new_items = materialize(
        filter_new_rows(
            candidates, snapshot[PROCESSED_ITEMS_TABLE], "item_id", keys_from=valid_df
        )
    )
    old_totals = prune_to_batch_keys(
        snapshot[SALE_TOTALS_TABLE], new_items, "sale_id"
    ).withColumnRenamed("total_amount", "old_total")
    new_total = (total_or_zero("old_total") + col("total_amount")).cast(TOTAL_TYPE)
    updated_totals = (
        aggregate_sale_totals(new_items, n_new_items=count("*"))
        .join(old_totals, "sale_id", "left")
        .select("sale_id", "n_new_items", "old_total", new_total.alias("new_total"))
    )
    snapshot.commit(
        {
            SALE_TOTALS_TABLE: ReplaceKeys(
                updated_totals.selectExpr("sale_id", "new_total AS total_amount"),
                ["sale_id"],
            ),
            PROCESSED_ITEMS_TABLE: Append(new_items),
        }
    )
    return updated_totals
