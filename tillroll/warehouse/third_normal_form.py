"""A simpler model: five tables in third normal form that keep labels as text and measures as the source gives them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.model import CUSTOMERS, EXPORT_COLUMNS, PRODUCTS
from tillroll.operators.firsts import get_first_rows
from tillroll.operators.joins import join_parent
from tillroll.operators.ranking import with_position
from tillroll.runtime.scratch import materialize
from tillroll.warehouse.views import join_items_to_parents

REQUIRED_COLUMNS = (
    "item_id",
    "sale_id",
    "customer_id",
    "product_id",
    "channel",
    "sale_date",
    "product_name",
    "quantity",
)
_ITEM_COLUMNS = (
    "sale_id",
    "product_id",
    "quantity",
    "original_price",
    "unit_price",
    "discount_applied",
    "discount_percent",
    "discounted",
    "item_total",
)
_IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)


def get_incomplete_rows(export: DataFrame) -> DataFrame:
    """Return the rows that `normalize_export` excludes because a required column is null."""
    return export.where(f"NOT ({_IS_COMPLETE})")


def normalize_export(export: DataFrame) -> dict[str, DataFrame]:
    """Return the five normalized tables by name, deduplicated to the first row per key across the whole export."""
    complete_df = export.where(_IS_COMPLETE)

    def deduplicate_by(key: str, *columns: str) -> DataFrame:
        return get_first_rows(complete_df, [key], columns, ["line_no"])

    channels_with_ids = with_position(
        deduplicate_by("channel", "channel_campaigns", "line_no"),
        ["line_no"],
        name="channel_id",
    )
    channels = materialize(
        channels_with_ids.select("channel_id", "channel", "channel_campaigns")
    )
    sales = join_parent(
        deduplicate_by(
            "sale_id", "sale_date", "customer_id", "channel", "total_amount"
        ),
        channels,
        "channel",
    )
    return {
        "customers": deduplicate_by("customer_id", *CUSTOMERS.attributes),
        "products": deduplicate_by("product_id", *PRODUCTS.attributes),
        "channels": channels.toDF("channel_id", "channel_name", "campaign_name"),
        "sales": sales.select(
            "sale_id", "sale_date", "customer_id", "channel_id", "total_amount"
        ),
        "sale_items": deduplicate_by("item_id", *_ITEM_COLUMNS),
    }


def denormalize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the five tables back into one export row per item."""
    return join_items_to_parents(tables).selectExpr(*EXPORT_COLUMNS)
