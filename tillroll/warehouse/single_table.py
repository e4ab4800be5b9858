"""Single-table previews of merging all dated export rows without validation, with diagnostic columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.measures import discount_or_zero
from tillroll.model import (
    CHANNELS,
    CONTACT_COLUMNS,
    CUSTOMERS,
    LOOKUPS,
    PRODUCTS,
    SALE_ITEMS,
    SALES,
    Table,
)
from tillroll.operators.joins import join_parent
from tillroll.operators.merge import insert_if_absent, join_old_and_new, upsert
from tillroll.operators.ranking import with_position
from tillroll.runtime.scratch import materialize
from tillroll.warehouse import Warehouse
from tillroll.warehouse.labels import (
    combine_labels,
    read_with_labels,
    get_label_ids,
    read_stored_labels,
    with_label_ids,
    with_new_ids,
)
from tillroll.warehouse.offers import (
    get_customer_candidates,
    get_insert_candidates,
    get_label_candidates,
)


def _rank_label_ids(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    labels = combine_labels(stored, candidates).withColumn("stored_id", col("label_id"))
    labels_with_ids = with_new_ids(
        labels, after=labels.selectExpr("ifnull(max(highest_id), 0)").scalar()
    )
    return with_position(
        labels_with_ids, ["label_id"], within=["lookup_name"], name="id_rank"
    )


def _with_label_text(warehouse: Warehouse, table: Table) -> DataFrame:
    return read_with_labels(warehouse, table, "left").select(
        table.key, *table.attributes
    )


def merged_lookups(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return all six merged lookups. `stored_id` is null for new labels; `first_date` is a label's first day in the export."""
    return _rank_label_ids(
        read_stored_labels(warehouse, LOOKUPS),
        get_label_candidates(export, tables=LOOKUPS),
    ).selectExpr(
        "lookup_name",
        "label_text",
        "label_id",
        "stored_id",
        "id_rank",
        "first_offered AS first_date",
    )


def merged_channels(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return the merged channels. `n_other_campaign` counts export rows whose campaign differs from the retained one."""
    candidates = materialize(get_label_candidates(export, tables=[CHANNELS]))
    channels = _rank_label_ids(read_stored_labels(warehouse, [CHANNELS]), candidates)
    mismatch_counts = (
        join_parent(
            candidates,
            channels.selectExpr("label_text", "campaign_name AS kept"),
            "label_text",
        )
        .where("NOT campaign_name <=> kept")
        .groupBy("label_text")
        .agg(F.sum("n_rows").alias("n_other"))
    )
    return channels.join(mismatch_counts, "label_text", "left").selectExpr(
        "label_text AS channel_name",
        "campaign_name",
        "label_id AS channel_id",
        "stored_id",
        "id_rank",
        "coalesce(n_other, 0) AS n_other_campaign",
    )


def merge_customers(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return the upserted customers with labels as text and the `action` taken on each."""
    return upsert(
        _with_label_text(warehouse, CUSTOMERS),
        get_customer_candidates(export),
        "customer_id",
        CONTACT_COLUMNS,
    )


def merged_products(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return the merged products with labels as text and an `is_new` flag."""
    candidates = get_insert_candidates(export, PRODUCTS)
    return insert_if_absent(
        _with_label_text(warehouse, PRODUCTS),
        candidates,
        "product_id",
        keys_from=export,
    )


def merged_sales(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return the merged sales with their channel name and stored channel id, where known, and an `is_new` flag."""
    stored = read_with_labels(warehouse, SALES, "left").select(
        "sale_id", *SALES.attributes, "channel_id"
    )
    candidates = with_label_ids(
        get_insert_candidates(export, SALES),
        get_label_ids(read_stored_labels(warehouse, [CHANNELS])),
        [CHANNELS],
    )
    return insert_if_absent(stored, candidates, "sale_id", keys_from=export)


def merge_items(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Return the merged items with an `is_new` flag and `n_ignored`, the count of their export rows not inserted."""
    candidates = get_insert_candidates(
        export.withColumn("discount_applied", discount_or_zero()),
        SALE_ITEMS,
        n_rows=count("*"),
    )
    return join_old_and_new(
        warehouse["sale_items"], candidates, "item_id", "full"
    ).selectExpr(
        "item_id",
        *(
            f"if(old IS NULL, new.{column}, old.{column}) AS {column}"
            for column in SALE_ITEMS.attributes
        ),
        "old IS NULL AS is_new",
        "coalesce(new.n_rows, 0) - int(old IS NULL) AS n_ignored",
    )
