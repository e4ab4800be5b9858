"""Analytic views. The warehouse stores no derived measures; these views compute them on every read."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tillroll.functions.measures import (
    discount_ratio,
    is_discounted,
    item_total,
    total,
    total_or_zero,
    unit_price,
)
from tillroll.model import (
    CUSTOMERS,
    LOADED_COLUMNS,
    LOOKUPS,
    PRODUCTS,
    SALE_ITEMS,
    SALES,
    Table,
)
from tillroll.operators.joins import join_parents, prefilter_by_keys
from tillroll.operators.merge import prune_to_batch_keys
from tillroll.operators.profiling import preview
from tillroll.runtime.scratch import materialize
from tillroll.runtime.sizing import is_broadcastable, ensure_size_known
from tillroll.warehouse import Warehouse
from tillroll.warehouse.labels import read_with_labels, with_label_texts

STAR_VIEW = "v_star_schema"
TOTALS_VIEW = "v_sale_totals"


def join_items_to_parents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join `sale_items` to `sales`, `products`, `customers` and `channels`.

    Items are shuffled at most twice. Large parent tables of `sales` are joined to `sales`, which has fewer rows than
    `sale_items`; small ones are broadcast last, so their columns are never shuffled. If `products` is too large to
    broadcast, it is joined first, as it adds less data to the second shuffle than the sale and customer columns would.
    """
    sale_parents = {
        "customer_id": tables["customers"],
        "channel_id": tables["channels"].toDF(
            "channel_id", "channel", "channel_campaigns"
        ),
    }
    broadcast_parents = {
        key: parent for key, parent in sale_parents.items() if is_broadcastable(parent)
    }
    sales = join_parents(
        tables["sales"],
        {
            key: parent
            for key, parent in sale_parents.items()
            if key not in broadcast_parents
        },
    )
    products = {"product_id": tables["products"]}
    item_parents = (
        {"sale_id": sales, **products}
        if is_broadcastable(tables["products"])
        else {**products, "sale_id": sales}
    )
    return join_parents(tables["sale_items"], item_parents | broadcast_parents)


def build_star_view(warehouse: Warehouse) -> DataFrame:
    """Return one denormalized row per item whose ten foreign keys all resolve, using the export's column names.

    `discount_percent` is a fraction, despite its name.
    """
    # Broadcast small lookups last, so that shuffles carry their ids rather than their label text.
    broadcast_lookups = [
        lookup for lookup in LOOKUPS if is_broadcastable(warehouse[lookup.name])
    ]

    def join_large_lookups(table: Table) -> DataFrame:
        large_lookups = [
            lookup for lookup in table.label_parents if lookup not in broadcast_lookups
        ]
        return with_label_texts(warehouse[table.name], warehouse, large_lookups)

    items = join_items_to_parents(
        ChainMap(
            {table.name: join_large_lookups(table) for table in (CUSTOMERS, PRODUCTS)},
            warehouse,
        )
    )
    return (
        with_label_texts(items, warehouse, broadcast_lookups)
        .selectExpr(*LOADED_COLUMNS)
        .withColumns(
            {
                "discounted": when(is_discounted(), 1).otherwise(0),
                "discount_percent": discount_ratio(),
                "unit_price": unit_price(),
                "item_total": item_total(),
            }
        )
    )


def star_preview(warehouse: Warehouse, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows of the star view by item id, with `position` as the first column.

    Only the items with the lowest ids are joined, against parent tables prefiltered to their keys. The limit is
    increased if too many of those items are orphaned.
    """
    item_limit = 16 * max(n_rows, 1)
    while True:
        subsets = {
            "sale_items": materialize(
                warehouse["sale_items"].orderBy("item_id").limit(item_limit)
            )
        }
        for child, parent in (
            (SALE_ITEMS, SALES),
            (SALE_ITEMS, PRODUCTS),
            (SALES, CUSTOMERS),
        ):
            parent_keys = subsets[child.name].select(parent.key)
            pruned_parent = prune_to_batch_keys(
                warehouse[parent.name], parent_keys, parent.key
            )
            subsets[parent.name] = ensure_size_known(
                prefilter_by_keys(pruned_parent, parent_keys, [parent.key])
            )
        star_df = materialize(build_star_view(ChainMap(subsets, warehouse)))
        if star_df.count() >= n_rows or subsets["sale_items"].count() < item_limit:
            return preview(star_df, "item_id", n_rows)
        item_limit *= 16


def aggregate_sale_totals(items: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the net `total_amount` and any additional `aggregates` for each `sale_id` in `items`."""
    extra_aggregates = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return items.groupBy("sale_id").agg(
        total(item_total()).alias("total_amount"), *extra_aggregates
    )


def summarize_customer_purchases(warehouse: Warehouse) -> DataFrame:
    """Return every customer with labels as text and their lifetime `n_sales`, `n_items` and `total_amount`."""
    sale_totals = aggregate_sale_totals(warehouse["sale_items"], n_items=count("*"))
    customer_totals = (
        warehouse["sales"]
        .join(sale_totals, "sale_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_sales"),
            F.sum("n_items").alias("n_items"),
            F.sum("total_amount").alias("amount"),
        )
    )
    return (
        read_with_labels(warehouse, CUSTOMERS, "left")
        .join(customer_totals, "customer_id", "left")
        .fillna(0, ["n_sales", "n_items"])
        .withColumn("total_amount", total_or_zero("amount"))
        .select(
            "customer_id", *CUSTOMERS.attributes, "n_sales", "n_items", "total_amount"
        )
    )


def register_star_view(warehouse: Warehouse) -> DataFrame:
    """Register the star schema as the temporary view `v_star_schema` and return it."""
    view = build_star_view(warehouse)
    view.createOrReplaceTempView(STAR_VIEW)
    return view


def register_totals_view(warehouse: Warehouse) -> DataFrame:
    """Register the sale totals as the temporary view `v_sale_totals` and return them."""
    view = aggregate_sale_totals(warehouse["sale_items"])
    view.createOrReplaceTempView(TOTALS_VIEW)
    return view


def register_views(warehouse: Warehouse) -> None:
    """Register `v_star_schema` and `v_sale_totals`."""
    register_star_view(warehouse)
    register_totals_view(warehouse)
