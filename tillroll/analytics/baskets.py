"""Market basket analysis. A basket is the set of distinct products in one sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from tillroll.operators.itemsets import Baskets


def pair_association_rules(items: DataFrame, min_sales: int) -> DataFrame:
    """Return product pairs found in at least `min_sales` baskets, with the `confidence` and `lift` of a -> b."""
    baskets = Baskets.of(items.select("sale_id", "product_id"), min_sales)
    n_baskets = baskets.members.agg(count_distinct("basket")).scalar()
    return (
        baskets.frequent_pairs()
        .withColumn("n_baskets", n_baskets)
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "n_both",
            "n_a",
            "n_b",
            "n_both / n_a AS confidence",
            "double(n_both) * n_baskets / (double(n_a) * n_b) AS lift",
        )
    )


def frequent_itemsets(items: DataFrame, min_sales: int) -> DataFrame:
    """Return itemsets of two or more products found in at least `min_sales` baskets."""
    return (
        Baskets.of(items.select("sale_id", "product_id"), min_sales)
        .frequent_sets()
        .selectExpr(
            "array_join(CAST(items AS array<string>), ',') AS product_ids",
            "size(items) AS set_size",
            "n_baskets AS n_sales",
            "maximal",
        )
    )
