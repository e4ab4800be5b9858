"""Community-based collaborative filtering: recommend products bought by customers with similar purchase histories.

Communities are detected by label propagation on the bipartite purchase graph, under a modularity objective (Barber and
Clark, 2009). Each propagation step is two joins and two aggregations, so the cost is linear in the number of purchases,
even for very long histories. A product's score for a customer is its buyer count in their community, smoothed by its
global popularity. The top products under that score are computed exactly, without scoring the catalogue per customer.

Customers and products are never broadcast, as every iteration would send them through the driver again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
)

from tillroll.operators.joins import join_large_parent
from tillroll.operators.ranking import with_position
from tillroll.operators.reshape import union_tagged
from tillroll.runtime.scratch import materialize, releasing_shuffles
from tillroll.warehouse import Warehouse

N_ITERATIONS = 6

# Smoothing prior: the total pseudo-count added to each community, distributed by global product popularity.
PRIOR_PURCHASES = 200

# Approximate batch size for generating a customer's candidate ranks. Affects parallelism only, never the results.
RANKS_PER_TASK = 1000

_PAIR_COLUMNS = ["customer_id", "product_id"]


def get_purchases(
    warehouse: Warehouse, *, before: date = date.max, since: date = date.min
) -> DataFrame:
    """Return the distinct customer-product pairs with a sale date in [`since`, `before`)."""
    sales = warehouse["sales"].where(
        f"sale_date >= DATE '{since}' AND sale_date < DATE '{before}'"
    )
    return (
        join_large_parent(warehouse["sale_items"], sales, "sale_id")
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


@dataclass(frozen=True)
class Recommender:
    """A recommendation model fitted to the customer-product pairs in `bought`.

    `customers` holds each customer's `community` and `n_purchases`. `favourites` holds the `score` and `rank` of the
    products bought in each community. `popularity` holds the global fallback for products a community has not bought.
    """

    bought: DataFrame
    customers: DataFrame
    favourites: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls,
        purchases: DataFrame,
        n_sweeps: int = N_ITERATIONS,
        prior_purchases: float = PRIOR_PURCHASES,
    ) -> Recommender:
        """Fit the model on all customer-product pairs returned by `get_purchases`."""
        purchases = materialize(purchases)
        n_purchases = purchases.count()
        products = materialize(
            purchases.groupBy("product_id").agg(count("*").alias("n_purchases"))
        )
        prior = col("n_purchases") * (prior_purchases / max(n_purchases, 1))
        popularity = _rank_by_score(products.select("product_id", prior.alias("score")))

        customers = _detect_customer_communities(
            purchases, products, n_purchases, n_sweeps
        )
        community_purchases = join_large_parent(purchases, customers, "customer_id")
        buyer_counts = materialize(
            community_purchases.groupBy("community", "product_id").count()
        )
        scores = join_large_parent(buyer_counts, popularity, "product_id").selectExpr(
            "community", "product_id", "count + score AS score"
        )
        return cls(
            purchases, customers, _rank_by_score(scores, "community"), popularity
        )

    def recommend(self, top_n: int) -> DataFrame:
        """Return each customer's `top_n` products by `score`, among those purchased only by other customers."""
        ranks = self._candidate_ranks(top_n)
        community_candidates = join_large_parent(
            ranks, self.favourites, ["community", "rank"]
        )
        return self._best_unbought(
            community_candidates.unionByName(
                join_large_parent(ranks, self.popularity, "rank")
            ),
            top_n,
        )

    def best_sellers(self, top_n: int) -> DataFrame:
        """Return the popularity baseline: the `top_n` most popular products each customer has not purchased."""
        return self._best_unbought(
            join_large_parent(self._candidate_ranks(top_n), self.popularity, "rank"),
            top_n,
        )

    def _candidate_ranks(self, top_n: int) -> DataFrame:
        """Generate enough candidate ranks per customer that `top_n` remain after excluding their purchases."""
        n_batches = f"(n_purchases div {RANKS_PER_TASK} + 1)"
        batches = self.customers.selectExpr(
            "*", f"explode(sequence(1, {n_batches})) AS run"
        )
        return batches.repartition("customer_id", "run").selectExpr(
            "customer_id",
            "community",
            f"explode(sequence(run, n_purchases + {top_n}, {n_batches})) AS rank",
        )

    def _best_unbought(self, candidates: DataFrame, top_n: int) -> DataFrame:
        # Union in purchases with a null score, so one aggregation both scores candidates and flags purchased products.
        scored = (
            candidates.unionByName(
                self.bought.select(*_PAIR_COLUMNS), allowMissingColumns=True
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                F.max("score").alias("score"),
                bool_or(isnull("score")).alias("is_bought"),
            )
        )
        # Spark applies the limit in each task before the shuffle, so no task sorts all candidates for a skewed key.
        position = row_number().over(
            Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
        )
        ranked = scored.where("NOT is_bought").select(
            "customer_id", position.alias("position"), "product_id", "score"
        )
        return ranked.where(col("position") <= top_n)


def hit_report(
    recommendations: Mapping[str, DataFrame], holdout: DataFrame
) -> DataFrame:
    """Count recommendations (`n_offers`) and those found in the `holdout` purchases (`n_hits`) per `method`."""
    outcomes = union_tagged(recommendations, "method").join(
        holdout.withColumn("hit", lit(True)).hint("merge"), _PAIR_COLUMNS, "left"
    )
    return outcomes.groupBy("method").agg(
        count("*").alias("n_offers"), count("hit").alias("n_hits")
    )


def _rank_by_score(scores: DataFrame, *partition_by: str) -> DataFrame:
    return materialize(
        with_position(scores, [desc("score"), "product_id"], partition_by, name="rank")
    )


def _detect_customer_communities(
    purchases: DataFrame, products: DataFrame, n_purchases: int, n_sweeps: int
) -> DataFrame:
    """Return each customer's `n_purchases` and `community` after label propagation from one community per product."""
    customer_degrees = purchases.groupBy("customer_id").agg(
        count("*").alias("n_purchases")
    )
    with releasing_shuffles(purchases.sparkSession):
        customer_edges = materialize(
            join_large_parent(purchases, customer_degrees, "customer_id")
        )
        product_edges = materialize(
            join_large_parent(purchases, products, "product_id")
        )
        customers = _propagate_communities(
            customer_edges,
            products.withColumn("community", col("product_id")),
            n_purchases,
        )
        for _ in range(n_sweeps - 1):
            products = _propagate_communities(product_edges, customers, n_purchases)
            customers = _propagate_communities(customer_edges, products, n_purchases)
    return customers


def _propagate_communities(
    edges: DataFrame, source_nodes: DataFrame, n_purchases: int
) -> DataFrame:
    """Propagate community labels from products to customers, or vice versa.

    Each target node joins the community where its edge count most exceeds the expected count; ties go to the lowest
    community id. `edges` holds the purchases, with the target node's degree in `n_purchases`.
    """
    source_key = source_nodes.columns[0]
    (target_key,) = set(_PAIR_COLUMNS) - {source_key}
    community_sizes = source_nodes.groupBy("community").agg(
        F.sum("n_purchases").alias("size")
    )
    source_communities = join_large_parent(
        source_nodes.select(source_key, "community"), community_sizes, "community"
    )
    edge_counts = (
        join_large_parent(edges, source_communities, source_key)
        .groupBy(target_key, "n_purchases", "community", "size")
        .count()
    )
    modularity_loss = expr(
        f"double(n_purchases) * size - double(count) * {n_purchases}"
    )
    return materialize(
        edge_counts.groupBy(target_key, "n_purchases").agg(
            min_by("community", struct(modularity_loss, "community")).alias("community")
        )
    )
