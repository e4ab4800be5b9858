"""Customer reports: RFM (recency, frequency, monetary) scores, cohort retention, and rolling distinct buyers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    unix_date,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.measures import is_discounted, total
from tillroll.model import TOTAL_TYPE
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.reshape import melt
from tillroll.operators.sketches import distinct_sketch
from tillroll.runtime.scratch import materialize
from tillroll.warehouse import Warehouse
from tillroll.warehouse.views import aggregate_sale_totals

N_SCORES = 5


def buyer_features(warehouse: Warehouse) -> DataFrame:
    """Return `recency_days` (as of the latest sale overall), `n_sales`, `revenue` and item `discount_share` per buyer."""
    sale_totals = aggregate_sale_totals(
        warehouse["sale_items"],
        n_items=count("*"),
        n_discounted=count_if(is_discounted()),
    )
    buyers = (
        warehouse["sales"]
        .join(sale_totals, "sale_id", "left")
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("sale_date")).alias("last_day"),
            count("*").alias("n_sales"),
            total("total_amount").alias("revenue"),
            expr("coalesce(sum(n_discounted) / sum(n_items), 0) AS discount_share"),
        )
    )
    buyers = materialize(buyers)
    (latest_day,) = buyers.agg(F.max("last_day")).first()
    recency = lit(latest_day) - col("last_day")
    return buyers.select(
        "customer_id",
        recency.alias("recency_days"),
        "n_sales",
        "revenue",
        "discount_share",
    )


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the fraction of buyers with a strictly worse value.

    Ranking is used only to find the four quintile thresholds of each metric. Customers are then compared
    with those thresholds, so tied values always get the same score.
    """
    buyers = buyer_features(warehouse).drop("discount_share")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_sales"),
        "m_score": col("revenue"),
    }
    unpivoted = melt(
        buyers,
        {name: [metric.cast(TOTAL_TYPE)] for name, metric in metrics.items()},
        ["score", "merit"],
    )
    ranked = with_running_totals(
        unpivoted.groupBy("score", "merit").count(),
        ["merit"],
        ["score"],
        up_to=col("count"),
    )
    thresholds = (
        ranked.withColumn("n_buyers", buyers.agg(count("*")).scalar())
        .groupBy(
            "score", expr(f"1 + {N_SCORES} * (up_to - count) div n_buyers AS points")
        )
        .agg(F.min("merit").alias("lowest_merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidates = (
            when(metrics[name] >= row.lowest_merit, row.points)
            for row in thresholds
            if row.score == name
        )
        return array_max(array(lit(1), *candidates))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return active customers, retention and revenue by signup month and calendar months since signup."""
    customer_cohorts = (
        warehouse["customers"]
        .where("signup_date IS NOT NULL")
        .select("customer_id", month_start("signup_date").alias("cohort_month"))
    )
    active_months = (
        warehouse["sales"]
        .join(aggregate_sale_totals(warehouse["sale_items"]), "sale_id", "left")
        .groupBy("customer_id", month_start("sale_date").alias("sale_month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    activity = (
        active_months.join(customer_cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            months_between("sale_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("n_active"), total("revenue").alias("revenue"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
        "revenue",
    )


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return `n_sales` and a fixed-size, mergeable HyperLogLog sketch of `buyers` per `sale_date` and `channel_id`."""
    return sales.groupBy("sale_date", "channel_id").agg(
        count("*").alias("n_sales"), distinct_sketch("customer_id").alias("buyers")
    )


def rolling_distinct_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct buyers per channel over each trailing window, using only the daily sketches."""
    window = Window.partitionBy("channel_id").orderBy(unix_date("sale_date"))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("buyers").over(window.rangeBetween(1 - days, 0))
        ).alias(f"buyers_{days}d")
        for days in window_days
    )
    return sketches.select("channel_id", "sale_date", "n_sales", *estimates)
