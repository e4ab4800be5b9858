"""Views and reports over the warehouse. `data_dir` may contain `wh_*` tables or be the `target` of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, customers, revenue
from tillroll.functions.dates import parse_load_date
from tillroll.sources.store import ReplaceKeys, TableStore
from tillroll.warehouse import views
from tillroll.warehouse.catalog import open_warehouse
from tillroll.warehouse.loads import days_between


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the eleven tables into one row per item with derived measures, and register it as `v_star_schema`."""
    return views.register_star_view(open_warehouse(spark, data_dir))


def preview_star_view(
    spark: SparkSession, data_dir: str, *, n_rows: int = 5
) -> DataFrame:
    """Return the star view's rows with the lowest item ids, as a spot check after a load."""
    return views.star_preview(open_warehouse(spark, data_dir), n_rows)


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the net amount of each sale's items, and register the result as `v_sale_totals`."""
    return views.register_totals_view(open_warehouse(spark, data_dir))


def revenue_by_category_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views and query them with SQL for net revenue by category and channel."""
    return revenue.category_channel_revenue(open_warehouse(spark, data_dir))


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, discounts, cost and margin per category and brand, with subtotals and a grand total."""
    return revenue.margins(open_warehouse(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, sales, items and revenue for every combination of country, age band and channel."""
    return revenue.audiences(open_warehouse(spark, data_dir))


def campaign_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounted sales volume and discount cost per channel campaign and month."""
    return revenue.monthly_discounts(open_warehouse(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """List the top products by revenue in each month and category."""
    return revenue.best_sellers(open_warehouse(spark, data_dir), top)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's revenue for every calendar day, with weekly and month-to-date metrics."""
    return revenue.channel_trend(open_warehouse(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative revenue share as A (the first 80%), B (up to 95%) or C."""
    return revenue.abc_classes(open_warehouse(spark, data_dir)["sale_items"])


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of line item quantity on discount depth for each category."""
    return revenue.discount_slopes(open_warehouse(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(open_warehouse(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active buyers and revenue in each subsequent month for every monthly signup cohort."""
    return customers.cohort_retention(open_warehouse(spark, data_dir))


def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Estimate each channel's rolling 7-day and 30-day distinct buyers from daily sketches stored at `target`.

    For an incremental refresh after a load, pass its `first_day` (YYYYMMDD) to recompute only from that day onward.
    """
    sales = days_between(
        open_warehouse(spark, data_dir)["sales"],
        first_day and parse_load_date(first_day),
        None,
    )
    sketch_upsert = ReplaceKeys(
        customers.daily_buyer_sketches(sales), ["sale_date", "channel_id"]
    )
    snapshot = (
        TableStore(spark, target).latest().commit({"buyer_sketches": sketch_upsert})
    )
    return customers.rolling_distinct_buyers(snapshot["buyer_sketches"])


def product_pairs(
    spark: SparkSession, data_dir: str, *, min_sales: int = 3
) -> DataFrame:
    """List the pairs of products that are bought together, with confidence and lift."""
    return baskets.pair_association_rules(
        open_warehouse(spark, data_dir)["sale_items"], min_sales
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_sales: int = 5
) -> DataFrame:
    """Find frequent itemsets of any size among products bought in the same sale."""
    return baskets.frequent_itemsets(
        open_warehouse(spark, data_dir)["sale_items"], min_sales
    )
