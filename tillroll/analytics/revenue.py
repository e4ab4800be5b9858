"""Revenue reports. Line items are pre-aggregated before joins wherever the report's grain allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.measures import is_discounted, item_total, report_percent, total
from tillroll.model import BRANDS, CATEGORIES, CHANNELS, CUSTOMERS, TOTAL_TYPE
from tillroll.operators.joins import join_parent
from tillroll.operators.ranking import with_running_totals
from tillroll.runtime.sizing import ensure_size_known
from tillroll.warehouse import Warehouse
from tillroll.warehouse.labels import read_with_labels, with_label_texts
from tillroll.warehouse.views import (
    register_star_view,
    register_totals_view,
    aggregate_sale_totals,
)

CATEGORY_CHANNEL_REVENUE_SQL = f"""
WITH baskets AS (
    SELECT category, channel, sale_id, count(*) AS n_items, sum(quantity) AS units, sum(item_total) AS revenue
    FROM v_star_schema
    GROUP BY category, channel, sale_id
)
SELECT category, channel, sum(n_items) AS n_items, sum(units) AS units, count(*) AS n_sales,
       CAST(sum(revenue) AS {TOTAL_TYPE}) AS revenue, CAST(sum(total_amount) AS {TOTAL_TYPE}) AS basket_revenue
FROM baskets JOIN v_sale_totals USING (sale_id)
GROUP BY category, channel
"""


def category_channel_revenue(warehouse: Warehouse) -> DataFrame:
    """Query the star schema and sale totals views for net revenue per category and channel.

    `basket_revenue` is the full value of the sales that contain the category, so it is not additive across categories.
    """
    spark = register_star_view(warehouse).sparkSession
    register_totals_view(warehouse)
    return spark.sql(CATEGORY_CHANNEL_REVENUE_SQL)


def margins(warehouse: Warehouse) -> DataFrame:
    """Roll up units, discounts, revenue and margin by category and brand (`level` 2), category (1) and overall (0)."""
    product_totals = (
        warehouse["sale_items"]
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            expr("sum(quantity * discount_applied) AS discount_total"),
            F.sum(item_total()).alias("revenue"),
        )
    )
    products = with_label_texts(warehouse["products"], warehouse, [CATEGORIES, BRANDS])
    rollup_totals = (
        product_totals.join(products, "product_id")
        .rollup("category", "brand")
        .agg(
            expr("CAST(2 - grouping(category) - grouping(brand) AS int) AS level"),
            F.sum("units").alias("units"),
            total("discount_total").alias("discount_total"),
            total("revenue").alias("revenue"),
            total(col("units") * col("cost_price")).alias("cost_total"),
        )
    )
    return rollup_totals.selectExpr(
        "level",
        "category",
        "brand",
        "units",
        "discount_total",
        "revenue",
        "cost_total",
        f"CAST(revenue - cost_total AS {TOTAL_TYPE}) AS margin",
        "try_divide(double(revenue - cost_total), double(revenue)) AS margin_rate",
    )


def audiences(warehouse: Warehouse) -> DataFrame:
    """Aggregate buyers, sales, items and revenue over a cube of country, age range and channel; null means all."""
    sales = warehouse["sales"].join(
        aggregate_sale_totals(warehouse["sale_items"], n_items=count("*")), "sale_id"
    )
    # The cube expands each row into eight, so pre-aggregate to one row per customer and channel.
    buyers = sales.groupBy("customer_id", "channel_id").agg(
        count("*").alias("n_sales"),
        F.sum("n_items").alias("n_items"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        with_label_texts(buyers, warehouse, [CHANNELS])
        .join(read_with_labels(warehouse, CUSTOMERS), "customer_id")
        .cube("country", "age_range", "channel")
        .agg(
            count_distinct("customer_id").alias("n_customers"),
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_items").alias("n_items"),
            total("revenue").alias("revenue"),
        )
    )


def monthly_discounts(warehouse: Warehouse) -> DataFrame:
    """Return discounted item share, total discount, and discounted and full-price revenue per channel and month."""
    amounts = {
        "discount_given": when(is_discounted(), expr("quantity * discount_applied")),
        "discounted_revenue": when(is_discounted(), item_total()),
        "other_revenue": when(~is_discounted(), item_total()),
    }
    sales = with_label_texts(warehouse["sales"], warehouse, [CHANNELS])
    monthly_groups = join_parent(warehouse["sale_items"], sales, "sale_id").groupBy(
        "channel",
        month_start("sale_date").alias("month_start"),
        expr("channel_campaigns AS campaign_name"),
    )
    n_items = count("*")
    n_discounted = count_if(is_discounted())
    return monthly_groups.agg(
        n_items.alias("n_items"),
        n_discounted.alias("n_discounted"),
        report_percent(n_discounted, n_items).alias("discounted_pct"),
        *(total(amount).alias(name) for name, amount in amounts.items()),
    )


def best_sellers(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each month and category; ties go to the lower product id."""
    monthly_totals = (
        join_parent(warehouse["sale_items"], warehouse["sales"], "sale_id")
        .groupBy("product_id", month_start("sale_date").alias("month_start"))
        .agg(F.sum("quantity").alias("units"), total(item_total()).alias("revenue"))
    )
    products = with_label_texts(warehouse["products"], warehouse, [CATEGORIES])
    # Spark applies the limit in each task before the shuffle, so no task sorts a whole category.
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        monthly_totals.join(products, "product_id")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "month_start",
            "category",
            "position",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def channel_trend(warehouse: Warehouse) -> DataFrame:
    """Return gap-filled daily sales and revenue per channel, with rolling 7-day, month-to-date and 7-day lag revenue."""
    sales = warehouse["sales"]
    channel_sales = (
        with_label_texts(sales, warehouse, [CHANNELS])
        .join(aggregate_sale_totals(warehouse["sale_items"]), "sale_id", "left")
        .select("channel", "sale_date", "sale_id", "total_amount")
    )
    calendar = sales.agg(sequence(F.min("sale_date"), F.max("sale_date"))).scalar()
    date_spine = (
        warehouse["channels"]
        .select(col("channel_name").alias("channel"), calendar.alias("days"))
        .select("channel", explode("days").alias("sale_date"))
    )
    daily = (
        channel_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("channel", "sale_date")
        .agg(count("sale_id").alias("n_sales"), total("total_amount").alias("revenue"))
    )
    # Each window partition has exactly one row per calendar day, so row offsets equal day offsets.
    channel_window = Window.partitionBy("channel").orderBy("sale_date")
    month_window = Window.partitionBy("channel", month_start("sale_date")).orderBy(
        "sale_date"
    )
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(channel_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "month_to_date": F.sum("revenue").over(month_window).cast(TOTAL_TYPE),
            "week_before": lag("revenue", 7).over(channel_window),
        }
    )


def abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign ABC classes by preceding cumulative share."""
    revenue = ensure_size_known(
        items.groupBy("product_id")
        .agg(total(item_total()).alias("revenue"))
        .where("revenue > 0")
    )
    ranked = with_running_totals(
        revenue,
        [desc("revenue"), "product_id"],
        position=lit(1),
        running_revenue=col("revenue"),
    ).withColumn("running_revenue", col("running_revenue").cast(TOTAL_TYPE))
    preceding_x100 = (col("running_revenue") - col("revenue")) * 100
    grand_total = revenue.agg(total("revenue")).scalar()
    abc_class = (
        when(preceding_x100 < grand_total * a_percent, "A")
        .when(preceding_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def discount_slopes(warehouse: Warehouse) -> DataFrame:
    """Fit a least-squares regression of item quantity on discount rate (discount / price) for each category."""
    priced_items = warehouse["sale_items"].where("original_price > 0")
    # Divide whole cents so equal ratios produce the same double and a constant discount rate has zero variance.
    discount_rate = expr(
        "double(discount_applied * 100) / double(original_price * 100)"
    )
    points = join_parent(priced_items, warehouse["products"], "product_id").select(
        "category_id",
        discount_rate.alias("x"),
        col("quantity").cast("double").alias("y"),
    )
    category_stats = points.groupBy("category_id").agg(
        count("*").alias("n_items"),
        expr("min(x) < max(x) AS x_varies"),
        expr("min(y) < max(y) AS y_varies"),
        *(
            expr(f"{moment}({axis}) AS {moment}_{axis}")
            for moment in ("avg", "var_pop")
            for axis in "xy"
        ),
        covar_pop("x", "y").alias("covariance"),
    )
    slope = (
        "CASE WHEN x_varies THEN if(y_varies, try_divide(covariance, var_pop_x), 0) END"
    )
    return category_stats.withColumn("slope", expr(slope)).selectExpr(
        "category_id",
        "n_items",
        "slope",
        "avg_y - slope * avg_x AS intercept",
        "CASE WHEN y_varies THEN slope * covariance / var_pop_y END AS r_squared",
    )
