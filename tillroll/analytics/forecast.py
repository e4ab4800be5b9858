"""Top-down daily demand forecast: model total units with weekly seasonality and a trend, then split by category share.

Seasonality and trend are fitted to overall sales, because small categories have too little data to fit separately.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, log, try_divide

from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize
from tillroll.warehouse import Warehouse

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 90

# Ridge penalty on the slope, roughly equivalent to a month of flat sales, so a short history yields almost no trend.
TREND_DAMPING = 2000


def category_forecast(warehouse: Warehouse, start: date, n_days: int = 28) -> DataFrame:
    """Return `forecast_units`, `actual_units` and `naive_units` per category for `n_days` from `start`.

    The model is fitted on data before `start`. The seasonal naive baseline repeats the last week of that data.
    """
    daily = materialize(_daily_units(warehouse, start, n_days))
    weekday = expr("pmod(day, 7)")
    weight = F.pow(2, col("day") / HALF_LIFE_DAYS)
    history = daily.where("day < 0").withColumns({"weekday": weekday, "weight": weight})
    weighted_units = expr("sum(weight * units) AS recent_units")
    shares = (
        history.groupBy("category_id")
        .agg(weighted_units)
        .select(
            "category_id",
            try_divide("recent_units", history.agg(weighted_units).scalar()).alias(
                "share"
            ),
        )
    )

    horizon = shares.selectExpr(
        "*", f"explode(sequence(0, {n_days - 1})) AS day"
    ).withColumn("weekday", weekday)
    last_week = history.where("day >= -7").selectExpr(
        "category_id", "weekday", "units AS naive_units"
    )
    return (
        horizon.join(daily, ["category_id", "day"], "left")
        .join(last_week, ["category_id", "weekday"], "left")
        .join(_fit_weekday_trends(history), "weekday", "left")
        .selectExpr(
            "category_id",
            f"date_add(DATE '{start}', day) AS sale_date",
            "coalesce(units, 0) AS actual_units",
            "coalesce(naive_units, 0) AS naive_units",
            "greatest(share * exp(mean_log + growth * (day - mean_day)), 0) AS forecast_units",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return total units sold and the total absolute errors of the forecast and the naive baseline."""
    return forecast.selectExpr(
        "sum(actual_units) AS actual_units",
        "sum(abs(forecast_units - actual_units)) AS forecast_error",
        "sum(abs(naive_units - actual_units)) AS naive_error",
    )


def _daily_units(warehouse: Warehouse, start: date, n_days: int) -> DataFrame:
    """Sum `units` per `category_id` and `day` (the offset from `start`) through the end of the forecast horizon."""
    sales = warehouse["sales"].where(col("sale_date") < date_add(lit(start), n_days))
    items = join_parent(warehouse["sale_items"], sales, "sale_id")
    return (
        join_parent(
            items,
            warehouse["products"],
            "product_id",
            keys_from=warehouse["sale_items"],
        )
        .groupBy("category_id", datediff("sale_date", lit(start)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def _fit_weekday_trends(history: DataFrame) -> DataFrame:
    """Fit a trend line per `weekday` through (`mean_day`, `mean_log`), with a shared slope, `growth`.

    Uses weighted least squares on the log of total daily units, which limits the influence of bulk orders.
    Days with no sales at all are treated as missing data rather than zero demand.
    """
    daily_totals = (
        history.groupBy("day", "weekday", "weight")
        .agg(log(F.sum("units")).alias("log_units"))
        .dropna()
    )
    terms = {
        "mean_day": "day",
        "mean_log": "log_units",
        "mean_product": "day * log_units",
        "mean_square": "day * day",
    }
    weekday_stats = daily_totals.groupBy("weekday").agg(
        F.sum("weight").alias("evidence"),
        *(
            expr(f"try_divide(sum(weight * {term}), sum(weight)) AS {name}")
            for name, term in terms.items()
        ),
    )
    covariance = expr("sum(evidence * (mean_product - mean_day * mean_log))")
    variance = expr("sum(evidence * (mean_square - mean_day * mean_day))")
    return weekday_stats.withColumn(
        "growth", weekday_stats.agg(covariance / (variance + TREND_DAMPING)).scalar()
    )
