"""Jobs for identity resolution and model training.

Predictive jobs train only on sales before their `cutoff` (YYYYMMDD) and are evaluated on later sales. They
write their models and evaluation reports under `target`, which must not contain those of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import forecast, identity, matching, repeat_purchase
from tillroll.analytics.customers import buyer_features
from tillroll.analytics.recommendations import (
    N_ITERATIONS,
    Recommender,
    hit_report,
    get_purchases,
)
from tillroll.analytics.segments import segment_buyers
from tillroll.functions.dates import parse_load_date
from tillroll.model import CUSTOMERS
from tillroll.runtime.scratch import materialize, save, scratch_path
from tillroll.sources.tables import read_export
from tillroll.warehouse.catalog import open_warehouse
from tillroll.warehouse.labels import read_with_labels

DEFAULT_CUTOFF = "20250501"


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into one identity when they are transitively linked by shared addresses or names."""
    return identity.resolve_identities(open_warehouse(spark, data_dir)["customers"])


def match_similar_customers(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5
) -> DataFrame:
    """Score likely duplicate account pairs by fuzzy matching, allowing for differing or missing attributes."""
    customers = read_with_labels(open_warehouse(spark, data_dir), CUSTOMERS, "left")
    return matching.similar_accounts(customers, read_export(spark, data_dir), min_score)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Cluster buyers by recency, frequency, spend and discount usage; save the scaling parameters and centroids."""
    segments, model = segment_buyers(
        buyer_features(open_warehouse(spark, data_dir)), n_segments
    )
    save(model, f"{target or scratch_path(spark, 'segments')}/model")
    return segments


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    top: int = 10,
    n_sweeps: int = N_ITERATIONS,
    target: str | None = None,
) -> DataFrame:
    """Recommend products for each customer, and report hits against a best-seller baseline.

    `n_sweeps` is the number of label propagation iterations; more give fewer, larger communities of similar customers.
    """
    cutoff_date = parse_load_date(cutoff)
    output_dir = target or scratch_path(spark, "recommendations")
    warehouse = open_warehouse(spark, data_dir)
    model = Recommender.fit(get_purchases(warehouse, before=cutoff_date), n_sweeps)
    recommendations = save(model.recommend(top), f"{output_dir}/recommendations")
    recommendations_by_method = {
        "model": recommendations,
        "best_sellers": model.best_sellers(top),
    }
    save(
        hit_report(
            recommendations_by_method, get_purchases(warehouse, since=cutoff_date)
        ),
        f"{output_dir}/quality",
    )
    return recommendations


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    training_periods: int = repeat_purchase.TRAINING_PERIODS,
    target: str | None = None,
) -> DataFrame:
    """Predict which customers will buy again within 30 days; save the model, its ROC AUC and its squared error.

    Training labels come from purchases in each of the last `training_periods` 30-day windows before the cutoff.
    """
    output_dir = target or scratch_path(spark, "repeat-purchase")
    sales = open_warehouse(spark, data_dir)["sales"]
    snapshots = materialize(
        repeat_purchase.customer_snapshots(
            sales, parse_load_date(cutoff), training_periods
        )
    )
    model = repeat_purchase.RepeatPurchaseModel.fit(snapshots)
    save(model.as_table(spark), f"{output_dir}/model")
    predictions = model.predict(snapshots)
    save(repeat_purchase.evaluate_predictions(predictions), f"{output_dir}/quality")
    return predictions


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    n_days: int = 28,
    target: str | None = None,
) -> DataFrame:
    """Forecast each category's daily units, and report the error against a weekly seasonal naive baseline."""
    output_dir = target or scratch_path(spark, "forecast")
    forecast_df = forecast.category_forecast(
        open_warehouse(spark, data_dir), parse_load_date(cutoff), n_days
    )
    forecast_df = save(forecast_df, f"{output_dir}/forecast")
    save(forecast.forecast_errors(forecast_df), f"{output_dir}/quality")
    return forecast_df
