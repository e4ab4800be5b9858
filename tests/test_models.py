"""Evaluate fitted models on holdout sales and check that those sales do not leak into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tests.support.plans import count_broadcasts, physical_plans
from tests.support.tables import (
    query_duckdb,
    assert_matches_sql,
    read_rows,
    write_data_dir,
)
from tillroll.analytics.recommendations import (
    PRIOR_PURCHASES,
    RANKS_PER_TASK,
    Recommender,
)
from tillroll.plans import modelling

CUTOFF = date(2025, 5, 1)
PREDICTION_COLUMNS = {
    modelling.recommend_products: ("customer_id", "position", "product_id", "score"),
    modelling.repeat_purchase_model: ("customer_id", "probability"),
    modelling.forecast_category_demand: ("category_id", "sale_date", "forecast_units"),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, shared_data) -> str:
    return str(shared_data / request.param)


def collect_predictions(spark, job, data_dir: str) -> dict[tuple, float]:
    return {
        tuple(key): value
        for *key, value in job(spark, data_dir)
        .select(*PREDICTION_COLUMNS[job])
        .collect()
    }


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_predictions_are_independent_of_holdout_sales_and_query_plan(
    request, spark, messy_dir, tmp_path, job
):
    tables = {
        name: read_rows(messy_dir, name)
        for name in ("wh_sales", "wh_sale_items", "wh_products")
    }
    tables["wh_sales"] = [
        sale for sale in tables["wh_sales"] if sale["sale_date"] < CUTOFF
    ]
    full_data_predictions = collect_predictions(spark, job, messy_dir)
    request.getfixturevalue("large_plans")
    assert full_data_predictions
    assert collect_predictions(
        spark, job, write_data_dir(tmp_path, **tables)
    ) == pytest.approx(full_data_predictions)


@pytest.mark.parametrize(
    "job",
    [
        *PREDICTION_COLUMNS,
        modelling.customer_segments,
        modelling.match_similar_customers,
    ],
)
def test_empty_warehouse_returns_empty_result(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    assert result_df.isEmpty()
    assert "void" not in dict(result_df.dtypes).values()


def purchases_by_customer(data_dir: str, comparison: str) -> dict[int, set[int]]:
    purchases = query_duckdb(
        data_dir,
        f"""
        SELECT customer_id, list(product_id) FROM wh_sale_items JOIN wh_sales USING (sale_id)
        WHERE sale_date {comparison} '{CUTOFF}' GROUP BY customer_id
    """,
    )
    return {customer: set(products) for customer, products in purchases.fetchall()}


def validate_recommendations(
    result_df, purchases: dict[int, set[int]]
) -> dict[int, list[int]]:
    """Assert each customer's recommendations are ranked, distinct, unpurchased and complete, then return them."""
    catalogue = set().union(*purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_customer[row.customer_id].append(row)
    assert rows_by_customer.keys() <= purchases.keys()
    for customer, products in purchases.items():
        eligible = catalogue - products
        scores = [row.score for row in rows_by_customer[customer]]
        assert [row.position for row in rows_by_customer[customer]] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(
            {row.product_id for row in rows_by_customer[customer]} & eligible
        ) == len(scores)
        assert scores == sorted(scores, reverse=True)
    return {
        customer: [row.product_id for row in rows]
        for customer, rows in rows_by_customer.items()
    }


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, messy_dir
):
    validate_recommendations(
        modelling.recommend_products(spark, messy_dir),
        purchases_by_customer(messy_dir, "<"),
    )


def test_recommender_uses_no_broadcasts(spark, messy_dir):
    plans = physical_plans(
        spark, lambda: modelling.recommend_products(spark, messy_dir, n_sweeps=2)
    )
    assert count_broadcasts(plans) == 0


def test_recommendations_match_brute_force_scoring(frame):
    rng = Random(1)
    catalogue = range(3 * RANKS_PER_TASK)
    purchases = {
        customer: set(rng.choices(catalogue[::10], k=customer))
        for customer in range(1, 40)
    }
    purchases[0] = set(catalogue[500:])
    rows = [
        (customer, product)
        for customer, products in purchases.items()
        for product in products
    ]
    model = Recommender.fit(
        frame(rows, "customer_id bigint, product_id bigint"), n_sweeps=2
    )
    community = dict(model.customers.select("customer_id", "community").collect())
    global_counts = Counter(product for _, product in rows)

    for customer, recommended in validate_recommendations(
        model.recommend(10), purchases
    ).items():
        community_counts = Counter(
            product
            for buyer, product in rows
            if community[buyer] == community[customer]
        )
        scores = {
            product: community_counts[product] + n * (PRIOR_PURCHASES / len(rows))
            for product, n in global_counts.items()
        }
        assert (
            recommended
            == sorted(
                scores.keys() - purchases[customer],
                key=lambda product: (-scores[product], product),
            )[:10]
        )


def test_recommendations_outperform_best_seller_baseline(spark, data_dir, tmp_path):
    train = purchases_by_customer(data_dir, "<")
    holdout = purchases_by_customer(data_dir, ">=")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = {
        "model": validate_recommendations(
            modelling.recommend_products(spark, data_dir, target=str(tmp_path)), train
        ),
        "best_sellers": {
            customer: [product for product in ranking if product not in purchased][:10]
            for customer, purchased in train.items()
        },
    }
    hits = {
        method: sum(
            len(holdout.get(customer, set()) & set(products))
            for customer, products in by_customer.items()
        )
        for method, by_customer in recommendations.items()
    }
    assert hits["model"] > hits["best_sellers"]
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/quality")
            .select("method", "n_hits")
            .collect()
        )
        == hits
    )


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_purchase_model_matches_recency_auc_and_beats_constant_brier_score(
    spark, data_dir, tmp_path
):
    rows = sorted(
        modelling.repeat_purchase_model(spark, data_dir, target=str(tmp_path)).collect()
    )
    assert (
        [row[:4] for row in rows]
        == query_duckdb(
            data_dir,
            f"""
        SELECT customer_id, count(*) FILTER (age > 0) AS n_sales, min(age) FILTER (age > 0),
               bool_or(age BETWEEN -29 AND 0)
        FROM (SELECT *, DATE '{CUTOFF}' - sale_date AS age FROM wh_sales)
        GROUP BY ALL HAVING n_sales > 0 ORDER BY ALL
    """,
        ).fetchall()
    )

    _, _, recency, labels, probability = map(np.array, zip(*rows))
    model_metrics = (roc_auc(probability, labels), np.mean((probability - labels) ** 2))
    baseline_metrics = (roc_auc(-recency, labels), labels.var())
    assert model_metrics[0] >= baseline_metrics[0] - 0.03
    assert model_metrics[1] < baseline_metrics[1]
    reported = {
        method: tuple(metrics)
        for method, *metrics in spark.read.parquet(f"{tmp_path}/quality").collect()
    }
    assert reported == {
        "model": pytest.approx(model_metrics),
        "baseline": pytest.approx(baseline_metrics),
    }


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    daily_sales = query_duckdb(
        data_dir,
        """
        SELECT category_id, sale_date, sum(quantity)
        FROM wh_sale_items JOIN wh_sales USING (sale_id) JOIN wh_products USING (product_id) GROUP BY ALL
    """,
    )
    units = Counter(
        {
            (category, day): quantity
            for category, day, quantity in daily_sales.fetchall()
        }
    )
    rows = sorted(modelling.forecast_category_demand(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [
        (
            category,
            day,
            units[category, day],
            units[category, CUTOFF + timedelta(offset % 7 - 7)],
        )
        for category in sorted({category for category, day in units if day < CUTOFF})
        for offset in range(28)
        if (day := CUTOFF + timedelta(offset))
    ]
    _, _, actual, naive, forecast = map(np.array, zip(*rows))
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() < abs(naive - actual).sum()


def test_segmentation_features_match_reference_sql(spark, messy_dir, tmp_path):
    assert_matches_sql(
        modelling.customer_segments(spark, messy_dir, target=str(tmp_path)).drop(
            "segment"
        ),
        """
        SELECT customer_id, ((SELECT max(sale_date) FROM wh_sales) - max(sale_date))::INTEGER AS recency_days,
               count(DISTINCT sale_id) AS n_sales,
               coalesce(sum(quantity::BIGINT * (original_price - discount_applied)), 0)::DECIMAL(32,2) AS revenue,
               coalesce(avg((discount_applied > 0)::INTEGER), 0) AS discount_share
        FROM wh_sales LEFT JOIN wh_sale_items USING (sale_id) GROUP BY customer_id
    """,
        messy_dir,
    )
    assert [
        len(feature.centres)
        for feature in spark.read.parquet(f"{tmp_path}/model").collect()
    ] == [5] * 4


def distances_to_centroids(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(100):
        distances = distances_to_centroids(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("data_dir", ["sf0.001", "sf0.01", "sf0.1"], indirect=True)
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    rows = modelling.customer_segments(spark, data_dir).collect()
    _, recency, n_sales, revenue, discount_share, segments = map(np.array, zip(*rows))
    points = np.column_stack(
        [*np.log1p([recency, n_sales, revenue.astype(float).clip(0)]), discount_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    assert set(segments) == set(range(5))
    distances = distances_to_centroids(points, segments)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert np.choose(segments, distances.T).sum() <= 1.25 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("n_unusual", [0, 1, 4])
def test_outliers_get_own_segments_when_other_customers_are_identical(
    spark, tmp_path, n_unusual
):
    sales = [(i, CUTOFF - timedelta(min(i, n_unusual)), i, 1) for i in range(500)]
    items = [(i, i, 1, 1, Decimal(5), Decimal(0)) for i in range(500)]
    rows = modelling.customer_segments(
        spark, write_data_dir(tmp_path, wh_sales=sales, wh_sale_items=items)
    ).collect()
    assert sorted(Counter(row.segment for row in rows).values()) == [
        *[1] * n_unusual,
        500 - n_unusual,
    ]
    assert {row[2:5] for row in rows} == {(1, Decimal(5), 0.0)}
