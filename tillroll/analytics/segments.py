"""Customer segmentation: cluster buyers by recency, frequency, spend and discount usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tillroll.operators.reshape import literal_rows
from tillroll.runtime.session import run_concurrently

FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "log1p(n_sales)",
    "spend": "log1p(greatest(revenue, 0))",
    "discount_share": "discount_share",
}


def segment_buyers(
    buyers: DataFrame, n_segments: int = 5, n_starts: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster the rows of `buyer_features` by k-means on standardised features, keeping the best of `n_starts` fits.

    Returns the buyers with their `segment`, and a model table with one row per `feature`: the `mean` and standard
    `deviation` used for scaling, and the standardised cluster `centres` indexed by segment.
    """
    feature_stats = buyers.selectExpr(
        *(
            f"struct(avg({expr}) AS mean, if(min({expr}) < max({expr}), stddev_pop({expr}), 0) AS deviation) AS {name}"
            for name, expr in FEATURES.items()
        )
    ).first()
    if n_segments > 1 and any(stats.deviation for stats in feature_stats):
        standardised = (
            (
                (F.expr(expr) - stats.mean) / stats.deviation
                if stats.deviation
                else lit(0.0)
            )
            for expr, stats in zip(FEATURES.values(), feature_stats)
        )
        features_df = buyers.withColumn(
            "features", array_to_vector(array(*standardised))
        )
        best_model = _fit_best_kmeans(features_df, n_segments, n_starts)
        segmented, centroids = (
            best_model.transform(features_df).drop("features"),
            best_model.clusterCenters(),
        )
    else:
        # MLlib cannot fit a single cluster. Its centroid is the mean, which is zero after standardisation.
        segmented, centroids = buyers.withColumn("segment", lit(0)), [
            [0.0] * len(FEATURES)
        ]

    model_rows = (
        {"feature": name, **stats.asDict(), "centres": coordinates}
        for name, stats, coordinates in zip(FEATURES, feature_stats, zip(*centroids))
    )
    schema = "feature string, mean double, deviation double, centres array<double>"
    return segmented, literal_rows(buyers.sparkSession, model_rows, schema)


def _fit_best_kmeans(
    features_df: DataFrame, n_segments: int, n_starts: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # One initialisation step per segment finds enough distinct points even when most buyers have the same features.
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            initSteps=n_segments,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        return kmeans.fit(features_df)

    return min(
        run_concurrently(features_df.sparkSession, fit, range(n_starts)),
        key=lambda model: model.summary.trainingCost,
    )
