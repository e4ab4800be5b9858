"""Predict repeat purchases within a month, using logistic regression trained on earlier months."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from tillroll.operators.ranking import with_running_totals
from tillroll.operators.reshape import literal_rows

HORIZON_DAYS = 30
TRAINING_PERIODS = 3

FEATURES = {
    "log_recency": "log(recency_days)",
    "log_sales": "log(n_sales)",
    "log_tenure": "log(tenure_days)",
    "log_month_sales": "log1p(month_sales)",
    "log_quarter_sales": "log1p(quarter_sales)",
}


def customer_snapshots(
    sales: DataFrame, cutoff: date, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Build each buyer's point-in-time features and `bought` label at the cutoff (`periods_back` 0) and earlier dates.

    Training snapshots are offset by whole horizons, so both their features and their labels precede the cutoff.
    `training_periods` limits only the number of training snapshots; features cover a buyer's full prior history.
    """
    daily_counts = (
        sales.groupBy("customer_id", "sale_date")
        .count()
        .selectExpr("*", f"explode(sequence(0, {training_periods})) AS periods_back")
    )
    counts_with_age = daily_counts.withColumn(
        "age",
        F.expr(f"datediff(DATE '{cutoff}', sale_date) - periods_back * {HORIZON_DAYS}"),
    )
    snapshots = counts_with_age.groupBy("customer_id", "periods_back").agg(
        F.expr("sum(count) FILTER (WHERE age > 0) AS n_sales"),
        F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr("sum(if(age BETWEEN 1 AND 30, count, 0)) AS month_sales"),
        F.expr("sum(if(age BETWEEN 1 AND 90, count, 0)) AS quarter_sales"),
        F.expr(f"bool_or(age BETWEEN {1 - HORIZON_DAYS} AND 0) AS bought"),
    )
    return snapshots.where("n_sales > 0").withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression intercept and feature weights for repeat purchases. An unfitted model predicts 0.5."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, snapshots: DataFrame) -> RepeatPurchaseModel:
        """Fit on the `customer_snapshots` before the cutoff, or return an unfitted model if there are none."""
        training = snapshots.where("periods_back > 0").select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("bought").cast("double").alias("label"),
        )
        if training.isEmpty():
            return cls()
        model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            training
        )
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Predict each buyer's `probability` of purchasing within the horizon starting at the cutoff."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return snapshots.where("periods_back = 0").select(
            "customer_id",
            "n_sales",
            "recency_days",
            "bought",
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model coefficients as one row per `term` with its `weight`."""
        terms = {"intercept": self.intercept, **self.weights}
        rows = ({"term": term, "weight": weight} for term, weight in terms.items())
        return literal_rows(spark, rows, "term string, weight double")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (`roc_area`) and Brier score (`squared_error`) for the `model` and the `baseline`.

    The baseline ranks by recency, and its error is that of the best constant probability.
    """
    scores = predictions.selectExpr(
        "bought",
        "stack(2, 'model', probability, 'baseline', double(-recency_days)) AS (method, score)",
    )
    label_counts = scores.groupBy("method", "score").agg(
        F.expr("count_if(bought) AS yes"), F.expr("count_if(NOT bought) AS no")
    )
    ranked = with_running_totals(
        label_counts, ["score"], ["method"], no_up_to=col("no")
    )
    totals = ranked.groupBy("method").agg(
        F.expr("double(sum(yes)) AS yes"),
        F.expr("double(sum(no)) AS no"),
        F.expr("sum(yes * (no_up_to - no / 2)) AS ordered_pairs"),
        F.expr("sum(yes * pow(1 - score, 2) + no * pow(score, 2)) AS errors"),
    )
    return totals.selectExpr(
        "method",
        "try_divide(ordered_pairs, yes * no) AS roc_area",
        "if(method = 'model', errors, yes * no / (yes + no)) / (yes + no) AS squared_error",
    )
