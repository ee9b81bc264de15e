"""Repeat purchase prediction and customer segmentation."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.models import HOLDOUT_START
from ordermill.reports.customers import customer_activity
from ordermill.session import cached, checkpoint, materialize
from ordermill.sources.datasets import read_orders

# The last feature is recency relative to the customer's typical interval between orders.
_REPEAT_FEATURES = (
    "ln(recency)",
    "ln(tenure)",
    "ln(order_days)",
    "log1p(recent_order_days)",
    "log1p(recency * order_days / (tenure - recency + 28))",
)
_SEGMENT_FEATURES = ("recency_days", "order_count", "revenue")
# K-means stops when the centroids move by less than this fraction of the RMS point-to-centroid distance.
_CONVERGENCE_TOLERANCE = 5e-3


def _build_snapshots(orders: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Build each customer's features and label as of ``start`` and, for training, as of ``horizon_days`` earlier."""
    past_order_age = F.when(F.col("age") > 0, F.col("age"))
    return (
        orders.select("customer_id", "order_date")
        .distinct()
        .selectExpr("*", "explode(array(true, false)) AS for_training")
        .withColumn(
            "age",
            F.expr(
                f"datediff(DATE '{start}', order_date) - if(for_training, {horizon_days}, 0)"
            ),
        )
        .groupBy("customer_id", "for_training")
        .agg(
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            F.count(past_order_age).alias("order_days"),
            F.sum(F.pow(0.5, past_order_age / 28)).alias("recent_order_days"),
            F.bool_or(F.col("age").between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter("order_days > 0")
    )


def predict_repeat_probabilities(
    orders: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return each existing customer's probability of ordering within ``horizon_days`` of ``start``, and the outcome.

    Only customers with an order before ``start`` are scored. A logistic regression is trained on the previous
    period, whose labels are known before ``start``. If there is not enough history, every probability is 0.5.
    """
    snapshots = materialize(_build_snapshots(orders, start, horizon_days)).withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_REPEAT_FEATURES)})"))
    )
    current = snapshots.filter("NOT for_training")
    with cached(
        snapshots.filter("for_training").selectExpr(
            "features", "double(ordered_again) AS label"
        )
    ) as training:
        if training.isEmpty():
            scored = current.withColumn("probability", F.lit(0.5))
        else:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, predictionCol="probability"
            )
            scored = regression.fit(training).transform(current)
    return scored.select("customer_id", "probability", "ordered_again")


def assign_customer_segments(
    activity: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column using k-means on standardised log recency, frequency and spend (RFM).

    Segments are numbered in ascending order of spend. Customers with identical features form one weighted point.
    There are fewer than ``n_segments`` segments only if there are fewer distinct points than that.
    """
    log_features = [F.log1p(name) for name in _SEGMENT_FEATURES]
    stats = activity.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features = array_to_vector(F.array(*scaled_features))
    distinct = (
        activity.groupBy(*_SEGMENT_FEATURES)
        .count()
        .sortWithinPartitions(*_SEGMENT_FEATURES)
    )
    points = checkpoint(distinct.select(features.alias("features"), "count"))
    n_points, n_customers = points.agg(F.count("*"), F.sum("count")).first()
    if min(n_segments, n_points) < 2:
        return activity.withColumn("segment", F.lit(0))

    # An extreme outlier can consume a whole k-means|| initialisation step, so run one step per segment.
    k_means = KMeans(
        k=min(n_segments, n_points),
        weightCol="count",
        initSteps=n_segments,
        seed=seed,
        maxIter=1,
    )
    rms_distance = math.sqrt(k_means.fit(points).summary.trainingCost / n_customers)
    model = k_means.setParams(
        maxIter=200, tol=_CONVERGENCE_TOLERANCE * rms_distance
    ).fit(points)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = F.lit(
        sorted(range(len(centroid_spends)), key=centroid_spends.__getitem__)
    )
    assigned = model.transform(activity.withColumn("features", features))
    return assigned.select(
        *activity.columns,
        (F.array_position(clusters_by_spend, F.col("prediction")) - 1)
        .cast("int")
        .alias("segment"),
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return each customer's probability of ordering again within four weeks, and the actual outcome."""
    return predict_repeat_probabilities(read_orders(spark, data_dir), start)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five k-means segments."""
    return assign_customer_segments(customer_activity(read_orders(spark, data_dir)))
