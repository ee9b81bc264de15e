"""Rank orders by how far they deviate from the customer's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import DAY_MILLIS
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import with_rank
from ordermill.session import materialize
from ordermill.sources.datasets import read_orders

# Weight of the global prior in each customer's baseline, expressed as a number of orders.
PRIOR_ORDERS = 3

_CLOCK_ANGLE = f"2 * pi() * (timestamp_ms % {DAY_MILLIS}) / {DAY_MILLIS}"
# Encode time of day cyclically so that 23:59 is close to 00:01.
_FEATURES = {
    "amount": "log1p(price)",
    "quantity": "ln(units)",
    "novelty": "coalesce(one_off_products, 0) / products",
    "clock_x": f"cos({_CLOCK_ANGLE})",
    "clock_y": f"sin({_CLOCK_ANGLE})",
}
# Floor on each customer's variance, as a fraction of the global variance.
_MIN_VARIANCE_SHARE = 0.25


def _build_order_features(orders: DataFrame) -> DataFrame:
    """Compute each order's features. Novelty is the share of its products in none of the customer's other orders."""
    row_id = F.monotonically_increasing_id().alias("serial")
    orders = materialize(
        orders.select(
            row_id,
            "order_id",
            "customer_id",
            "timestamp_ms",
            "price",
            "units",
            "product_ids",
        )
    )
    one_off_counts = (
        orders.selectExpr("customer_id", "serial", "explode(product_ids) AS product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"), F.min("serial").alias("serial"))
        .filter("times = 1")
        .groupBy("serial")
        .agg(F.count("*").alias("one_off_products"))
    )
    return (
        orders.withColumn("products", F.size("product_ids"))
        .join(one_off_counts, "serial", "left")
        .selectExpr(
            "order_id",
            "customer_id",
            "timestamp_millis(timestamp_ms) AS event_time",
            "price",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def _deviation(feature: str, global_mean: float, global_variance: float) -> str:
    """Return SQL for a leave-one-out z-score, with the customer's moments shrunk towards the global ones."""
    weight = f"(order_count - 1 + {PRIOR_ORDERS})"
    prior_sum_squares = PRIOR_ORDERS * (global_variance + global_mean**2)
    mean = f"(({feature}_sum - {feature} + {PRIOR_ORDERS * global_mean}D) / {weight})"
    variance = f"({feature}_squares - {feature} * {feature} + {prior_sum_squares}D) / {weight} - {mean} * {mean}"
    min_variance = max(global_variance * _MIN_VARIANCE_SHARE, 1e-9)
    return f"({feature} - {mean}) / sqrt(greatest({variance}, {min_variance}D))"


def rank_order_anomalies(orders: DataFrame) -> DataFrame:
    """Rank all orders by the Euclidean norm of their amount, quantity, novelty and hour deviations.

    Each order is excluded from its customer's statistics, so an outlier cannot mask itself.
    Customers with few orders are scored mostly against the global prior.
    """
    features = materialize(_build_order_features(orders))
    global_stats = features.selectExpr(
        *(
            f"struct(coalesce(avg({name}), 0), coalesce(var_pop({name}), 0)) AS {name}"
            for name in _FEATURES
        )
    ).first()
    customer_stats = features.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        *(F.sum(name).alias(f"{name}_sum") for name in _FEATURES),
        *(F.expr(f"sum({name} * {name}) AS {name}_squares") for name in _FEATURES),
    )
    z_scores = {name: _deviation(name, *global_stats[name]) for name in _FEATURES}
    deviations = {
        "amount": z_scores["amount"],
        "quantity": z_scores["quantity"],
        "novelty": f"greatest({z_scores['novelty']}, 0)",
        "hour": f"hypot({z_scores['clock_x']}, {z_scores['clock_y']}) / sqrt(2)",
    }
    reasons = ", ".join(
        f"struct(abs({name}_deviation) AS size, '{name}' AS reason)"
        for name in deviations
    )
    scored = (
        features.join(materialize_lookup_table(customer_stats), "customer_id")
        .selectExpr(
            "order_id",
            "customer_id",
            "event_time",
            "price",
            "order_count - 1 AS other_orders",
            *(f"{expr} AS {name}_deviation" for name, expr in deviations.items()),
        )
        .selectExpr(
            "*",
            f"greatest({reasons}).reason AS main_reason",
            f"round(sqrt({' + '.join(f'pow({name}_deviation, 2)' for name in deviations)}), 6) AS score",
        )
    )
    return with_rank(scored, [F.desc("score"), "order_id"], "anomaly_rank")


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all archived orders against their customer's baseline; ``anomaly_rank`` 1 is the most anomalous."""
    return rank_order_anomalies(read_orders(spark, data_dir))
