"""Recommend products that a customer has not purchased yet."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.ids import prepend_key_hash
from ordermill.models import HOLDOUT_START
from ordermill.operators.dedup import top_per_key
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import BLOCK_WIDTH, with_rank
from ordermill.operators.overlaps import (
    count_baskets_per_product,
    build_order_baskets,
    count_shared_baskets,
)
from ordermill.session import materialize
from ordermill.sources.datasets import read_orders

MIN_RULE_ORDERS = 3
MIN_CONFIDENCE = 0.05
CANDIDATES_PER_TASK = 1_000_000

# Pseudocount of orders without the consequent, to avoid inflated confidence for rarely sold products.
_CONFIDENCE_PRIOR = 10

# Salted join key: ``strip`` splits a product's buyers into bounded buckets so best sellers do not cause skew.
_STRIP_KEY = ["place", "strip"]


def _mine_association_rules(baskets: DataFrame, popularity: DataFrame) -> DataFrame:
    """Mine association rules from antecedent ``place`` to consequent ``partner_place``, with smoothed confidence.

    Each rule is replicated for every salt bucket (``strip``) of its antecedent.
    """
    return (
        count_shared_baskets(baskets, MIN_RULE_ORDERS)
        .selectExpr(
            "stack(2, product_a, product_b, product_b, product_a) AS (product_id, partner)",
            "shared",
        )
        .join(popularity, "product_id")
        .join(
            popularity.selectExpr("product_id AS partner", "place AS partner_place"),
            "partner",
        )
        .selectExpr(
            "place",
            "strips",
            "partner_place",
            f"shared / (baskets + {_CONFIDENCE_PRIOR}) AS confidence",
        )
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
        .selectExpr(
            "place",
            "explode(sequence(0L, strips - 1)) AS strip",
            "partner_place",
            "confidence",
        )
    )


def _sum(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _repartition_by_candidates(
    df: DataFrame, num_candidates: int, *keys: str
) -> DataFrame:
    """Repartition based on the expected ``num_candidates`` to bound the number each task aggregates.

    Spark sizes tasks by input bytes, which underestimates the work for rows that have yet to be expanded.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(default_parallelism, ceil(num_candidates / CANDIDATES_PER_TASK)), *keys
    )


def generate_recommendations(orders: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` of the highest-scoring unpurchased products for each customer.

    A product's score is its mean rule confidence over the customer's purchases, plus its share of
    all purchases. Products with no matching rule rank by that share alone, so for a customer with
    n products the n + ``top_k`` most popular are the only additional candidates. The result is
    equivalent to scoring every product for every customer, at a cost linear in purchases.
    """
    baskets = build_order_baskets(orders, "customer_id")
    popularity = materialize_lookup_table(
        with_rank(
            count_baskets_per_product(baskets),
            [F.desc("baskets"), "product_id"],
            "place",
        )
    )
    popularity = popularity.withColumn("strips", F.ceil(F.col("baskets") / BLOCK_WIDTH))
    total_purchases = _sum(popularity, "baskets") or 1
    # From here on, identify products by popularity rank (``place``), which is cheaper to shuffle than the ID.
    purchases = materialize(
        baskets.selectExpr("customer_id", "explode(product_ids) AS product_id")
        .join(popularity, "product_id")
        .withColumn("strip", F.pmod(F.xxhash64("customer_id"), "strips"))
        .groupBy("customer_id", *_STRIP_KEY)
        .agg(F.count("*").alias("times"))
    )
    customers = materialize_lookup_table(
        purchases.groupBy("customer_id").agg(
            F.sum("times").alias("all_times"), (F.count("*") + top_k).alias("depth")
        )
    )

    rules = materialize_lookup_table(_mine_association_rules(baskets, popularity))
    num_rule_candidates = _sum(
        purchases.groupBy(_STRIP_KEY).count().join(rules, _STRIP_KEY), "count"
    )
    num_popular_candidates = _sum(customers, "depth")

    rule_candidates = (
        _repartition_by_candidates(
            purchases.join(customers, "customer_id"),
            max(num_rule_candidates, total_purchases),
            *_STRIP_KEY,
        )
        .join(rules, _STRIP_KEY)
        .selectExpr(
            "customer_id",
            "partner_place AS place",
            "confidence * times / all_times AS affinity",
        )
    )
    rank_blocks = customers.selectExpr(
        "*", f"explode(sequence(1L, depth, {BLOCK_WIDTH}L)) AS first_place"
    )
    popular_candidates = _repartition_by_candidates(
        rank_blocks, num_popular_candidates, "customer_id", "first_place"
    ).selectExpr(
        "customer_id",
        f"explode(sequence(first_place, least(depth, first_place + {BLOCK_WIDTH - 1}))) AS place",
    )
    unpurchased = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(
            _repartition_by_candidates(purchases, total_purchases, *_STRIP_KEY),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "place")
        .agg(F.sum("affinity").alias("affinity"), F.max("times").alias("times"))
        .filter("times IS NULL")
        .join(popularity, "place")
        # Round so that the ranking does not depend on floating-point summation order.
        .withColumn(
            "score",
            F.expr(
                f"rint(coalesce(affinity, 0) * 1e12) / 1e12 + baskets / {total_purchases}"
            ),
        )
    )
    recommendations = top_per_key(
        unpurchased,
        prepend_key_hash("customer_id"),
        [F.desc("score"), "product_id"],
        top_k,
        "product_rank",
    )
    return recommendations.select("customer_id", "product_rank", "product_id", "score")


def recommend_products(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Recommend up to ten products per customer, based on orders before ``start``."""
    return generate_recommendations(
        read_orders(spark, data_dir).filter(F.col("order_date") < start)
    )
