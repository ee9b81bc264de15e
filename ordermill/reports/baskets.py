"""Market basket analysis: product co-occurrence, co-purchase graphs and buyer similarity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.graphs import connected_components, pagerank
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.operators.overlaps import (
    PAIR_KEY,
    count_baskets_per_product,
    build_order_baskets,
    count_shared_baskets,
    find_similar_pairs,
    with_basket_counts,
)
from ordermill.session import materialize
from ordermill.sources.datasets import read_orders


def mine_association_rules(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_orders`` orders."""
    baskets = build_order_baskets(orders)
    pairs = with_basket_counts(
        count_shared_baskets(baskets, min_orders),
        materialize_lookup_table(count_baskets_per_product(baskets)),
    )
    return pairs.selectExpr(
        *PAIR_KEY,
        "shared AS pair_orders",
        "shared / baskets_a AS confidence_ab",
        "shared / baskets_b AS confidence_ba",
        f"double(shared) * {baskets.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def mine_frequent_itemsets(
    orders: DataFrame, min_orders: int = 10, inverse_min_support: int = 2_000
) -> DataFrame:
    """Return itemsets of any size with at least ``min_orders`` orders and support >= ``1 / inverse_min_support``."""
    baskets = build_order_baskets(orders)
    order_count = baskets.count()
    return find_frequent_itemsets(
        baskets, max(min_orders, math.ceil(order_count / inverse_min_support))
    ).selectExpr(
        "array_join(products, '|') AS product_set",
        "size(products) AS set_size",
        "baskets AS order_count",
        f"try_divide(baskets, {order_count}) AS support",
    )


def find_product_components(
    orders: DataFrame, min_orders: int = 3, min_jaccard_percent: int = 5
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` orders and their order sets have a
    Jaccard similarity of at least ``min_jaccard_percent``. Each component is labeled with its lowest product ID.
    """
    baskets = build_order_baskets(orders)
    basket_counts = materialize_lookup_table(count_baskets_per_product(baskets))
    edges = materialize(
        with_basket_counts(count_shared_baskets(baskets, min_orders), basket_counts)
        .filter(
            f"shared * 100 >= (baskets_a + baskets_b - shared) * {min_jaccard_percent}"
        )
        .selectExpr("product_a AS one", "product_b AS other")
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    degrees = (
        edges.selectExpr("explode(array(one, other)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    component_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    products = (
        basket_counts.join(components, "product_id", "left")
        .join(degrees, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    return join_per_key(products, component_sizes, ["group_id"], "left").selectExpr(
        "product_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(count, 0) AS links",
    )


def compute_product_pagerank(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Compute product PageRank on the co-purchase graph, with edges weighted by shared order count."""
    edges = count_shared_baskets(build_order_baskets(orders), min_orders).toDF(
        "one", "other", "weight"
    )
    return pagerank(edges).withColumnRenamed("node", "product_id")


def compute_buyer_similarity(
    orders: DataFrame, min_similarity: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``."""
    purchases = orders.selectExpr(
        "customer_id AS basket_id", "explode(product_ids) AS product_id"
    ).distinct()
    pairs = find_similar_pairs(materialize(purchases), min_similarity, min_buyers)
    return pairs.withColumnRenamed("shared", "shared_buyers")


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together."""
    return mine_association_rules(read_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of products that frequently appear in the same order."""
    return mine_frequent_itemsets(read_orders(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product groups from co-purchases, since events have no product category."""
    return find_product_components(read_orders(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each product in the co-purchase graph."""
    return compute_product_pagerank(read_orders(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with similar buyer sets, even if purchased in separate orders."""
    return compute_buyer_similarity(read_orders(spark, data_dir))
