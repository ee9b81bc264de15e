"""Apriori-style frequent itemset mining, adding one product per pass (Agrawal and Srikant, 1994).

Unlike an FP-tree, which must hold all baskets of a product in one task's memory, each pass is
a regular distributed join and count that can spill to disk.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.operators.overlaps import (
    count_baskets_per_product,
    count_shared_baskets,
    explode_pairs_distributed,
)
from ordermill.session import materialize


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return all sorted itemsets of two or more ``products`` that occur in at least ``min_baskets`` baskets."""
    frequent_products = materialize_lookup_table(
        count_baskets_per_product(baskets).filter(F.col("baskets") >= min_baskets)
    )
    baskets = materialize(prune_baskets(baskets, frequent_products))
    pairs = count_shared_baskets(baskets, min_baskets)
    levels = [
        materialize(
            pairs.selectExpr(
                "array(product_a, product_b) AS products", "shared AS baskets"
            )
        )
    ]
    projections = baskets.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS prefix", "product_ids", "1L AS baskets"
    )
    while not levels[-1].isEmpty():
        projections = materialize(_extend_prefixes(projections, levels[-1]))
        candidates = (
            explode_pairs_distributed(projections)
            .groupBy(F.expr("concat(prefix, array(product_a, product_b)) AS products"))
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(candidates.filter(F.col("baskets") >= min_baskets)))
    return reduce(DataFrame.union, levels)


def prune_baskets(baskets: DataFrame, frequent_products: DataFrame) -> DataFrame:
    """Restrict baskets to ``frequent_products`` and drop those left with fewer than two products."""
    return (
        baskets.filter("size(product_ids) > 1")
        .selectExpr("basket_id", "explode(product_ids) AS product_id")
        .join(frequent_products, "product_id", "left_semi")
        .groupBy("basket_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .filter("size(product_ids) > 1")
    )


def _extend_prefixes(projections: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend the prefix by each product in turn, keeping the later products that form a frequent itemset with it.

    Baskets with the same prefix and remaining products are merged into one projection with a ``baskets``
    count, so the data shrinks quickly as the prefixes grow.
    """
    extensions = frequent_itemsets.groupBy(
        F.expr("slice(products, 1, size(products) - 1) AS prefix")
    ).agg(F.collect_list(F.element_at("products", -1)).alias("extensions"))
    extended_projections = (
        projections.filter("size(product_ids) > 2")
        .selectExpr(
            "*",
            "posexplode(slice(product_ids, 1, size(product_ids) - 2)) AS (position, product_id)",
        )
        .selectExpr(
            "array_append(prefix, product_id) AS prefix",
            "slice(product_ids, position + 2, size(product_ids)) AS product_ids",
            "baskets",
        )
    )
    return (
        join_per_key(extended_projections, extensions, ["prefix"])
        .groupBy(
            "prefix",
            F.array_intersect("product_ids", "extensions").alias("product_ids"),
        )
        .agg(F.sum("baskets").alias("baskets"))
        .filter("size(product_ids) >= 2")
    )
