"""Entity resolution for customers and products duplicated in the dimensions under variants of the same id."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.session import materialize
from ordermill.sources.datasets import read_orders


def normalize_id(id_col: str) -> Column:
    """Trim whitespace from an id, apply full Unicode uppercasing, then normalize it to NFC.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF and should be applied to distinct ids.
    """
    normalize_udf = F.pandas_udf(
        lambda ids: ids.map(lambda value: unicodedata.normalize("NFC", value.upper())),
        "string",
    )
    return normalize_udf(F.btrim(id_col, F.lit(" \t\r\n")))


def resolve_canonical_ids(orders: DataFrame) -> DataFrame:
    """Map each customer and product id to a ``canonical_id`` shared by all variants with the same normalized form.

    The canonical id is the variant with the most orders, with ties broken by the lowest id. ``group_orders`` counts an
    order once even if it contains several variants. That needs a distinct count, run only for the few groups with
    multiple variants.
    """
    variant_keys = ["dimension", "raw_id"]
    group_keys = ["dimension", "plain"]
    dimension_ids_sql = "array_append(transform(product_ids, id -> ('product', id)), ('customer', customer_id AS id))"
    materialized_orders = materialize(
        orders.select("order_id", "customer_id", "product_ids")
    )
    id_occurrences = materialized_orders.selectExpr(
        "order_id", f"inline({dimension_ids_sql}) AS (dimension, raw_id)"
    )

    variants = id_occurrences.groupBy(*variant_keys).agg(
        F.count("*").alias("order_count")
    )
    variants = materialize(variants.withColumn("plain", normalize_id("raw_id")))
    canonical_ids = variants.groupBy(*group_keys).agg(
        F.expr("min(struct(-order_count, raw_id)).raw_id AS canonical_id"),
        F.count("*").alias("spellings"),
    )
    id_mapping = materialize(join_per_key(variants, canonical_ids, group_keys))
    group_order_counts = (
        id_occurrences.join(
            materialize_lookup_table(id_mapping.where("spellings > 1")), variant_keys
        )
        .groupBy(*group_keys)
        .agg(F.count_distinct("order_id").alias("group_orders"))
    )
    return join_per_key(id_mapping, group_order_counts, group_keys, "left").selectExpr(
        *variant_keys,
        "canonical_id",
        "order_count",
        "spellings",
        "coalesce(group_orders, order_count) AS group_orders",
    )


def resolve_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every customer and product id to its canonical id."""
    return resolve_canonical_ids(read_orders(spark, data_dir))
