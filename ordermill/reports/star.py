"""Star schema tables, computed directly from the archive without being persisted."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.star import (
    customer_dimension,
    date_dimension,
    item_fact,
    order_fact,
    product_dimension,
)
from ordermill.sources.datasets import read_orders


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its event time, date and exact price."""
    return order_fact(read_orders(spark, data_dir))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, with its line total."""
    return item_fact(read_orders(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with at least one order."""
    return customer_dimension(read_orders(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with at least one order."""
    return product_dimension(read_orders(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contiguous date dimension covering all orders."""
    return date_dimension(read_orders(spark, data_dir))
