"""Readers for the cleaned input datasets that most reports build on."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.orders import extract_archive_orders
from ordermill.sources.tables import read_table


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated orders from the archive, with amounts rounded to cents."""
    return extract_archive_orders(read_table(spark, data_dir, "order_archive"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured requests, deduplicated by ``request_id``."""
    return read_table(spark, data_dir, "order_requests").dropDuplicates(["request_id"])
