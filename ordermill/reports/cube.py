"""Ad-hoc sales reports from the star schema, grouped by any dimension attributes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.money import total
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.star import (
    customer_dimension,
    date_dimension,
    item_fact,
    product_dimension,
)
from ordermill.session import materialize
from ordermill.sources.catalog import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
)
from ordermill.sources.datasets import read_orders
from ordermill.sources.warehouse import Table, Warehouse

# customer_since and product_since are the months in which the customer and product were first seen.
ATTRIBUTES = (
    "customer_id",
    "product_id",
    *DIM_DATE.columns,
    "customer_since",
    "product_since",
)


def aggregate_sales(
    table_reader: Callable[[Table], DataFrame],
    by: Sequence[str],
    top: int | None = None,
) -> DataFrame:
    """Aggregate order count, units and line revenue over the ``by`` attributes, reading only required dimensions."""
    if unknown_attributes := set(by) - set(ATTRIBUTES):
        raise ValueError(f"unknown attributes: {sorted(unknown_attributes)}")
    order_lines = table_reader(FACT_ORDER_ITEMS).withColumnRenamed(
        "order_date", "calendar_date"
    )
    if set(by) & DIM_DATE.columns.keys():
        order_lines = order_lines.join(
            materialize_lookup_table(table_reader(DIM_DATE)), "calendar_date"
        )
    for attribute, dimension in {
        "customer_since": DIM_CUSTOMER,
        "product_since": DIM_PRODUCT,
    }.items():
        if attribute in by:
            first_month = F.trunc(utc_date("first_seen"), "month").alias(attribute)
            order_lines = order_lines.join(
                materialize_lookup_table(
                    table_reader(dimension).select(*dimension.key, first_month)
                ),
                list(dimension.key),
            )
    report = order_lines.groupBy(*by).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        total("line_total").alias("revenue"),
    )
    return report if top is None else report.orderBy(F.desc("revenue"), *by).limit(top)


def warehouse_sales(
    warehouse: Warehouse, by: Sequence[str], top: int | None = None
) -> DataFrame:
    """Aggregate warehouse sales by the given attributes, optionally keeping only the ``top`` groups by revenue."""
    return aggregate_sales(warehouse.read, by, top)


def sales_report(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = (
        "calendar_year",
        "calendar_month",
        "is_weekend",
        "customer_since",
        "product_since",
    ),
) -> DataFrame:
    """Report sales, grouped by default by month, weekend flag, and customer and product first-seen month."""
    columns = [
        "order_hash",
        "order_id",
        "customer_id",
        "event_time",
        "order_date",
        "items",
    ]
    orders = materialize(read_orders(spark, data_dir).select(*columns))
    builders = {
        FACT_ORDER_ITEMS: item_fact,
        DIM_CUSTOMER: customer_dimension,
        DIM_PRODUCT: product_dimension,
        DIM_DATE: date_dimension,
    }
    return aggregate_sales(lambda table: builders[table](orders), by)
