"""Main batch job: aggregate topic records into daily order counts and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.calendar import daily_totals
from ordermill.operators.events import split_valid_and_rejected
from ordermill.operators.orders import (
    TOPIC_PRECEDENCE,
    deduplicate_orders,
    with_date_and_cents,
)
from ordermill.plans.steps import LoadCounts, checked_once, count_load
from ordermill.sources.catalog import DAILY_REVENUE, QUARANTINED_RECORDS
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse, scratch_warehouse


def load_daily_revenue(topic: Topic, warehouse: Warehouse) -> LoadCounts:
    """Run a full refresh of the daily revenue and quarantine tables from the topic.

    Revenue is the sum of stated order prices by UTC event date, including late-arriving orders.
    The topic is read and parsed once; items are dropped immediately after validation.
    """
    with checked_once(
        topic.read(), event_columns=["order_id", "price", "timestamp_ms"]
    ) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        warehouse.replace(QUARANTINED_RECORDS, rejected)
        orders = deduplicate_orders(with_date_and_cents(valid), TOPIC_PRECEDENCE)
        revenue_by_day = warehouse.replace(DAILY_REVENUE, daily_totals(orders))
        return count_load(
            validated, revenue_by_day.agg(F.sum("order_count")).first()[0] or 0
        )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into the warehouse and return daily order counts and revenue."""
    warehouse = scratch_warehouse(spark, "daily-revenue")
    load_daily_revenue(open_stored_topic(spark, data_dir), warehouse)
    return warehouse.read(DAILY_REVENUE)
