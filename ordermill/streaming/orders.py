"""Streaming order deduplication and fact table upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.money import total
from ordermill.operators.events import valid_events
from ordermill.operators.orders import explode_order_items, normalize_orders
from ordermill.sources.catalog import (
    DISTINCT_ORDERS,
    LIVE_ORDER_ITEMS,
    LIVE_ORDERS,
    LIVE_QUARANTINE,
)
from ordermill.sources.tables import read_table
from ordermill.sources.topic import FolderTopic, Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.changes import (
    record_leaders,
    records_and_verdicts,
    split_verdicts,
)
from ordermill.streaming.runner import StreamRunConfig, run_with_restart, scratch_run


def start_deduplication(
    topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Append the first valid record for each order, and drop duplicates no matter how late they arrive.

    Only order ids are kept in state.
    """
    output = warehouse.versioned(DISTINCT_ORDERS)
    orders = DISTINCT_ORDERS.conform(normalize_orders(valid_events(topic.stream())))
    return run.start(orders.dropDuplicates(["order_id"]), output.write, output)


def start_fact_upserts(
    topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert into the order and item fact tables, and quarantine each invalid record once.

    A duplicate with an earlier event time replaces the stored order and all its items.
    """
    ledger = warehouse.versioned(LIVE_ORDERS)
    items = warehouse.versioned(LIVE_ORDER_ITEMS)
    quarantine = warehouse.versioned(LIVE_QUARANTINE)

    def write_batch(batch: DataFrame, version: int) -> None:
        orders, rejected = split_verdicts(batch)
        quarantine.write(rejected, version)
        items.write(
            explode_order_items(record_leaders(ledger, orders, version)),
            version,
            deleted=F.col("deleted"),
        )

    return run.start(
        records_and_verdicts(topic.stream()), write_batch, quarantine, ledger, items
    )


def stream_deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return one deduplicated record per order."""
    warehouse, run = scratch_run(spark, "deduplication")
    start_deduplication(
        open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    deduplicated = warehouse.read(DISTINCT_ORDERS)
    return deduplicated.select(
        "order_id",
        "partition_id",
        "record_offset",
        "customer_id",
        "event_time",
        "price",
    )


def stream_orders_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, with a restart midway; return each stored order with the totals of its stored items."""
    warehouse, run = scratch_run(spark, "fact-upserts")
    run_with_restart(
        read_table(spark, data_dir, "order_topic"),
        "record_time",
        lambda input_dir: start_fact_upserts(
            FolderTopic(spark, input_dir), warehouse, run
        ),
    )
    return orders_with_item_totals(warehouse)


def orders_with_item_totals(warehouse: Warehouse) -> DataFrame:
    """Return the live order facts with each order's row count and total from the item fact table."""
    items = warehouse.read(LIVE_ORDER_ITEMS)
    totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"), total("line_total").alias("item_total")
    )
    orders = warehouse.read(LIVE_ORDERS).select(
        "order_id", "customer_id", "event_time", "order_date", "price"
    )
    return orders.join(totals, "order_id", "left")
