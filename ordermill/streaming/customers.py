"""The customer dimension, bootstrapped from the archive and updated incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.money import total
from ordermill.operators.events import valid_events
from ordermill.operators.joins import broadcast_if_small
from ordermill.operators.orders import (
    TOPIC_PRECEDENCE,
    extract_archive_orders,
    normalize_orders,
)
from ordermill.session import checkpoint
from ordermill.sources import folders
from ordermill.sources.catalog import CUSTOMER_LEDGER, HISTORY_ORDERS, LIVE_CUSTOMERS
from ordermill.sources.tables import read_table
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import VersionedTable, Warehouse
from ordermill.streaming.changes import leading_copies, record_leaders
from ordermill.streaming.runner import StreamRunConfig, scratch_run


def _to_signed_totals(orders: DataFrame, sign: int = 1) -> DataFrame:
    time_exprs = ("event_time AS first_seen", "event_time AS last_seen")
    return orders.selectExpr(
        "customer_id",
        *time_exprs,
        f"{sign}L AS order_count",
        f"{sign} * price AS revenue",
    )


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("customer_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
    )


def _update_customers(
    customers: VersionedTable, ledger: VersionedTable, version: int
) -> None:
    """Upsert the customers affected by one ledger version.

    Orders are added to or subtracted from the stored totals. Unlike a sum, a min or max timestamp cannot be
    retracted, so the few customers whose first or last order was deleted are recomputed from the ledger.
    """
    changes = ledger.changes(version)
    inserts = changes.filter("NOT deleted")
    deletes = changes.filter("deleted")
    totals = _to_signed_totals(inserts)
    if version > 1:
        affected_ids = broadcast_if_small(changes.select("customer_id").distinct())
        totals = checkpoint(
            _merge_totals(
                totals.union(customers.read(before=version, matching=affected_ids))
            )
        )
        boundary_deletes = deletes.join(totals, "customer_id").filter(
            "event_time IN (first_seen, last_seen)"
        )
        recompute_ids = checkpoint(boundary_deletes.select("customer_id").distinct())
        totals = totals.union(_to_signed_totals(deletes, -1))
        if not recompute_ids.isEmpty():
            totals = (
                totals.join(recompute_ids, "customer_id", "left_anti")
                .unionByName(
                    _to_signed_totals(
                        ledger.read(matching=broadcast_if_small(recompute_ids))
                    )
                )
                .unionByName(recompute_ids, allowMissingColumns=True)
            )
    customers.write(_merge_totals(totals), version, deleted=F.isnull("order_count"))


def start_customer_totals(
    archive: DataFrame, topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Bootstrap customer totals from the archive, then add topic orders that are not in the archive.

    Archived orders are persisted on the first run and streamed once, taking precedence over any duplicates
    on the topic. After that their ids are in the state store, and the history is not read again.
    """
    spark = warehouse.spark
    if not folders.is_complete(spark, warehouse.path(HISTORY_ORDERS)):
        warehouse.replace(HISTORY_ORDERS, extract_archive_orders(archive))
    history = spark.readStream.schema(HISTORY_ORDERS.schema).parquet(
        warehouse.path(HISTORY_ORDERS)
    )
    live = HISTORY_ORDERS.conform(
        normalize_orders(valid_events(topic.stream())), *TOPIC_PRECEDENCE
    )
    # Historical orders have a null topic position, and nulls sort first.
    deduplicated = leading_copies(
        live.unionByName(history, allowMissingColumns=True),
        ["order_id"],
        TOPIC_PRECEDENCE,
    )
    ledger = warehouse.versioned(CUSTOMER_LEDGER)
    customers = warehouse.versioned(LIVE_CUSTOMERS)

    def write_batch(batch: DataFrame, version: int) -> None:
        record_leaders(ledger, batch, version)
        _update_customers(customers, ledger, version)

    return run.start(deduplicated, write_batch, ledger, customers)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the archive, stream the topic, and return every customer's final totals."""
    warehouse, run = scratch_run(spark, "customer-totals")
    archive = read_table(spark, data_dir, "order_archive")
    start_customer_totals(
        archive, open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return warehouse.read(LIVE_CUSTOMERS)
