"""Quarantine invalid topic records and replay those that can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.events import repair_events, split_valid_and_rejected
from ordermill.operators.joins import join_per_key
from ordermill.operators.orders import normalize_orders
from ordermill.plans.steps import ReconciliationError, checked_once
from ordermill.session import cached
from ordermill.sources.catalog import (
    QUARANTINED_RECORDS,
    RECOVERED_EVENTS,
    UNRECOVERED_RECORDS,
    VALID_EVENTS,
)
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse, scratch_warehouse

_POSITION_COLUMNS = ("partition_id", "record_offset")


def split_topic(topic: Topic, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write valid events as typed rows and quarantine the rest with their raw bytes and rejection reasons.

    Returns both tables as written. Raises ``ReconciliationError`` if their combined row count differs
    from the number of records read.
    """
    with checked_once(topic.read()) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        valid = warehouse.replace(VALID_EVENTS, normalize_orders(valid))
        rejected = warehouse.replace(QUARANTINED_RECORDS, rejected)
        read_count = validated.count()
        stored_count = (
            valid.select(*_POSITION_COLUMNS)
            .union(rejected.select(*_POSITION_COLUMNS))
            .count()
        )
    if read_count != stored_count:
        raise ReconciliationError(
            f"{read_count} records were read but {stored_count} were stored"
        )
    return valid, rejected


def replay_quarantine(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Repair records quarantined by ``split_topic`` and return the recovered events and unrecovered records.

    ``is_new`` marks recovered events whose order ID is not among the valid events. The quarantine table
    is not modified, so the job can be rerun when more repairs are supported.
    """
    with cached(repair_events(warehouse.read(QUARANTINED_RECORDS))) as repaired:
        unrecovered = warehouse.replace(
            UNRECOVERED_RECORDS, repaired.filter("NOT recovered")
        )
        existing_ids = (
            warehouse.read(VALID_EVENTS)
            .select("order_id", F.lit(True).alias("known"))
            .distinct()
        )
        recovered = join_per_key(
            normalize_orders(repaired.filter("recovered")),
            existing_ids,
            ["order_id"],
            "left",
        )
        return (
            warehouse.replace(
                RECOVERED_EVENTS, recovered.withColumn("is_new", F.isnull("known"))
            ),
            unrecovered,
        )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic records and return every record's destination and any rejection reasons."""
    valid, rejected = split_topic(
        open_stored_topic(spark, data_dir), scratch_warehouse(spark, "quarantine")
    )
    return valid.selectExpr(*_POSITION_COLUMNS, "'valid' AS destination").unionByName(
        rejected.selectExpr(
            *_POSITION_COLUMNS,
            "'rejected' AS destination",
            "reasons",
            "bigint(octet_length(record_value)) AS raw_bytes",
        ),
        allowMissingColumns=True,
    )


def replay_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and replay invalid topic records, and return the recovery outcome for each."""
    warehouse = scratch_warehouse(spark, "quarantine-replay")
    split_topic(open_stored_topic(spark, data_dir), warehouse)
    recovered, unrecovered = replay_quarantine(warehouse)
    return recovered.selectExpr(
        *_POSITION_COLUMNS, "true AS recovered", "order_id", "price", "is_new"
    ).unionByName(
        unrecovered.selectExpr(*_POSITION_COLUMNS, "false AS recovered"),
        allowMissingColumns=True,
    )
