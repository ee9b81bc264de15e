"""Publish orders to the topic, either from captured requests or by replaying the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.money import total
from ordermill.operators.events import (
    build_keyed_records,
    parse_events,
    serialize_events,
    split_valid_and_rejected,
    get_valid_archive_events,
)
from ordermill.operators.orders import (
    TOPIC_PRECEDENCE,
    deduplicate_orders,
    normalize_orders,
)
from ordermill.operators.requests import CREATED, UNREADABLE, build_request_responses
from ordermill.plans.steps import build_facts, checked_once, replace_tables
from ordermill.session import cached
from ordermill.sources.catalog import (
    FACT_ORDERS,
    INTAKE_OUTBOX,
    QUARANTINED_RECORDS,
    RECEIPTS,
)
from ordermill.sources.tables import read_table
from ordermill.sources.topic import FolderTopic, Topic
from ordermill.sources.warehouse import Warehouse, scratch_warehouse


def ingest_requests(requests: DataFrame, topic: Topic, warehouse: Warehouse) -> None:
    """Publish an event for each readable request, and store a receipt for every request.

    Reruns skip requests that already have a receipt. Responses are first written to an outbox with the
    topic's end position, and receipts are written last. If a run fails in between, the next run finishes
    publishing its outbox, reading the topic only from that position to skip records already sent.
    """
    receipts = warehouse.versioned(RECEIPTS)
    outbox = warehouse.versioned(INTAKE_OUTBOX)
    version = receipts.next_version()
    if version in outbox.versions():
        responses = outbox.changes(version)
        for (topic_position,) in responses.select("topic_mark").take(1):
            topic.append(
                _responses_to_records(responses).join(
                    topic.read_since(topic_position), "record_key", "left_anti"
                )
            )
        receipts.write(responses, version)
        version += 1

    pending = requests.dropDuplicates(["request_id"])
    if version > 1:
        min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
        processed = receipts.read(where=F.col("request_id").between(min_id, max_id))
        pending = pending.join(processed, "request_id", "left_anti")
    outbox.write(
        build_request_responses(pending).withColumn("topic_mark", F.lit(topic.mark())),
        version,
    )
    responses = outbox.changes(version)
    topic.append(_responses_to_records(responses))
    receipts.write(responses, version)


def _responses_to_records(responses: DataFrame) -> DataFrame:
    return build_keyed_records(responses.filter(f"status = {CREATED}"))


def publish_archive(archive: DataFrame, topic: Topic) -> None:
    """Publish every valid archived event once, including duplicate order ids. Requires no shuffle."""
    topic.append(
        build_keyed_records(serialize_events(get_valid_archive_events(archive)))
    )


def load_topic_facts(topic: Topic, warehouse: Warehouse) -> None:
    """Rebuild the order and item fact tables from the topic, and quarantine invalid events."""
    with checked_once(topic.read()) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        warehouse.replace(QUARANTINED_RECORDS, rejected)
        with cached(
            deduplicate_orders(normalize_orders(valid), TOPIC_PRECEDENCE)
        ) as orders:
            replace_tables(warehouse, build_facts(orders))


def reconcile_requests(warehouse: Warehouse) -> DataFrame:
    """Summarize request outcomes by arrival date, counting each outcome from its own warehouse table."""
    receipts = warehouse.read(RECEIPTS).withColumn(
        "order_date", utc_date("received_at")
    )
    quarantined = parse_events(warehouse.read(QUARANTINED_RECORDS))
    outcomes = (
        receipts.select("order_date", "status")
        .unionByName(
            quarantined.select(
                utc_date("timestamp_millis(timestamp_ms)").alias("order_date"),
                "reasons",
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            warehouse.read(FACT_ORDERS).select("order_date", "units", "price"),
            allowMissingColumns=True,
        )
    )
    return outcomes.groupBy("order_date").agg(
        F.count("status").alias("requests"),
        F.count_if(F.col("status") == UNREADABLE).alias("unreadable"),
        F.count("reasons").alias("rejected"),
        F.count("price").alias("order_count"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        total("price").alias("revenue"),
    )


def run_order_chain(
    requests: DataFrame, topic: Topic, warehouse: Warehouse
) -> DataFrame:
    """Ingest requests, load the fact tables and reconcile the counts. The topic must have no other producer."""
    ingest_requests(requests, topic, warehouse)
    load_topic_facts(topic, warehouse)
    return reconcile_requests(warehouse)


def _create_scratch_outputs(
    spark: SparkSession, purpose: str
) -> tuple[FolderTopic, Warehouse]:
    warehouse = scratch_warehouse(spark, purpose)
    return FolderTopic(spark, f"{warehouse.root}/topic"), warehouse


def _read_published_events(topic: Topic) -> DataFrame:
    return parse_events(topic.read()).withColumn(
        "record_key", F.col("record_key").cast("string")
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured requests and return each published record with its source ``request_id``."""
    topic, warehouse = _create_scratch_outputs(spark, "ingest")
    ingest_requests(read_table(spark, data_dir, "order_requests"), topic, warehouse)
    receipts = warehouse.read(RECEIPTS).selectExpr(
        "request_id", "order_id AS record_key"
    )
    return (
        _read_published_events(topic)
        .join(receipts, "record_key")
        .select(
            "request_id",
            "topic",
            "partition_id",
            "record_key",
            "order_id",
            "correlation_id",
            "customer_id",
            "item_count",
            "price",
            "timestamp_ms",
        )
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive onto a new topic and return its records."""
    topic, _ = _create_scratch_outputs(spark, "publish")
    publish_archive(read_table(spark, data_dir, "order_archive"), topic)
    return _read_published_events(topic).select(
        "topic",
        "partition_id",
        "record_key",
        "customer_id",
        "item_count",
        "price",
        "timestamp_ms",
    )


def requests_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the captured requests. Per day, requests = unreadable + rejected + orders."""
    return run_order_chain(
        read_table(spark, data_dir, "order_requests"),
        *_create_scratch_outputs(spark, "order-chain"),
    )
