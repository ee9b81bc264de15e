"""Streaming ingestion of order requests."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.events import build_keyed_records, parse_events
from ordermill.operators.requests import CREATED, build_request_responses
from ordermill.session import checkpoint
from ordermill.sources.catalog import LIVE_RECEIPTS
from ordermill.sources.tables import read_table, stream_input
from ordermill.sources.topic import FolderTopic, Topic, published_records
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import StreamRunConfig, run_with_restart, scratch_run


def start_intake(
    requests: DataFrame, topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Deduplicate requests, publish one event per parseable request, and write one receipt per request.

    If a micro-batch is retried, a folder topic detects the retry by its label. A broker receives the records
    again with the same order ids, and consumers deduplicate them like any other redelivery. Only request ids
    are kept in state.
    """
    receipts = warehouse.versioned(LIVE_RECEIPTS)
    stream_label = hashlib.sha256(run.checkpoint.encode()).hexdigest()[:16]

    def write_batch(new_requests: DataFrame, version: int) -> None:
        responses = checkpoint(build_request_responses(new_requests))
        topic.append(
            build_keyed_records(responses.filter(f"status = {CREATED}")),
            f"{stream_label}-{version}",
        )
        receipts.write(responses, version)

    return run.start(requests.dropDuplicates(["request_id"]), write_batch, receipts)


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured requests, with a restart midway; return each receipt joined to its published event."""
    warehouse, run = scratch_run(spark, "intake-stream")
    topic = FolderTopic(spark, f"{warehouse.root}/topic")
    run_with_restart(
        read_table(spark, data_dir, "order_requests"),
        "received_at",
        lambda input_dir: start_intake(
            stream_input(spark, input_dir, "order_requests"), topic, warehouse, run
        ),
    )
    published = (
        parse_events(published_records(topic))
        .filter("record_key = binary(order_id)")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("records"),
            F.expr(
                "min(struct(customer_id, item_count, price, timestamp_ms)) AS event"
            ),
        )
    )
    receipts = warehouse.read(LIVE_RECEIPTS)
    # Rejected requests have no order id; fall back to the request id to avoid skew on a null join key.
    join_key = F.coalesce(receipts.order_id, F.expr("string(request_id)"))
    return receipts.join(published, join_key == published.order_id, "left").select(
        "request_id",
        "status",
        F.expr("coalesce(records, 0) AS published_records"),
        receipts.order_id,
        "event.*",
    )
