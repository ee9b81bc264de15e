"""Record-level reports on requests, events and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import json_values as js
from ordermill.functions.event_rules import OUT_OF_RANGE
from ordermill.functions.wire import decode_utf8, utf16_length
from ordermill.operators.events import (
    PAYLOAD_ITEMS,
    validate_events,
    parse_events,
    serialize_events,
    archive_to_events,
)
from ordermill.operators.requests import build_request_responses, parse_request_bodies
from ordermill.sources.datasets import read_requests
from ordermill.sources.tables import read_table


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request body into typed columns, matching the intake service's lenient parsing."""
    parsed_requests = parse_request_bodies(read_requests(spark, data_dir))
    return parsed_requests.select(
        "request_id", "readable", "customer_id", "price", "item_count", "items_json"
    )


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request: created (with its ids) or rejected."""
    responses = build_request_responses(read_requests(spark, data_dir))
    return responses.select(
        "request_id", "status", "message", "order_id", "correlation_id", "error"
    )


def serialize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived row, valid or not, to the JSON wire format."""
    return serialize_events(
        archive_to_events(read_table(spark, data_dir, "order_archive"))
    ).select("record_id", "payload")


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's byte size and the UTF-16 length the service logs, which is smaller for non-ASCII text."""
    return read_table(spark, data_dir, "order_topic").select(
        "partition_id",
        "record_offset",
        F.octet_length("record_value").cast("bigint").alias("size_bytes"),
        utf16_length(decode_utf8("record_value")).alias("logged_size"),
    )


def parse_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic records into typed columns; ``typed_items`` counts items whose fields all have the expected type."""
    has_valid_types = (
        f"{js.json_type('item.product_id')} = 'string' AND {js.is_whole('item.quantity')} "
        f"AND {js.json_type('item.unit_price')} = 'number'"
    )
    return parse_events(read_table(spark, data_dir, "order_topic")).selectExpr(
        "partition_id",
        "record_offset",
        "is_object",
        "order_id",
        "correlation_id",
        "customer_id",
        "item_count",
        f"if(is_usual, item_count, array_size(filter({PAYLOAD_ITEMS}, item -> {has_valid_types}))) AS typed_items",
        "price",
        "timestamp_ms",
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic record's schema violations, excluding warehouse-specific range checks."""
    return validate_events(read_table(spark, data_dir, "order_topic")).selectExpr(
        "partition_id",
        "record_offset",
        f"(reasons != '{OUT_OF_RANGE}') IS NOT TRUE AS conforms",
        "if(conforms, '', reasons) AS violations",
    )
