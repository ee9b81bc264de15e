"""Order ingestion: convert captured request bodies into timestamped events and receipts.

Ingestion is deliberately permissive. Any parseable body is published, even ``{}``, and validation
is left to the topic's consumers. Nothing here shuffles, so it also works on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import json_values as js
from ordermill.functions import usual_form
from ordermill.functions.ids import ORDER_ID_PREFIX, name_based_uuid
from ordermill.functions.wire import decode_utf8
from ordermill.operators.events import serialize_events
from ordermill.operators.payloads import with_costly_column, with_json_object

# Response status codes and messages.
CREATED = 201
CREATED_MESSAGE = "Order created successfully"
UNREADABLE = 400
UNREADABLE_ERROR = "Request body is not a readable order"
FAILED = 500
FAILED_ERROR = "Failed to process order"

_BODY_TYPE = js.object_type(["customer_id", "items", "price"])


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Add ``readable`` and the body's ``customer_id``, ``price``, ``item_count`` and ``items_json``.

    A number or boolean is accepted as a customer id, a quoted decimal as a price, and any array of
    objects or nulls as items. Missing fields are null, as are all fields of an unreadable body.
    """

    def is_null_or(key: str, condition: str) -> str:
        return f"(body.{key} IS NULL OR is_variant_null(body.{key}) OR {condition})"

    price = f"coalesce({js.as_number('body.price')}, double({js.quoted_decimal('body.price')}))"
    elements = js.cast_to("body.items", "ARRAY<VARIANT>")
    is_item = f"is_variant_null(item) OR {js.cast_to('item', 'STRUCT<>')} IS NOT NULL"
    is_readable = f"""is_usual OR (
        body IS NOT NULL
        AND {is_null_or("customer_id", f"{js.json_type('body.customer_id')} IN ('string', 'number', 'boolean')")}
        AND {is_null_or("price", f"{price} IS NOT NULL")}
        AND {is_null_or("items", f"forall({elements}, item -> {is_item})")}
    ) IS TRUE"""
    parsed_fields = {
        "customer_id": f"""if(
            {js.json_type("body.customer_id")} = 'number',
            {js.extract_raw_member("body_text", "customer_id")},
            {js.cast_to("body.customer_id", "STRING")})""",
        "price": price,
        "item_count": f"array_size({elements})",
        # Extract from the raw text, because a variant would sort the keys and serialize 2.0 as 2.
        "items_json": js.extract_raw_member("body_text", "items"),
    }
    fields = (
        f"CASE WHEN is_usual THEN {field} WHEN readable THEN {parsed_fields[name]} END AS {name}"
        for name, field in usual_form.extract_request_fields("body_text").items()
    )
    decoded = requests.withColumn("body_text", decode_utf8("request_body"))
    flagged = with_costly_column(
        decoded, "is_usual", F.expr(usual_form.is_canonical_request("body_text"))
    )
    parsed = with_json_object(
        flagged, "body", F.expr("if(is_usual, NULL, body_text)"), _BODY_TYPE
    )
    return with_costly_column(parsed, "readable", F.expr(is_readable)).selectExpr(
        *requests.columns, "readable", *fields
    )


def assign_order_id(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Add a deterministic ``order_id`` derived from the request's key, never from its content."""
    return requests.withColumn(
        "order_id",
        F.concat(F.lit(ORDER_ID_PREFIX), F.upper(name_based_uuid("order", key))),
    )


def assign_correlation_id(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Add a ``correlation_id`` for request tracing, independent of the order id."""
    return requests.withColumn("correlation_id", name_based_uuid("correlation", key))


def stamp_event_time(
    requests: DataFrame, time_column: str = "received_at"
) -> DataFrame:
    """Add ``timestamp_ms``: the request's arrival time, rounded down to milliseconds."""
    return requests.withColumn("timestamp_ms", F.unix_millis(time_column))


def build_order_events(parsed_requests: DataFrame) -> DataFrame:
    """Build events from parsed requests. Client-supplied ids and timestamps are ignored."""
    return stamp_event_time(assign_correlation_id(assign_order_id(parsed_requests)))


def build_request_responses(requests: DataFrame) -> DataFrame:
    """Return a receipt for each request and, if the status is 201, the ``payload`` to publish."""
    events = serialize_events(build_order_events(parse_request_bodies(requests)))
    status = f"CASE WHEN NOT readable THEN {UNREADABLE} WHEN payload IS NULL THEN {FAILED} ELSE {CREATED} END"
    return events.withColumn("status", F.expr(status)).selectExpr(
        "request_id",
        "received_at",
        "status",
        f"if(status = {CREATED}, '{CREATED_MESSAGE}', NULL) AS message",
        f"if(status = {CREATED}, order_id, NULL) AS order_id",
        f"if(status = {CREATED}, correlation_id, NULL) AS correlation_id",
        f"CASE status WHEN {UNREADABLE} THEN '{UNREADABLE_ERROR}' WHEN {FAILED} THEN '{FAILED_ERROR}' END AS error",
        f"if(status = {CREATED}, payload, NULL) AS payload",
    )
