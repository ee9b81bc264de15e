"""Parse, validate, repair and serialize JSON order events.

A typed event has ``order_id``, ``correlation_id``, ``customer_id``, ``items``, ``price`` and
``timestamp_ms``. None of these transformations shuffle, so they also work on streaming DataFrames.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import event_rules, usual_form, wire
from ordermill.functions import json_values as js
from ordermill.operators.payloads import with_costly_column, with_json_object

EVENT_COLUMNS = (
    "order_id",
    "correlation_id",
    "customer_id",
    "items",
    "price",
    "timestamp_ms",
)
PAYLOAD_ITEMS = js.cast_to("payload.items", event_rules.JSON_ITEMS_TYPE)

_PAYLOAD_TYPE = js.object_type([*event_rules.EVENT_FIELDS, "correlation_id"])


def _typed_items(quantity: str, unit_price: str) -> str:
    fields = f"'product_id', {js.as_text('item.product_id')}, 'quantity', {quantity}, 'unit_price', {unit_price}"
    return f"transform({PAYLOAD_ITEMS}, item -> if(item IS NULL, NULL, named_struct({fields})))"


_PAYLOAD_FIELDS = {
    "order_id": js.as_text("payload.order_id"),
    "correlation_id": js.as_text("payload.correlation_id"),
    "customer_id": js.as_text("payload.customer_id"),
    "items": _typed_items(
        js.as_integer("item.quantity"), js.as_number("item.unit_price")
    ),
    "item_count": f"array_size({js.cast_to('payload.items', 'ARRAY<VARIANT>')})",
    "price": js.as_number("payload.price"),
    "timestamp_ms": js.as_integer("payload.timestamp"),
}


def _parse_non_canonical(df: DataFrame, value_col: str) -> DataFrame:
    """Flag canonical events with ``is_usual`` and parse the rest into an untyped ``payload`` and typed columns."""
    decoded = df.withColumn("event_text", wire.decode_utf8(value_col))
    flagged = with_costly_column(
        decoded, "is_usual", F.expr(usual_form.is_canonical_event("event_text"))
    )
    parsed = with_json_object(
        flagged, "payload", F.expr("if(is_usual, NULL, event_text)"), _PAYLOAD_TYPE
    )
    return parsed.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _PAYLOAD_FIELDS.items())
    )


def _fill_canonical_fields(parsed: DataFrame) -> DataFrame:
    fields = usual_form.extract_event_fields("event_text")
    filled = parsed.withColumns(
        {name: F.expr(f"if(is_usual, {expr}, {name})") for name, expr in fields.items()}
    )
    return filled.drop("event_text")


def parse_events(df: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Add the typed event columns, ``item_count`` and ``is_object`` from a column of JSON text or bytes.

    No rows are dropped and no values are coerced: missing or wrongly typed fields are null. Non-canonical
    rows (not flagged ``is_usual``) also include their untyped ``payload``.
    """
    return _fill_canonical_fields(_parse_non_canonical(df, value_col)).selectExpr(
        "*", "is_usual OR payload IS NOT NULL AS is_object"
    )


def validate_events(df: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Parse JSON events and add ``reasons``: the codes of the failed rules, or null for a valid event."""
    reasons = F.when(~F.col("is_usual"), event_rules.payload_rejection_reasons())
    validated = with_costly_column(
        _parse_non_canonical(df, value_col), "reasons", reasons
    )
    return _fill_canonical_fields(validated).drop("is_usual", "payload")


def flag_valid_events(df: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Parse JSON events and add ``is_valid`` without computing rejection reasons."""
    is_valid = F.col("is_usual") | event_rules.is_valid().eqNullSafe(True)
    validated = with_costly_column(
        _parse_non_canonical(df, value_col), "is_valid", is_valid
    )
    return _fill_canonical_fields(validated).drop("is_usual", "payload")


def valid_events(df: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Parse JSON events and keep the valid ones."""
    return flag_valid_events(df, value_col).filter("is_valid").drop("is_valid")


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames; each row appears in exactly one."""
    return validated.filter("reasons IS NULL"), validated.filter("reasons IS NOT NULL")


def archive_to_events(archive: DataFrame) -> DataFrame:
    """Convert archive rows to typed events."""
    return archive.withColumnRenamed("order_items", "items")


def get_valid_archive_events(archive: DataFrame) -> DataFrame:
    """Return the valid archive rows as typed events."""
    return archive_to_events(archive).filter(event_rules.is_valid())


def get_rejected_archive_events(archive: DataFrame) -> DataFrame:
    """Return the invalid archive rows with their rejection ``reasons``."""
    invalid = archive_to_events(archive).filter(
        ~event_rules.is_valid().eqNullSafe(True)
    )
    return invalid.withColumn("reasons", event_rules.typed_rejection_reasons())


def repair_events(rejected: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Reparse rejected events leniently and flag those that become valid as ``recovered``.

    Order IDs are trimmed and uppercased, quoted decimals are cast to numbers, and customer and
    product IDs sent as unsigned integers become strings. Missing values are never imputed.
    """

    def coerce_number(field: str) -> str:
        return f"coalesce({js.as_number(field)}, double({js.quoted_decimal(field)}))"

    quantity_from_string = rf"try_cast(regexp_replace({js.quoted_decimal('item.quantity')}, r'\.0+\z', '') AS BIGINT)"
    quantity = f"coalesce({js.as_integer('item.quantity')}, {quantity_from_string})"
    json_with_quoted_ids = js.quote_numbers(
        f"string({value_col})", ["customer_id", "product_id"], js.UNSIGNED_INTEGER_TOKEN
    )
    repaired_json = F.when(
        F.col("reasons") != event_rules.NOT_OBJECT, F.expr(json_with_quoted_ids)
    )
    trimmed_id = rf"btrim({_PAYLOAD_FIELDS['order_id']}, ' \t\r\n')"
    fields = _PAYLOAD_FIELDS | {
        "order_id": f"translate({trimmed_id}, '{ascii_lowercase}', '{ascii_uppercase}')",
        "items": _typed_items(quantity, coerce_number("item.unit_price")),
        "price": coerce_number("payload.price"),
    }
    return (
        with_json_object(rejected, "payload", repaired_json, _PAYLOAD_TYPE)
        .selectExpr(
            *rejected.columns, *(f"{expr} AS {name}" for name, expr in fields.items())
        )
        .withColumn("recovered", event_rules.is_valid().eqNullSafe(True))
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Add ``payload``, the event in wire format. Accepts typed ``items`` or pre-serialized ``items_json``."""
    if "items_json" in events.columns:
        return events.withColumn("payload", wire.event_to_json())
    return serialize_events(
        events.withColumn("items_json", wire.items_json("items"))
    ).drop("items_json")


def build_keyed_records(serialized: DataFrame) -> DataFrame:
    """Convert serialized events to records for publishing, keyed by order ID and timestamped at send time."""
    return serialized.selectExpr(
        "binary(order_id) AS record_key",
        "binary(payload) AS record_value",
        "current_timestamp() AS record_time",
    )
