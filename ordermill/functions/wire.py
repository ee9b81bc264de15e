"""The JSON wire format of order events on the topic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _serialize_scalar(value: str) -> str:
    """Serialize a string or integer as JSON. ``to_json`` rejects scalars, so this unwraps a one-element array."""
    return f"btrim(to_json(array({value})), '[]')"


def _format_scientific(value: str) -> str:
    """Format a double in the shortest scientific notation that round-trips, such as 2.5E7.

    Before Java 19 a cast to string can produce extra digits: 2e23 becomes 1.9999999999999998E23.
    The writer in Jackson, which ships with Spark, does not, except that it emits 4.9E-324 instead of 5.0E-324.
    """
    one_digit = f"replace(format_string('%.0e', {value}), 'e', '.0E')"
    shortest = f"java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {value}, true)"
    return f"if(abs({value}) < 1e-300 AND double({one_digit}) = {value}, {one_digit}, {shortest})"


def _uses_plain_notation(value: str) -> str:
    """Return a SQL condition that is true if the number is serialized without an exponent."""
    return f"abs({value}) >= 1e-3 AND abs({value}) < 1e7 OR {value} = 0"


def _serialize_number(value: str) -> str:
    return f"""CASE
        WHEN {_uses_plain_notation(value)} THEN string({value})
        WHEN abs({value}) < double('Infinity') THEN {_format_scientific(value)}
        ELSE '"' || string({value}) || '"'
    END"""


def _serialize_object(members: dict[str, str]) -> str:
    """Build a JSON object from serialized values, preserving key order and writing explicit nulls."""
    pairs = ", ',', ".join(
        f"""'"{key}":', coalesce({text}, 'null')""" for key, text in members.items()
    )
    return f"concat('{{', {pairs}, '}}')"


def items_json(items: str) -> Column:
    """Serialize a typed item array as JSON; null if it is null. Uses ``to_json`` when all prices use plain notation."""
    item_json = _serialize_object(
        {
            "product_id": _serialize_scalar("item.product_id"),
            "quantity": "string(item.quantity)",
            "unit_price": _serialize_number("item.unit_price"),
        }
    )
    return F.expr(
        f"""if(
            forall({items}.unit_price, amount -> {_uses_plain_notation("amount")}),
            to_json({items}, map('ignoreNullFields', 'false')),
            '[' || array_join(transform({items}, item -> if(item IS NULL, 'null', {item_json})), ',') || ']')"""
    )


def event_to_json() -> Column:
    """Serialize the event's six fields as compact JSON, taking its items verbatim from ``items_json``."""
    return F.expr(
        _serialize_object(
            {
                "order_id": _serialize_scalar("order_id"),
                "correlation_id": _serialize_scalar("correlation_id"),
                "customer_id": _serialize_scalar("customer_id"),
                "items": "items_json",
                "price": _serialize_number("price"),
                "timestamp": "string(timestamp_ms)",
            }
        )
    )


def decode_utf8(value: str) -> Column:
    """Decode bytes as UTF-8; null if they are malformed."""
    return F.expr(f"try_validate_utf8(string({value}))")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, which is what the intake service logs as a payload's "bytes"."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
