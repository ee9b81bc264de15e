"""Fast path for payloads in canonical form, the format in which the producer serializes a valid event.

About 90% of payloads are compact JSON with the standard key order, no escapes, and numbers well within
range. A single regex match validates such a payload and guarantees its field positions, at a fraction
of the cost of parsing it and checking every type. Any other payload, valid or not, is fully parsed.
"""

from ordermill.functions.event_rules import ITEM_FIELDS, ITEMS_TYPE

# The nesting level, name and JSON type of each key in a canonical event with no extra keys.
BARE_KEYS = (
    ("event", "order_id", "string"),
    ("event", "correlation_id", "string"),
    ("event", "customer_id", "string"),
    ("event", "items", "array"),
    ("event", "price", "number"),
    ("event", "timestamp", "number"),
    ("item", "product_id", "string"),
    ("item", "quantity", "number"),
    ("item", "unit_price", "number"),
)

_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_AMOUNT_PATTERN = r"(?:0|[1-9]\d{0,7}+)(?:\.\d{1,20}+)?+"
_EXTRA_KEYS_PATTERN = rf'(?:,(?!"(?:{"|".join(ITEM_FIELDS)})"){_STRING_PATTERN}:(?:true|false|{_STRING_PATTERN}))*+'
_ITEM_PATTERN = rf'\{{"product_id":{_STRING_PATTERN},"quantity":[1-9]\d{{0,7}}+,"unit_price":{_AMOUNT_PATTERN}{_EXTRA_KEYS_PATTERN}\}}'
_ORDER_PATTERN = rf'"customer_id":{_STRING_PATTERN},"items":\[{_ITEM_PATTERN}(?:,{_ITEM_PATTERN})*+\],"price":{_AMOUNT_PATTERN}'

_REQUEST_PATTERN = rf"\A\{{{_ORDER_PATTERN}\}}\z"
_EVENT_PATTERN = rf'\A\{{"order_id":"[A-Z0-9-]++","correlation_id":{_STRING_PATTERN},{_ORDER_PATTERN},"timestamp":[1-3]\d{{12}}\}}\z'


def _extract_string(text: str, position: int) -> str:
    """Extract one of the object's leading string fields by its 1-based position."""
    return f"""substring_index(substring_index({text}, '"', {4 * position}), '"', -1)"""


def _extract_number(text: str, position_from_end: int) -> str:
    """Extract the text of one of the object's trailing numeric fields by its 1-based position from the end."""
    return f"btrim(substring_index(substring_index({text}, ':', -{position_from_end}), ',', 1), '}}')"


def _extract_items(text: str) -> str:
    product_ids = f"""regexp_extract_all({text}, '"product_id":"([^"]*)')"""
    quantities, prices = (
        f"""regexp_extract_all({text}, '"{key}":([0-9.]+)')"""
        for key in ("quantity", "unit_price")
    )
    return (
        f"try_cast(arrays_zip({product_ids}, {quantities}, {prices}) AS {ITEMS_TYPE})"
    )


def _count_items(text: str) -> str:
    return f"""regexp_count({text}, '"product_id":')"""


def is_canonical_event(text: str) -> str:
    """Return a SQL condition that is true if the text is a valid event in canonical form."""
    return f"({text} RLIKE r'{_EVENT_PATTERN}') IS TRUE"


def is_bare_event(text: str) -> str:
    """Return a SQL condition that is true if the text is a canonical event with exactly the ``BARE_KEYS``."""
    return (
        f"({text} RLIKE r'{_EVENT_PATTERN.replace(_EXTRA_KEYS_PATTERN, '')}') IS TRUE"
    )


def extract_event_fields(text: str) -> dict[str, str]:
    """Return the SQL expression for each typed column of a canonical event."""
    return {
        "order_id": _extract_string(text, 1),
        "correlation_id": _extract_string(text, 2),
        "customer_id": _extract_string(text, 3),
        "items": _extract_items(text),
        "item_count": _count_items(text),
        "price": f"try_cast({_extract_number(text, 2)} AS DOUBLE)",
        "timestamp_ms": f"try_cast({_extract_number(text, 1)} AS BIGINT)",
    }


def is_canonical_request(text: str) -> str:
    """Return a SQL condition that is true if the text is a parsable request body in canonical form."""
    return f"({text} RLIKE r'{_REQUEST_PATTERN}') IS TRUE"


def extract_request_fields(text: str) -> dict[str, str]:
    """Return the SQL expression for each typed column of a canonical request body."""
    return {
        "customer_id": _extract_string(text, 1),
        "price": f"try_cast({_extract_number(text, 1)} AS DOUBLE)",
        "item_count": _count_items(text),
        "items_json": f"""regexp_extract({text}, '(?s)"items":(.*),"price":', 1)""",
    }
