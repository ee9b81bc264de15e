"""Validation rules for order events, and the rejection code reported for each violation.

``is_valid`` is a single cheap check applied to every row. The full rule set produces the rejection
reasons, and is evaluated only for the few rows that fail that check.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import json_values as js
from ordermill.functions.dates import midnight_millis

# The event schema: required keys with their types, the order id pattern and the minimum values.
EVENT_FIELDS = {
    "order_id": "text",
    "customer_id": "text",
    "items": "list",
    "price": "number",
    "timestamp": "whole",
}
ITEM_FIELDS = {"product_id": "text", "quantity": "whole", "unit_price": "number"}
ORDER_ID_PATTERN = r"\A[A-Z0-9-]+\z"
MIN_QUANTITY = 1
MIN_AMOUNT = 0

# Warehouse range constraints on top of the schema; upper limits are exclusive. The time range also
# caps every daily order table at 36,525 rows.
MAGNITUDE_LIMIT = 10**9
MIN_TIMESTAMP_MILLIS = midnight_millis(date(2000, 1, 1))
TIMESTAMP_MILLIS_LIMIT = midnight_millis(date(2100, 1, 1))

NOT_OBJECT = "not_object"
OUT_OF_RANGE = "out_of_range"
ITEMS_TYPE = "array<struct<product_id: string, quantity: bigint, unit_price: double>>"
JSON_ITEMS_TYPE = f"ARRAY<{js.object_type(ITEM_FIELDS)}>"


@dataclass(frozen=True)
class _Encoding:
    """Field accessors for one event representation; each takes and returns a SQL expression string."""

    field: Callable[[str], str]
    absent: Callable[[str], str]
    text: Callable[[str], str]
    number: Callable[[str], str]
    is_whole: Callable[[str], str]
    elements: Callable[[str], str]

    def mistyped(self, value: str, expected_type: str) -> str:
        """Return a SQL condition that is true if the value is present but not of the expected type."""
        type_check = {
            "text": f"{self.text(value)} IS NOT NULL",
            "number": f"{self.number(value)} IS NOT NULL",
            "whole": self.is_whole(value),
            "list": f"{self.elements(value)} IS NOT NULL",
        }[expected_type]
        return f"NOT ({self.absent(value)}) AND ({type_check}) IS NOT TRUE"


_JSON_ENCODING = _Encoding(
    field=lambda name: f"payload.{name}",
    absent=lambda value: f"{value} IS NULL",
    text=js.as_text,
    number=js.as_number,
    is_whole=js.is_whole,
    elements=lambda value: js.cast_to(value, JSON_ITEMS_TYPE),
)
_TYPED_ENCODING = _Encoding(
    field=lambda name: "timestamp_ms" if name == "timestamp" else name,
    absent=lambda value: "false",
    text=lambda value: value,
    number=lambda value: f"if(abs(double({value})) < double('Infinity'), {value}, NULL)",
    is_whole=lambda value: f"{value} IS NOT NULL",
    elements=lambda value: value,
)


def _build_schema_rules(encoding: _Encoding) -> dict[str, str]:
    """Map each schema rule's code to the SQL condition that detects a violation."""
    items = encoding.elements(encoding.field("items"))

    def any_item(condition: str) -> str:
        return f"exists({items}, item -> item IS NOT NULL AND {condition})"

    rules = {
        "order_id_pattern": f"{encoding.text(encoding.field('order_id'))} NOT RLIKE r'{ORDER_ID_PATTERN}'",
        "price_min": f"{encoding.number(encoding.field('price'))} < {MIN_AMOUNT}",
        "items_empty": f"array_size({items}) = 0",
        "item_not_object": f"exists({items}, item -> item IS NULL)",
        "quantity_min": any_item(
            f"{encoding.number('item.quantity')} < {MIN_QUANTITY}"
        ),
        "unit_price_min": any_item(
            f"{encoding.number('item.unit_price')} < {MIN_AMOUNT}"
        ),
    }
    for name, expected_type in EVENT_FIELDS.items():
        rules[f"missing:{name}"] = encoding.absent(encoding.field(name))
        rules[f"type:{name}"] = encoding.mistyped(encoding.field(name), expected_type)
    for name, expected_type in ITEM_FIELDS.items():
        rules[f"item_missing:{name}"] = any_item(encoding.absent(f"item.{name}"))
        rules[f"item_type:{name}"] = any_item(
            encoding.mistyped(f"item.{name}", expected_type)
        )
    return rules


RULE_CODES = tuple(
    sorted([NOT_OBJECT, OUT_OF_RANGE, *_build_schema_rules(_JSON_ENCODING)])
)


def amount_in_range(amount: str) -> str:
    """Return a SQL condition that is true if the amount is in the warehouse's accepted range; false for NaN."""
    return f"({amount} >= {MIN_AMOUNT} AND {amount} < {MAGNITUDE_LIMIT})"


_VALID_CONDITION = f"""(
    timestamp_ms >= {MIN_TIMESTAMP_MILLIS} AND timestamp_ms < {TIMESTAMP_MILLIS_LIMIT}
    AND {amount_in_range("price")}
    AND customer_id IS NOT NULL
    AND order_id RLIKE r'{ORDER_ID_PATTERN}'
    AND array_size(items) > 0
    AND forall(items, item ->
        item.product_id IS NOT NULL
        AND item.quantity >= {MIN_QUANTITY} AND item.quantity < {MAGNITUDE_LIMIT}
        AND {amount_in_range("item.unit_price")})
)"""


def is_valid() -> Column:
    """Return a column that is true if the typed event columns hold a valid event; false or null otherwise."""
    return F.expr(_VALID_CONDITION)


def _build_reasons_sql(encoding: _Encoding) -> str:
    codes = ", ".join(
        f"if({condition}, '{code}', NULL)"
        for code, condition in sorted(_build_schema_rules(encoding).items())
    )
    # An invalid event that violates no schema rule must be out of range.
    return f"if({_VALID_CONDITION}, NULL, regexp_replace(concat_ws(',', {codes}), '^$', '{OUT_OF_RANGE}'))"


def payload_rejection_reasons() -> Column:
    """Return the sorted, comma-separated rejection codes for a parsed JSON ``payload``; null if it is valid."""
    return F.expr(
        f"if(payload IS NULL, '{NOT_OBJECT}', {_build_reasons_sql(_JSON_ENCODING)})"
    )


def typed_rejection_reasons() -> Column:
    """Return the rejection codes for typed event columns, treating null, NaN and infinity as type errors."""
    return F.expr(_build_reasons_sql(_TYPED_ENCODING))
