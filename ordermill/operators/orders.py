"""Build deduplicated orders and order lines from valid events, with decimal amounts and event dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.money import AMOUNT_TYPE, TOTAL_TYPE, round_to_cents
from ordermill.operators.dedup import first_per_key
from ordermill.operators.events import valid_events, get_valid_archive_events

# Deduplication keeps the earliest event per order ID, breaking ties by storage order.
ARCHIVE_PRECEDENCE = ("timestamp_ms", "record_id")
TOPIC_PRECEDENCE = ("timestamp_ms", "partition_id", "record_offset")
# Exported files have no inherent ordering, so duplicates are ranked by content alone.
FILE_PRECEDENCE = ("timestamp_ms", "price", "customer_id", "item_count")

# Grouping or joining deduplicated orders on this key needs no further shuffle; see ``prepend_key_hash``.
ORDER_KEY = ("order_hash", "order_id")

ROUNDED_ITEMS_TYPE = (
    f"array<struct<product_id: string, quantity: bigint, unit_price: {AMOUNT_TYPE}>>"
)

_UNITS = "aggregate(items.quantity, 0L, (units, quantity) -> units + quantity)"


def with_date_and_cents(events: DataFrame) -> DataFrame:
    """Round the ``price`` of valid events to cents, and add ``event_time`` and its UTC ``order_date``."""
    event_time = "timestamp_micros(try_multiply(timestamp_ms, 1000))"
    return events.withColumns(
        {
            "price": round_to_cents("price"),
            "event_time": F.expr(event_time),
            "order_date": utc_date(event_time),
        }
    )


def normalize_orders(events: DataFrame) -> DataFrame:
    """Round the amounts of valid events to cents and add the event time, UTC date and basket summary columns.

    The summaries are computed before any shuffle, so a report that needs only ``units``, ``product_ids``
    or ``quantities`` does not round or shuffle item prices. Spark prunes unused columns.
    """
    return with_date_and_cents(events).withColumns(
        {
            "items": F.expr(f"try_cast(items AS {ROUNDED_ITEMS_TYPE})"),
            "item_count": F.array_size("items"),
            "units": F.expr(_UNITS),
            "product_ids": F.array_distinct("items.product_id"),
            "quantities": F.expr("arrays_zip(items.product_id, items.quantity)"),
        }
    )


def deduplicate_orders(
    orders: DataFrame, precedence: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per order ID according to ``precedence``. The result is partitioned by ``ORDER_KEY``."""
    return first_per_key(
        orders.selectExpr("*", "hash(order_id) AS order_hash"), ORDER_KEY, precedence
    )


def extract_archive_orders(archive: DataFrame) -> DataFrame:
    """Extract orders from archive rows. Validation runs first, so an invalid duplicate never displaces a valid row."""
    return deduplicate_orders(
        normalize_orders(get_valid_archive_events(archive)), ARCHIVE_PRECEDENCE
    )


def extract_topic_orders(records: DataFrame) -> DataFrame:
    """Extract valid, deduplicated orders from topic records."""
    return deduplicate_orders(normalize_orders(valid_events(records)), TOPIC_PRECEDENCE)


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per line item, with the order's columns, a 1-based ``line_no`` and ``line_total``."""
    lines = orders.selectExpr("*", "posexplode(items) AS (position, item)").selectExpr(
        "*",
        "position + 1 AS line_no",
        "item.*",
        f"CAST(item.quantity * item.unit_price AS {TOTAL_TYPE}) AS line_total",
    )
    return lines.drop("items", "position", "item")


def aggregate_order_products(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Return one row per order and product, with ``units`` and ``revenue`` summed over its line items.

    A product's row count equals its distinct order count. Each items array is sorted and sliced by product,
    which avoids a shuffle and holds one order in memory at a time; a ``groupBy`` would hold all lines of a task.
    """
    keys = (*ORDER_KEY, *order_columns)
    is_product_boundary = "place -> get(items, place).product_id IS DISTINCT FROM get(items, place - 1).product_id"
    product_slice = "(start, run) -> slice(items, start + 1, coalesce(get(starts, run + 1), size(items)) - start)"
    return (
        orders.selectExpr(*keys, "sort_array(items) AS items")
        .selectExpr(
            "*",
            f"filter(transform(items, (item, place) -> place), {is_product_boundary}) AS starts",
        )
        .selectExpr(*keys, f"explode(transform(starts, {product_slice})) AS items")
        .withColumns(
            {
                "product_id": F.expr("items[0].product_id"),
                "units": F.expr(_UNITS),
                "revenue": item_total(),
            }
        )
        .select(*ORDER_KEY, "product_id", *order_columns, "units", "revenue")
    )


def item_total() -> Column:
    """Return the exact sum of quantity times unit price over an order's items."""
    add_line = f"(so_far, item) -> CAST(so_far + item.quantity * item.unit_price AS {TOTAL_TYPE})"
    return F.expr(f"aggregate(items, CAST(0 AS {TOTAL_TYPE}), {add_line})")
