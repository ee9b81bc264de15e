"""Detect resubmitted orders: the same content under a new id, such as when a client retries a request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import DAY_MILLIS
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import with_range_blocks, with_preceding_aggregates

# A client that gets no response retries within the topic's delivery timeout.
RESUBMISSION_WINDOW_MILLIS = 120_000

_SORT_COLUMNS = ("content", "timestamp_ms", "order_id")


def content_digest() -> Column:
    """Return the first 128 bits of the SHA-256 hash of the customer id, price and items. Item order matters."""
    return F.expr(
        "unhex(left(sha2(to_json(struct(customer_id, price, items)), 256), 32))"
    )


def with_previous_order(
    orders: DataFrame, within_millis: int = RESUBMISSION_WINDOW_MILLIS
) -> DataFrame:
    """Add ``previous_order_id`` and ``gap_ms`` to orders that repeat an earlier order's ``content`` within the window.

    Both are null for other orders. All orders are scanned as one sorted sequence in range blocks, so
    even a retry storm within one millisecond is distributed across tasks.
    """
    blocks = with_range_blocks(orders, _SORT_COLUMNS)
    is_resubmission = f"previous.content = content AND timestamp_ms - previous.timestamp_ms <= {within_millis}"
    return (
        with_preceding_aggregates(
            blocks, [], _SORT_COLUMNS, maxima={"previous": F.struct(*_SORT_COLUMNS)}
        )
        .selectExpr(
            "*",
            f"if({is_resubmission}, previous.order_id, NULL) AS previous_order_id",
            f"if({is_resubmission}, timestamp_ms - previous.timestamp_ms, NULL) AS gap_ms",
        )
        .drop("previous")
    )


def find_resubmission_candidates(
    orders: DataFrame, within_millis: int = RESUBMISSION_WINDOW_MILLIS
) -> DataFrame:
    """Prefilter stored orders before sorting, keeping those with a same-day content match or a time near midnight."""
    near_midnight = (
        f"pmod(timestamp_ms + {within_millis}, {DAY_MILLIS}) <= {2 * within_millis}"
    )
    keyed_orders = orders.withColumn(
        "content_day", F.expr(f"xxhash64(content, timestamp_ms DIV {DAY_MILLIS})")
    )
    key_flags = keyed_orders.groupBy("content_day").agg(
        F.expr(f"count(*) > 1 OR bool_or({near_midnight}) AS suspect")
    )
    return keyed_orders.join(
        materialize_lookup_table(key_flags.filter("suspect")),
        "content_day",
        "left_semi",
    ).drop("content_day")


def find_resubmission_chains(
    orders: DataFrame, within_millis: int = RESUBMISSION_WINDOW_MILLIS
) -> DataFrame:
    """Return resubmitted orders, each with the ``first_order_id`` of its chain of consecutive resubmissions."""
    chain_start = F.when(F.col("gap_ms").isNull(), F.struct(*_SORT_COLUMNS))
    chained = with_preceding_aggregates(
        with_previous_order(orders, within_millis),
        [],
        _SORT_COLUMNS,
        maxima={"start": chain_start},
    )
    return chained.filter("gap_ms IS NOT NULL").withColumn(
        "first_order_id", F.col("start.order_id")
    )
