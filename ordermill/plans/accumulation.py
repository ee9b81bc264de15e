"""Accumulate daily revenue beyond the topic's retention period."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.events import split_valid_and_rejected
from ordermill.operators.joins import broadcast_if_small
from ordermill.operators.orders import (
    TOPIC_PRECEDENCE,
    deduplicate_orders,
    with_date_and_cents,
)
from ordermill.plans.steps import checked_once, update_totals
from ordermill.session import materialize
from ordermill.sources.catalog import (
    ACCUMULATED_QUARANTINE,
    ACCUMULATED_REVENUE,
    KNOWN_ORDERS,
)
from ordermill.sources.tables import read_table
from ordermill.sources.topic import Topic
from ordermill.sources.warehouse import Warehouse, scratch_warehouse

# The [start, end) time range that the topic retains in each of three runs; None means unbounded.
RETAINED_TIME_RANGES = (
    (None, datetime(2024, 3, 8, 12, tzinfo=UTC)),
    (datetime(2024, 3, 5, 12, tzinfo=UTC), datetime(2024, 3, 18, 12, tzinfo=UTC)),
    (datetime(2024, 3, 15, 12, tzinfo=UTC), None),
)


def add_retained_records(topic: Topic, warehouse: Warehouse) -> None:
    """Merge the topic's retained records into daily revenue, preserving days that have expired from the topic."""
    update_daily_revenue(topic.read(), warehouse)


def update_daily_revenue(records: DataFrame, warehouse: Warehouse) -> None:
    """Update daily revenue with the orders in ``records`` that are new or take precedence over the stored row.

    The daily table is written last and determines the version. A run that fails earlier leaves it unchanged,
    and the next run restarts from the orders as of that table's version.
    """
    known_orders = warehouse.versioned(KNOWN_ORDERS)
    daily_revenue = warehouse.versioned(ACCUMULATED_REVENUE)
    version = daily_revenue.next_version()
    with checked_once(
        records, event_columns=["order_id", "price", "timestamp_ms"]
    ) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        warehouse.versioned(ACCUMULATED_QUARANTINE).add_missing(rejected)
        incoming = materialize(
            KNOWN_ORDERS.conform(
                deduplicate_orders(with_date_and_cents(valid), TOPIC_PRECEDENCE)
            )
        )

    precedence = f"struct({', '.join(TOPIC_PRECEDENCE)})"
    existing = known_orders.read(
        before=version, matching=broadcast_if_small(incoming.select("order_id"))
    )
    existing = existing.selectExpr(
        "order_id", "struct(*) AS rival", f"{precedence} AS to_beat"
    )
    upserts = materialize(
        incoming.join(existing, "order_id", "left").filter(
            f"rival IS NULL OR {precedence} < to_beat"
        )
    )
    known_orders.swap(
        upserts.filter("rival IS NOT NULL").select("rival.*"), upserts, version
    )
    update_totals(
        daily_revenue,
        known_orders.changes(version),
        version,
        {"order_count": "1", "revenue": "price"},
    )


def _daily_revenue_with_expired_counts(
    warehouse: Warehouse, retained: DataFrame
) -> DataFrame:
    expired = warehouse.read(KNOWN_ORDERS).join(
        retained, ["partition_id", "record_offset"], "left_anti"
    )
    counts = expired.groupBy("order_date").agg(F.count("*").alias("expired_orders"))
    return (
        warehouse.read(ACCUMULATED_REVENUE)
        .join(counts, "order_date", "left")
        .fillna({"expired_orders": 0})
    )


def accumulate_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    time_ranges: Sequence[
        tuple[datetime | None, datetime | None]
    ] = RETAINED_TIME_RANGES,
) -> DataFrame:
    """Load the topic in one run per time range, and return the daily revenue after each run."""
    warehouse = scratch_warehouse(spark, "accumulation")
    results = []
    for run_no, (start, end) in enumerate(time_ranges, start=1):
        retained = read_table(spark, data_dir, "order_topic")
        retained = retained.filter(F.col("record_time") >= start) if start else retained
        retained = retained.filter(F.col("record_time") < end) if end else retained
        update_daily_revenue(retained, warehouse)
        results.append(
            _daily_revenue_with_expired_counts(warehouse, retained).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return reduce(DataFrame.union, results)
