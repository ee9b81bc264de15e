"""Daily revenue from the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import DAY_SECONDS
from ordermill.plans.steps import update_totals
from ordermill.sources.catalog import (
    CLOSED_DAYS,
    CLOSING_LEDGER,
    LATE_ORDERS,
    LIVE_DAILY_REVENUE,
    REVENUE_LEDGER,
)
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.changes import leading_orders, record_leaders
from ordermill.streaming.runner import StreamRunConfig, scratch_run

CLOSING_DELAY_SECONDS = 600
SEND_ORDER_COLUMNS = ("record_time", "partition_id", "record_offset")


def start_daily_revenue(
    topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain order count and revenue per event date, matching the batch job's output for the records so far."""
    deduplicated = leading_orders(topic.stream(), REVENUE_LEDGER)
    ledger = warehouse.versioned(REVENUE_LEDGER)
    daily = warehouse.versioned(LIVE_DAILY_REVENUE)

    def write_batch(batch: DataFrame, version: int) -> None:
        update_totals(
            daily,
            record_leaders(ledger, batch, version),
            version,
            {"order_count": "1", "revenue": "price"},
        )

    return run.start(deduplicated, write_batch, ledger, daily)


def start_day_closing(
    topic: Topic,
    warehouse: Warehouse,
    run: StreamRunConfig,
    delay_seconds: int = CLOSING_DELAY_SECONDS,
) -> StreamingQuery:
    """Aggregate on-time and late orders per day, and write the late orders to a side table for backfill.

    An order is late if it was first sent ``delay_seconds`` or more after its day ended. Using the record
    timestamp rather than processing time makes the result deterministic on replay.
    """
    cutoff_expr = (
        f"(bigint(unix_date(order_date)) + 1) * {DAY_SECONDS} + {delay_seconds}"
    )
    is_late = F.expr(f"unix_seconds(record_time) >= {cutoff_expr}")
    deduplicated = leading_orders(
        topic.stream(), CLOSING_LEDGER, SEND_ORDER_COLUMNS, is_late=is_late
    )
    ledger = warehouse.versioned(CLOSING_LEDGER)
    daily_totals = warehouse.versioned(CLOSED_DAYS)
    late_orders = warehouse.versioned(LATE_ORDERS)
    measures = {
        "on_time_orders": "if(is_late, 0, 1)",
        "on_time_revenue": "if(is_late, 0, price)",
        "late_orders": "if(is_late, 1, 0)",
        "late_revenue": "if(is_late, price, 0)",
    }

    def write_batch(batch: DataFrame, version: int) -> None:
        changes = record_leaders(ledger, batch, version)
        update_totals(daily_totals, changes, version, measures)
        late_orders.write(changes.filter("is_late"), version, deleted=F.col("deleted"))

    return run.start(deduplicated, write_batch, ledger, daily_totals, late_orders)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the final order count and revenue per day."""
    warehouse, run = scratch_run(spark, "live-revenue")
    start_daily_revenue(
        open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return warehouse.read(LIVE_DAILY_REVENUE)


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each day's order count and revenue before and after its cutoff."""
    warehouse, run = scratch_run(spark, "day-closing")
    start_day_closing(
        open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return warehouse.read(CLOSED_DAYS)
