"""Streaming detection of likely duplicate order submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import utc_date
from ordermill.operators.resubmissions import (
    RESUBMISSION_WINDOW_MILLIS,
    content_digest,
    with_previous_order,
)
from ordermill.sources.catalog import RESUBMISSION_FLAGS, RESUBMISSION_LEDGER
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import VersionedTable, Warehouse
from ordermill.streaming.changes import leading_orders, record_leaders
from ordermill.streaming.runner import StreamRunConfig, scratch_run


def _explode_slot_range(
    changes: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    return changes.selectExpr(
        "content",
        f"explode(sequence(slot + {start_offset}, slot + {end_offset})) AS slot",
    )


def _update_flags(flags: VersionedTable, ledger: VersionedTable, version: int) -> None:
    """Recompute the flags of the orders that one ledger version can affect.

    Time is bucketed into slots the length of the resubmission window. A change affects orders with the same
    content in its own slot and the next, and their predecessors are at most one slot earlier.
    """
    changes = ledger.changes(version)
    affected = _explode_slot_range(changes, 0, 1).distinct()
    lookup_slots = _explode_slot_range(changes, -1, 1)
    slot_dates = lookup_slots.select(
        utc_date(f"timestamp_millis(slot * {RESUBMISSION_WINDOW_MILLIS})")
    ).distinct()
    date_filter = F.col("order_date").isin([day for (day,) in slot_dates.collect()])

    candidates = ledger.read(where=date_filter, matching=lookup_slots.distinct())
    flagged = (
        with_previous_order(candidates)
        .filter("gap_ms IS NOT NULL")
        .join(affected, affected.columns, "left_semi")
    )
    flags.swap(
        flags.read(before=version, where=date_filter, matching=affected),
        flagged,
        version,
    )


def start_resubmission_flags(
    topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Flag each order that closely follows an identical one, updating the flags as late orders arrive."""
    slot = F.expr(f"timestamp_ms DIV {RESUBMISSION_WINDOW_MILLIS}")
    deduplicated = leading_orders(
        topic.stream(), RESUBMISSION_LEDGER, content=content_digest(), slot=slot
    )
    ledger = warehouse.versioned(RESUBMISSION_LEDGER)
    flags = warehouse.versioned(RESUBMISSION_FLAGS)

    def write_batch(batch: DataFrame, version: int) -> None:
        record_leaders(ledger, batch, version)
        _update_flags(flags, ledger, version)

    return run.start(deduplicated, write_batch, ledger, flags)


def current_flags(warehouse: Warehouse) -> DataFrame:
    """Return the currently flagged orders, each with the previous order that it duplicates."""
    return warehouse.read(RESUBMISSION_FLAGS).select(
        "order_id", "previous_order_id", "gap_ms", "customer_id"
    )


def stream_resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the final flags."""
    warehouse, run = scratch_run(spark, "resubmissions")
    start_resubmission_flags(
        open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return current_flags(warehouse)
