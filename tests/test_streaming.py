"""Tests that streaming results converge to the batch results regardless of arrival order or restarts."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.cli import main
from ordermill.sources import catalog
from ordermill.sources.tables import read_table
from ordermill.sources.topic import open_stored_topic
from ordermill.sources.warehouse import Table
from ordermill.streaming.customers import start_customer_totals
from ordermill.streaming.monitoring import (
    current_alerts,
    current_health,
    current_matches,
)
from ordermill.streaming.orders import (
    orders_with_item_totals,
    stream_deduplicate_orders,
)
from ordermill.streaming.resubmissions import current_flags
from ordermill.streaming.revenue import start_daily_revenue
from ordermill.streaming.runner import StreamRunConfig
from tests.faults import crash_on_write
from tests.support import (
    NOON,
    add_rows,
    archived,
    request_row,
    event,
    item,
    log_line,
    to_epoch_millis,
    record,
    collect_rows,
    reference_sql_rows,
    collect_sorted_values,
    write_tables,
)

INPUT_OPTIONS = {
    "order_topic": "--topic",
    "intake_logs": "--lines",
    "order_requests": "--requests",
    "order_archive": "--archive",
    "alert_thresholds": "--thresholds",
}
STREAMED_TABLES = ("order_topic", "intake_logs")


class StreamingHarness:
    """Feeds input to a streaming command, restarting it from its checkpoint for each batch of rows."""

    def __init__(self, warehouse, folder, command, inputs, **initial_tables):
        self.data_dir = write_tables(folder / "in", **initial_tables)
        self.arguments = [
            command,
            "--warehouse",
            warehouse.root,
            "--checkpoint",
            str(folder / "checkpoint"),
        ]
        for table_name in inputs:
            self.arguments += [
                INPUT_OPTIONS[table_name],
                f"{self.data_dir}/{table_name}.parquet",
            ]

    def deliver(self, **tables):
        for table_name, rows in tables.items():
            add_rows(self.data_dir, table_name, rows)
        main(self.arguments)


@dataclass(frozen=True)
class Job:
    command: str
    statement: str
    inputs: tuple[str, ...]
    last_written: Table
    result: Callable | None = None


JOBS = [
    Job(
        "stream-facts",
        "stream_orders_to_warehouse",
        ("order_topic",),
        catalog.LIVE_ORDER_ITEMS,
        orders_with_item_totals,
    ),
    Job(
        "stream-revenue", "daily_revenue", ("order_topic",), catalog.LIVE_DAILY_REVENUE
    ),
    Job(
        "stream-day-closing",
        "stream_closed_days",
        ("order_topic",),
        catalog.CLOSED_DAYS,
    ),
    Job(
        "stream-customers",
        "stream_customer_totals",
        ("order_archive", "order_topic"),
        catalog.LIVE_CUSTOMERS,
    ),
    Job(
        "stream-trending",
        "stream_trending_products",
        ("order_topic",),
        catalog.TRENDING_PRODUCTS,
    ),
    Job(
        "stream-resubmissions",
        "stream_resubmitted_orders",
        ("order_topic",),
        catalog.RESUBMISSION_FLAGS,
        current_flags,
    ),
    Job(
        "stream-rule-alerts",
        "stream_quality_alerts",
        ("order_topic", "alert_thresholds"),
        catalog.DAILY_RULE_ALERTS,
    ),
    Job(
        "stream-unconfirmed",
        "stream_unconfirmed_orders",
        ("intake_logs",),
        catalog.UNCONFIRMED_ORDERS,
    ),
    Job(
        "stream-delivery-match",
        "stream_delivery_match",
        ("intake_logs", "order_topic"),
        catalog.DELIVERY_MATCHES,
        current_matches,
    ),
    Job(
        "stream-send-health",
        "stream_send_health",
        ("intake_logs",),
        catalog.SEND_HEALTH,
        current_health,
    ),
]


def previous_day_event(**overrides):
    return event(timestamp=to_epoch_millis(NOON - timedelta(days=1)), **overrides)


def test_earlier_duplicate_replaces_all_items_and_invalid_records_are_quarantined_once(
    warehouse, tmp_path
):
    harness = StreamingHarness(warehouse, tmp_path, "stream-facts", ["order_topic"])
    # The second payload is synthetic corrupt binary data.
    harness.deliver(
        order_topic=[
            record(1, event(items=[item(), item(), item()])),
            record(2, b"\xff\x00"),
            record(3, None),
        ]
    )
    with crash_on_write(catalog.LIVE_ORDERS), pytest.raises(StreamingQueryException):
        harness.deliver(
            order_topic=[
                record(4, previous_day_event(items=[item(product_id="P9")])),
                record(5, "{"),
            ]
        )
    harness.deliver()

    assert collect_sorted_values(
        warehouse.read(catalog.LIVE_ORDER_ITEMS), "line_no", "product_id"
    ) == [(1, "P9")]
    quarantine_df = warehouse.read(catalog.LIVE_QUARANTINE)
    assert collect_sorted_values(quarantine_df, "record_offset", "record_value") == [
        (2, b"\xff\x00"),
        (3, None),
        (5, b"{"),
    ]


def test_daily_revenue_row_is_deleted_when_its_only_order_changes_date(
    warehouse, tmp_path
):
    harness = StreamingHarness(warehouse, tmp_path, "stream-revenue", ["order_topic"])
    harness.deliver(order_topic=[record(1, event())])
    harness.deliver(order_topic=[record(2, previous_day_event(price=0))])
    assert [
        tuple(row) for row in warehouse.read(catalog.LIVE_DAILY_REVENUE).collect()
    ] == [(date(2024, 2, 29), 1, 0)]


def test_customer_totals_are_recomputed_when_order_is_reassigned(warehouse, tmp_path):
    archive_rows = [
        archived(1, order_id="OLD", timestamp=to_epoch_millis(NOON - timedelta(days=9)))
    ]
    harness = StreamingHarness(
        warehouse,
        tmp_path,
        "stream-customers",
        ["order_archive", "order_topic"],
        order_archive=archive_rows,
    )
    harness.deliver(
        order_topic=[
            record(1, event()),
            record(2, event(order_id="ORD-2", customer_id="GONE")),
        ]
    )
    reassigned_events = [
        previous_day_event(order_id=order_id, customer_id="C2")
        for order_id in ("ORD-1", "ORD-2", "OLD")
    ]
    harness.deliver(
        order_topic=[
            record(3 + i, payload) for i, payload in enumerate(reassigned_events)
        ]
    )
    assert collect_sorted_values(
        warehouse.read(catalog.LIVE_CUSTOMERS),
        "customer_id",
        "last_seen",
        "order_count",
    ) == [
        ("C1", NOON - timedelta(days=9), 1),
        ("C2", NOON - timedelta(days=1), 2),
    ]


def test_late_order_is_recorded_once_and_retracted_by_on_time_duplicate(
    warehouse, tmp_path
):
    cutoff = NOON + timedelta(hours=12, minutes=10)
    harness = StreamingHarness(
        warehouse, tmp_path, "stream-day-closing", ["order_topic"]
    )
    harness.deliver(
        order_topic=[record(1, event(), at=cutoff), record(2, event(), at=cutoff)]
    )
    assert collect_sorted_values(
        warehouse.read(catalog.LATE_ORDERS), "order_id", "record_offset"
    ) == [("ORD-1", 1)]
    harness.deliver(
        order_topic=[record(3, event(), at=cutoff - timedelta(microseconds=1))]
    )
    assert collect_rows(warehouse.read(catalog.LATE_ORDERS)) == []


def test_unconfirmed_alerts_are_raised_then_updated_or_retracted(warehouse, tmp_path):
    def make_created_log(line_no, correlation_id):
        return log_line(
            line_no,
            f"INFO Order created successfully - correlationId: {correlation_id}, orderId: O, durationMs: 1",
        )

    def make_sent_log(line_no, correlation_id, delay):
        message = f"INFO Event sent to Kafka - correlationId: {correlation_id}, orderId: O, partition: 0, offset: 1, durationMs: 1"
        return log_line(line_no, message, at=NOON + delay)

    def read_alerts():
        return collect_sorted_values(
            warehouse.read(catalog.UNCONFIRMED_ORDERS), "correlation_id", "final_state"
        )

    harness = StreamingHarness(
        warehouse, tmp_path, "stream-unconfirmed", ["intake_logs"]
    )
    harness.deliver(intake_logs=[make_created_log(1, "a"), make_created_log(2, "b")])
    assert read_alerts() == [("a", "silent"), ("b", "silent")]
    for seconds, is_provisional in [(120, True), (121, False)]:
        open_alerts_df = current_alerts(warehouse, NOON + timedelta(seconds=seconds))
        assert (
            collect_sorted_values(open_alerts_df, "is_provisional")
            == [is_provisional] * 2
        )
    harness.deliver(
        intake_logs=[
            make_sent_log(3, "a", timedelta(seconds=120)),
            make_sent_log(4, "b", timedelta(seconds=120.000001)),
        ]
    )
    assert read_alerts() == [("b", "sent_late")]


def test_deduplication_is_append_only_and_state_never_expires(warehouse, tmp_path):
    harness = StreamingHarness(
        warehouse, tmp_path, "stream-deduplicate", ["order_topic"]
    )
    future_event = event(
        order_id="AHEAD", timestamp=to_epoch_millis(NOON + timedelta(days=900))
    )
    harness.deliver(
        order_topic=[
            record(1, event()),
            record(2, future_event),
            record(3, event(order_id="ORD-2", price=-1)),
        ]
    )
    harness.deliver(
        order_topic=[
            record(4, previous_day_event(), at=NOON + timedelta(days=30)),
            record(5, previous_day_event(order_id="ORD-2")),
        ]
    )
    deduplicated_df = warehouse.read(catalog.DISTINCT_ORDERS)
    assert collect_sorted_values(deduplicated_df, "record_offset", "order_id") == [
        (1, "ORD-1"),
        (2, "AHEAD"),
        (5, "ORD-2"),
    ]


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_deduplication_emits_one_intact_record_per_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_rows = {
        tuple(row.values())
        for row in reference_sql_rows("valid_order_copies", data_dir)
    }
    emitted_rows = [
        tuple(row.values())
        for row in collect_rows(stream_deduplicate_orders(spark, data_dir))
    ]
    assert set(emitted_rows) <= valid_rows
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in valid_rows}
    )


def test_intake_retries_failed_batch_without_publishing_duplicates(
    spark, warehouse, tmp_path
):
    harness = StreamingHarness(
        warehouse, tmp_path, "stream-intake", ["order_requests", "order_topic"]
    )
    topic = open_stored_topic(spark, harness.data_dir)
    harness.deliver(
        order_requests=[request_row(1, {}), request_row(1, {}), request_row(2, "[]")]
    )
    records_before_crash = collect_sorted_values(
        topic.read(), "record_offset", "record_value"
    )
    with crash_on_write(catalog.LIVE_RECEIPTS), pytest.raises(StreamingQueryException):
        harness.deliver(order_requests=[request_row(1, {}), request_row(3, {})])
    harness.deliver(order_requests=[request_row(2, "[]")])

    receipts_df = warehouse.read(catalog.LIVE_RECEIPTS)
    assert collect_sorted_values(receipts_df, "request_id", "status") == [
        (1, 201),
        (2, 400),
        (3, 201),
    ]
    keys = [key.decode() for key in collect_sorted_values(topic.read(), "record_key")]
    assert keys == collect_sorted_values(receipts_df.filter("status = 201"), "order_id")
    assert (
        collect_sorted_values(topic.read(), "record_offset", "record_value")[:1]
        == records_before_crash
    )


def test_running_stream_updates_its_table_as_records_arrive(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    run_config = StreamRunConfig(
        str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    query = start_daily_revenue(
        open_stored_topic(spark, data_dir), warehouse, run_config
    )
    try:
        for count in (1, 2):
            add_rows(
                data_dir, "order_topic", [record(count, event(order_id=f"ORD-{count}"))]
            )
            query.processAllAvailable()
            assert collect_sorted_values(
                warehouse.read(catalog.LIVE_DAILY_REVENUE), "revenue"
            ) == [count * Decimal("21.00")]
    finally:
        query.stop()


def test_state_is_updated_once_when_micro_batch_is_reused(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", order_archive=[archived(1, order_id="OLD")]
    )
    archive_df = read_table(spark, data_dir, "order_archive")
    topic = open_stored_topic(spark, data_dir)
    for offset, payload in enumerate([event(), previous_day_event()]):
        add_rows(data_dir, "order_topic", [record(offset, payload)])
        query = start_customer_totals(
            archive_df, topic, warehouse, StreamRunConfig(str(tmp_path / "checkpoint"))
        )
        query.awaitTermination()
        # The first micro-batch also loads the single archived order into state.
        assert [
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        ] == [2 - offset]


def test_new_checkpoint_is_rejected_for_table_written_from_another_checkpoint(
    spark, warehouse, tmp_path
):
    topic = open_stored_topic(
        spark, write_tables(tmp_path / "in", order_topic=[record(1, event())])
    )
    start_daily_revenue(
        topic, warehouse, StreamRunConfig(str(tmp_path / "first"))
    ).awaitTermination()
    with pytest.raises(RuntimeError, match="was not written from the checkpoint"):
        start_daily_revenue(topic, warehouse, StreamRunConfig(str(tmp_path / "second")))
