"""Test queries on small synthetic datasets against hand-calculated expected values."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill.queries import all_queries
from tests.support import (
    NOON,
    archived,
    request_row,
    event,
    item,
    log_line,
    to_epoch_millis,
    record,
    collect_rows,
    write_tables,
)

QUERIES = all_queries()
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    date(2024, 2, 28) + days * DAY for days in range(4)
)


def run_query(spark, name: str, data_dir: str, *columns: str) -> set[tuple]:
    rows = [
        tuple(row.values())
        for row in collect_rows(QUERIES[name](spark, data_dir).select(*columns or "*"))
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


def request_lines(
    correlation_id: str, order_id: str, offset: int, size: int = 287, send_ms: int = 145
) -> list[str]:
    ids = f"correlationId: {correlation_id}, orderId: {order_id}"
    return [
        f"INFO  Order request received - correlationId: {correlation_id}, customerId: CUST-{correlation_id}",
        f"DEBUG Preparing to send event - {ids}, size: {size} bytes",
        f"INFO  Event sent to Kafka - {ids}, partition: 0, offset: {offset}, durationMs: {send_ms}",
        f"INFO  Order created successfully - {ids}, durationMs: 150",
    ]


def commit_row(commit_id: int, group: str, next_offset: int, minutes: int) -> dict:
    offset_fields = {"group_name": group, "partition_id": 0, "next_offset": next_offset}
    return {
        "commit_id": commit_id,
        "committed_at": NOON + minutes * MINUTE,
    } | offset_fields


def test_successful_order_end_to_end(spark, tmp_path):
    body = json.dumps(
        {"customer_id": "CUST-123", "items": [item()], "price": 21.0}, indent=2
    )
    lines = [log_line(*entry) for entry in enumerate(request_lines("123", "ORD-1", 42))]
    data_dir = write_tables(
        tmp_path, order_requests=[request_row(1, body)], intake_logs=lines
    )

    assert run_query(spark, "order_receipts", data_dir, "status", "message") == {
        (201, "Order created successfully")
    }
    assert run_query(spark, "requests_to_revenue", data_dir) == {
        (FRIDAY, 1, 0, 0, 1, 2, 21)
    }
    assert run_query(spark, "parse_trace_logs", data_dir) == {
        (
            1,
            0,
            NOON,
            "received",
            "INFO",
            "123",
            None,
            "CUST-123",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            1,
            1,
            NOON,
            "prepared",
            "DEBUG",
            "123",
            "ORD-1",
            None,
            287,
            None,
            None,
            None,
            None,
        ),
        (1, 2, NOON, "sent", "INFO", "123", "ORD-1", None, None, 0, 42, 145, None),
        (
            1,
            3,
            NOON,
            "created",
            "INFO",
            "123",
            "ORD-1",
            None,
            None,
            None,
            None,
            150,
            None,
        ),
    }
    assert run_query(spark, "trace_requests", data_dir) == {
        ("123", "delivered", True, NOON, "ORD-1", "CUST-123", 0, 42, 150, 145)
    }


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Write orders A (Wednesday), B and C (Friday) and D (Saturday), a later duplicate of A, and an invalid row."""
    line_items = [item(quantity=1, unit_price=10), item(quantity=2, unit_price=9.995)]
    rows = [
        archived(1, order_id="A", timestamp=to_epoch_millis(NOON - 2 * DAY)),
        archived(2, order_id="A", price=99),
        archived(3, order_id="B", items=line_items, price=30.01),
        archived(
            4,
            order_id="C",
            customer_id="",
            items=[item(product_id="P2", quantity=3, unit_price=2)],
            price=5,
        ),
        archived(
            5,
            order_id="D",
            items=[item(product_id="P3", unit_price=1.5)],
            price=3,
            timestamp=to_epoch_millis(NOON + DAY),
        ),
        archived(
            6,
            order_id="E",
            customer_id=None,
            items=[None],
            timestamp=to_epoch_millis(NOON + 9 * DAY),
        ),
    ]
    file_rows = [
        {
            "file_id": 1,
            "line_no": 1,
            "line_text": json.dumps(event(order_id="F", price=1)),
        }
    ]
    topic = [record(1, event(order_id="C", price=7))]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        order_archive=rows,
        order_files=file_rows,
        order_topic=topic,
    )


FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
EXPECTED_SALES = {
    "dim_customer": {
        ("C1", NOON - 2 * DAY, NOON + DAY, "A", 3),
        ("", NOON, NOON, "C", 1),
    },
    "dim_product": {
        ("P1", NOON - 2 * DAY, NOON, 2, 10),
        ("P2", NOON, NOON, 1, 2),
        ("P3", NOON + DAY, NOON + DAY, 1, 1.5),
    },
    "dim_date": {
        (WEDNESDAY, 2024, 1, 2, 28, 2024, 9, 3, False, True),
        (THURSDAY, 2024, 1, 2, 29, 2024, 9, 4, False, False),
        (FRIDAY, 2024, 1, 3, 1, 2024, 9, 5, False, True),
        (SATURDAY, 2024, 1, 3, 2, 2024, 9, 6, True, True),
    },
    "sales_by_customer": {("C1", 3, 7, 2, Decimal("54.01"), 1), ("", 1, 3, 1, 5, 2)},
    "sales_by_product": {
        ("P1", 2, 1, 5, 51, 0.85, "A"),
        ("P2", 1, 1, 3, 6, 0.95, "B"),
        ("P3", 1, 1, 2, 3, 1, "C"),
    },
    "sales_by_period": {
        ("day", WEDNESDAY, 1, 1, 2, 21),
        ("day", FRIDAY, 2, 2, 6, Decimal("35.01")),
        ("day", SATURDAY, 1, 1, 2, 3),
        ("week", date(2024, 2, 26), 4, 2, 10, Decimal("59.01")),
        ("month", FEBRUARY, 1, 1, 2, 21),
        ("month", MARCH, 3, 2, 8, Decimal("38.01")),
        ("quarter", date(2024, 1, 1), 4, 2, 10, Decimal("59.01")),
        ("year", date(2024, 1, 1), 4, 2, 10, Decimal("59.01")),
    },
    "sales_report": {
        (2024, 2, False, FEBRUARY, FEBRUARY, 1, 2, 21),
        (2024, 3, False, FEBRUARY, FEBRUARY, 1, 3, 30),
        (2024, 3, False, MARCH, MARCH, 1, 3, 6),
        (2024, 3, True, FEBRUARY, MARCH, 1, 2, 3),
    },
    "orders_per_day": {
        (WEDNESDAY, 1, 21, 0, 1, 0),
        (FRIDAY, 3, Decimal("38.01"), 1, 1, 1),
        (SATURDAY, 1, 3, 0, 1, 0),
    },
    "revenue_trend": {
        (WEDNESDAY, 21, None, 21, None),
        (THURSDAY, 0, None, 21, None),
        (FRIDAY, Decimal("35.01"), None, Decimal("35.01"), None),
        (SATURDAY, 3, None, Decimal("38.01"), None),
    },
    "price_mismatches": {("C", "", FRIDAY, 5, 6, -1)},
    "null_profile": {
        *(
            (name, 6, 0, 0)
            for name in ("order_id", "order_items", "price", "timestamp_ms")
        ),
        *(
            (f"order_items.{name}", 7, 1, 1 / 7)
            for name in ("product_id", "quantity", "unit_price")
        ),
        ("correlation_id", 6, 6, 1),
        ("customer_id", 6, 1, 1 / 6),
    },
}


@pytest.mark.parametrize("name", EXPECTED_SALES)
def test_sales_query_returns_expected_rows(spark, sales_dir, name):
    assert run_query(spark, name, sales_dir) == EXPECTED_SALES[name]


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory):
    """Write delivery data for five accepted requests at offsets 10 to 14.

    A was delivered intact twice, but without a correlation id. B was delivered with an invalid payload and a size
    mismatch. C is only in the archive, and D is in neither the topic nor the archive. E was delivered, but the log
    line with its payload size is missing.
    """
    intact_event = event(order_id="A")
    log_messages = request_lines(
        "a", "A", 10, len(json.dumps(intact_event)), send_ms=10
    )
    for i, correlation_id in enumerate("bcde", start=1):
        log_messages += request_lines(
            correlation_id, correlation_id.upper(), 10 + i, send_ms=10 + 10 * i
        )
    del log_messages[-3]
    topic = [
        record(10, intact_event, at=NOON + 55 * MINUTE),
        record(
            11, event(order_id="B", correlation_id="b", price=-1), at=NOON + 59 * MINUTE
        ),
        record(14, event(order_id="E", correlation_id="e"), at=NOON + 70 * MINUTE),
        record(15, intact_event, at=NOON + 90 * MINUTE),
    ]
    # Consumer group "one" commits the records after delays of 5, 1, 50 and 30 minutes, and rewinds its offset once.
    commits = [
        commit_row(1, "one", 12, 60),
        commit_row(10**9, "one", 0, 61),
        commit_row(10**12, "one", 16, 120),
    ]
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        intake_logs=[log_line(*entry) for entry in enumerate(log_messages)],
        order_topic=topic,
        order_archive=[archived(1, order_id="C")],
        offset_commits=[*commits, commit_row(2, "late", 11, 355)],
    )


EXPECTED_DELIVERIES = {
    "customers_with_lost_orders": {
        ("CUST-b", 0, 1, NOON, NOON),
        ("CUST-d", 1, 0, NOON, NOON),
    },
    "payload_integrity": {(FRIDAY, 5, 1, 1, 1, 0, 2)},
    "delivery_funnel": {(FRIDAY, 5, 5, 5, 2, 1)},
    "reconcile_deliveries": {("C", "lost", True, 0), ("D", "lost", True, 0)},
    "delivery_latency": {
        (FRIDAY, "sent", "send", 5, 30, 48, 50),
        (FRIDAY, "created", "request", 5, 150, 150, 150),
    },
    "partition_audit": {(0, 5, 1, 10, 14, 5, 0)},
    "duplicate_orders": {("A", 2, 1, 1, NOON + 55 * MINUTE, NOON + 90 * MINUTE)},
    "record_key_audit": {(0, 4, 0, 0, 0, 2, 2)},
    "consumer_lag": {
        ("one", 0, 16, 16, 0, None, 1),
        ("late", 0, 11, 16, 3, NOON + 59 * MINUTE, 0),
    },
    "consumer_delay": {
        ("one", FRIDAY, 2, 4, 21.5 * 60_000, 50 * 60_000),
        ("late", FRIDAY, 1, 1, 18e6, 18e6),
    },
}


@pytest.mark.parametrize("name", EXPECTED_DELIVERIES)
def test_delivery_query_returns_expected_rows(spark, delivery_dir, name):
    assert run_query(spark, name, delivery_dir) == EXPECTED_DELIVERIES[name]


def test_id_variants_match_after_trimming_uppercasing_and_unicode_normalization(
    spark, tmp_path
):
    customer_ids = ["straße", "STRASSE\n", "STRASSE\n", "é", "É", "a b", "ab", "", " "]
    mixed_case_items = [
        item(product_id="p1"),
        item(product_id="P1"),
        item(product_id="P1"),
    ]
    rows = [
        archived(
            i,
            order_id=f"ORD-{i}",
            customer_id=customer_id,
            items=mixed_case_items[: 3 if i < 2 else 1],
        )
        for i, customer_id in enumerate(customer_ids)
    ]
    assert run_query(
        spark, "resolve_dimension_ids", write_tables(tmp_path, order_archive=rows)
    ) == {
        ("customer", "straße", "STRASSE\n", 1, 2, 3),
        ("customer", "STRASSE\n", "STRASSE\n", 2, 2, 3),
        *(("customer", raw_id, "É", 1, 2, 2) for raw_id in ("é", "É")),
        *(("customer", raw_id, raw_id, 1, 1, 1) for raw_id in ("a b", "ab")),
        *(("customer", raw_id, "", 1, 2, 2) for raw_id in ("", " ")),
        ("product", "p1", "p1", 9, 2, 9),
        ("product", "P1", "p1", 2, 2, 9),
    }


def test_request_decoding_preserves_numeric_literals_and_handles_escaped_keys(
    spark, tmp_path
):
    items = '[{"product_id":"a \\"1.50\\" \\\\","quantity":1.00000000000000000001,"unit_price":1,"x":[1e400,-0.10]}]'
    body = f'{{"customer\\u005fid": 1.50, "items": {items}, "price": 1}}'
    data_dir = write_tables(tmp_path, order_requests=[request_row(1, body)])
    assert run_query(
        spark, "decode_requests", data_dir, "customer_id", "items_json"
    ) == {("1.50", items)}
    for name in ("ingest_orders", "ingest_order_stream"):
        assert run_query(spark, name, data_dir, "customer_id") == {("1.50",)}
    assert run_query(
        spark, "requests_to_revenue", data_dir, "rejected", "order_count"
    ) == {(1, 0)}


def test_replay_recovers_numeric_id_with_escaped_key(spark, tmp_path):
    payload = json.dumps(event(customer_id=7)).replace(
        "customer_id", "\\u0063ustomer\\u005Fid"
    )
    data_dir = write_tables(tmp_path, order_topic=[record(1, payload)])
    assert run_query(spark, "replay_quarantined_orders", data_dir, "recovered") == {
        (True,)
    }


def test_line_with_byte_order_mark_is_corrupt_at_any_line_number(spark, tmp_path):
    texts = ["﻿" + json.dumps(event(order_id=f"MARKED-{i}")) for i in range(4)] + [
        json.dumps(event())
    ]
    file_rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, order_files=file_rows)
    assert (
        QUERIES["read_order_files"](spark, data_dir).filter("is_corrupt").count() == 4
    )
    assert run_query(spark, "curate_order_files", data_dir, "order_id") == {("ORD-1",)}
