"""Tests for JSON serialization of events."""

import json
import math
import random
import struct
from decimal import Decimal

import pytest

from ordermill.reports.records import serialize_orders
from tests.support import (
    archived,
    item,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)


def expected_text(value) -> str:
    """Serialize a value to the expected wire format, using Python's shortest round-trip representation of doubles."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f'"{key}":{expected_text(member)}' for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(expected_text, value)) + "]"
    if not isinstance(value, float) or value == 0 or 1e-3 <= abs(value) < 1e7:
        return json.dumps(value, ensure_ascii=False)
    if not math.isfinite(value):
        return f'"{json.dumps(value)}"'
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def assert_serialized_exactly(spark, data_dir):
    json_keys = {"order_items": "items", "timestamp_ms": "timestamp"}
    columns = [
        "order_id",
        "correlation_id",
        "customer_id",
        "order_items",
        "price",
        "timestamp_ms",
    ]
    expected = {
        row["record_id"]: expected_text(
            {json_keys.get(column, column): row[column] for column in columns}
        )
        for row in read_stored_rows(data_dir, "order_archive")
    }
    payloads = collect_sorted_values(
        serialize_orders(spark, data_dir), "record_id", "payload"
    )
    assert len(payloads) == len(expected)
    assert [
        (payload, expected[record_id])
        for record_id, payload in payloads
        if payload != expected[record_id]
    ] == []


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_every_archived_row_is_serialized_exactly(spark, request, tables):
    assert_serialized_exactly(spark, request.getfixturevalue(tables))


def test_doubles_use_shortest_round_trip_representation(spark, tmp_path):
    rng = random.Random(1)
    prices = [
        8.0,
        -0.0,
        0.001,
        0.00099,
        9_999_999.99,
        1e7,
        2.5e7,
        1e23,
        2e23,
        2.82879384806159e17,
        5e-324,
        -math.inf,
    ]
    prices += [
        float(f"{rng.randrange(10**digits)}e{rng.randint(-25, 25)}")
        for digits in [1, 3, 9, 15] * 500
    ]
    prices += [rng.uniform(0, 10.0 ** rng.randint(-5, 30)) for _ in range(3_000)]
    prices += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1_000)]
    rows = [
        archived(i, price=price, items=[item(unit_price=-price)])
        for i, price in enumerate(prices)
    ]
    assert_serialized_exactly(spark, write_tables(tmp_path, order_archive=rows))


def test_only_quotes_backslashes_and_control_characters_are_escaped(spark, tmp_path):
    row = archived(
        1,
        customer_id='["\\/\n\x1f\x7f\u2028\U0001f6d2]',
        items=[None, item(quantity=None)],
        timestamp=5,
    )
    assert collect_sorted_values(
        serialize_orders(spark, write_tables(tmp_path, order_archive=[row])), "payload"
    ) == [
        '{"order_id":"ORD-1","correlation_id":null,"customer_id":"[\\"\\\\/\\n\\u001F\x7f\u2028\U0001f6d2]",'
        '"items":[null,{"product_id":"P1","quantity":null,"unit_price":10.5}],"price":21.0,"timestamp":5}'
    ]
