"""Tests for parsing, validating and repairing JSON events. All corrupt payloads are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions.event_rules import RULE_CODES
from ordermill.operators.events import (
    EVENT_COLUMNS,
    validate_events,
    parse_events,
    get_rejected_archive_events,
)
from ordermill.operators.requests import parse_request_bodies
from ordermill.plans.quarantine import replay_quarantined_orders
from ordermill.reports.records import parse_order_events, payload_size
from ordermill.reports.star import fact_orders
from ordermill.reports.topic import schema_drift
from ordermill.sources.tables import read_table
from tests.support import (
    ABSENT,
    archived,
    request_row,
    event,
    item,
    record,
    collect_rows,
    collect_sorted_values,
    write_tables,
)

VALID_EVENT_JSON = json.dumps(event())


def event_json_with_raw_field(key: str, raw_value: str) -> str:
    """Return a valid event's JSON with an extra field whose value is inserted verbatim."""
    return f'{VALID_EVENT_JSON[:-1]}, "{key}": {raw_value}}}'


CASES = [
    (event(), None),
    (event(customer_id="", price=0, correlation_id=7, coupon={"price": "x"}), None),
    (
        event(
            items=[item(product_id="", quantity=2.0, unit_price=0, note="\U0001f381")]
        ),
        None,
    ),
    (event(timestamp=946_684_800_000.0, price=999_999_999.999), None),
    (f" \t\r\n{VALID_EVENT_JSON}\n", None),
    (event_json_with_raw_field("timestamp", "1.7e12"), None),
    (event_json_with_raw_field("price", "-0.0"), None),
    ('{"price": "first", ' + VALID_EVENT_JSON[1:], None),
    (VALID_EVENT_JSON.replace("price", "pric\\u0065"), None),
    (
        event_json_with_raw_field(
            "items",
            '[{"product_id": "P", "quantity": 0, "unit_price": 1, "quantity": 1e0}]',
        ),
        None,
    ),
    (event(**{f"extra{i}": i for i in range(300)}), None),
    *(
        (text, "not_object")
        for text in [
            None,
            "",
            "null",
            "7",
            '"x"',
            f"[{VALID_EVENT_JSON}]",
            VALID_EVENT_JSON[:-1],
            b'{"a": "\xff"}',
        ]
    ),
    *(
        (VALID_EVENT_JSON + suffix, "not_object")
        for suffix in [
            " x",
            VALID_EVENT_JSON,
            ",",
            ",1",
            "]",
            ", 0]",
            "}",
            "\x0c",
            "\x00",
            " // c",
        ]
    ),
    *(
        (event_json_with_raw_field("a", text), "not_object")
        for text in ["NaN", "Infinity", "01", "1.", ".5", "+1", "'x'", '"\t"', "1,"]
    ),
    ("\ufeff" + VALID_EVENT_JSON, "not_object"),
    (VALID_EVENT_JSON.encode().replace(b"C1", b"\xed\xa0\x80"), "not_object"),
    (
        {},
        "missing:customer_id,missing:items,missing:order_id,missing:price,missing:timestamp",
    ),
    (event(price=ABSENT, Price=1), "missing:price"),
    (
        dict.fromkeys(event()),
        "type:customer_id,type:items,type:order_id,type:price,type:timestamp",
    ),
    (
        event(order_id=1, customer_id=True, items=item()),
        "type:customer_id,type:items,type:order_id",
    ),
    (event(price="21.0", timestamp="1709294400000"), "type:price,type:timestamp"),
    (event(price=True, timestamp=1_709_294_400_000.5), "type:price,type:timestamp"),
    (event_json_with_raw_field("timestamp", "1709294400000.000001"), "type:timestamp"),
    (event_json_with_raw_field("price", '"last"'), "type:price"),
    *(
        (event(order_id=text), "order_id_pattern")
        for text in ["", "ord-1", "ORD-1\n", "ORD_1", "ORD-\u00c9", "ORD-\u0661"]
    ),
    (event(items=[]), "items_empty"),
    *(
        (event(items=[item(), element]), "item_not_object")
        for element in [None, 1, "P1", [item()]]
    ),
    (
        event(items=[{}]),
        "item_missing:product_id,item_missing:quantity,item_missing:unit_price",
    ),
    (
        event(items=[dict.fromkeys(item())]),
        "item_type:product_id,item_type:quantity,item_type:unit_price",
    ),
    (
        event(items=[item(quantity="2"), item(quantity=ABSENT)]),
        "item_missing:quantity,item_type:quantity",
    ),
    (event(items=[item(quantity=0.5)]), "item_type:quantity,quantity_min"),
    (event(items=[item(quantity=0), item(quantity=-(10**30))]), "quantity_min"),
    (event(items=[item(unit_price=-0.001)], price=-0.001), "price_min,unit_price_min"),
    (event(price=1e9), "out_of_range"),
    (event_json_with_raw_field("price", "1e400"), "out_of_range"),
    (event(items=[item(unit_price=10**9)]), "out_of_range"),
    *(
        (event(items=[item(quantity=quantity)]), "out_of_range")
        for quantity in [10**9, 10**30, 10**50, 1e300]
    ),
    *(
        (event(timestamp=timestamp_ms), "out_of_range")
        for timestamp_ms in [-1, 946_684_799_999, 4_102_444_800_000, 10**30]
    ),
    (event(price=1e9, customer_id=None), "type:customer_id"),
]


def write_topic(tmp_path, payloads) -> str:
    return write_tables(
        tmp_path,
        order_topic=[
            record(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )


def values_in_offset_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_values(df, "record_offset", column)]


@pytest.fixture(scope="module")
def reasons(spark, tmp_path_factory):
    data_dir = write_topic(
        tmp_path_factory.mktemp("rules"), [payload for payload, _ in CASES]
    )
    return values_in_offset_order(
        validate_events(read_table(spark, data_dir, "order_topic")), "reasons"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_validation_returns_expected_rule_codes(reasons, number):
    payload, expected = CASES[number]
    assert reasons[number] == expected, payload


def test_cases_cover_all_rule_codes():
    assert {code for _, codes in CASES if codes for code in codes.split(",")} == set(
        RULE_CODES
    )


def test_archived_rows_get_same_rule_codes_as_payloads(spark, tmp_path):
    cases = [
        ({"price": float("nan"), "items": None}, "type:items,type:price"),
        (
            {"items": [None, item(unit_price=float("-inf"))]},
            "item_not_object,item_type:unit_price",
        ),
        ({"order_id": "ord-1", "items": []}, "items_empty,order_id_pattern"),
        ({"timestamp": 1_709_294_400}, "out_of_range"),
    ]
    rows = [archived(i, **overrides) for i, (overrides, _) in enumerate(cases)] + [
        archived(99)
    ]
    rejected_df = get_rejected_archive_events(
        read_table(spark, write_tables(tmp_path, order_archive=rows), "order_archive")
    )
    assert collect_sorted_values(rejected_df, "record_id", "reasons") == [
        (i, codes) for i, (_, codes) in enumerate(cases)
    ]


def test_timestamps_parse_losslessly_within_int64_range(spark, tmp_path):
    cases = {
        "5.0": 5,
        "5.5": None,
        "5e3": 5000,
        "1e-50": None,
        "9007199254740993.0": 9_007_199_254_740_993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        '"5"': None,
        "true": None,
    }
    parsed_df = parse_order_events(
        spark,
        write_topic(
            tmp_path, [event_json_with_raw_field("timestamp", text) for text in cases]
        ),
    )
    assert values_in_offset_order(parsed_df, "timestamp_ms") == list(cases.values())


def test_amounts_round_half_up_from_decimal_representation(spark, tmp_path):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        1.0049999999999997: "1.00",
        0.1 + 0.2: "0.30",
        5e-324: "0.00",
    }
    rows = [
        archived(i, order_id=f"ORD-{i}", price=price) for i, price in enumerate(cases)
    ]
    facts_df = fact_orders(spark, write_tables(tmp_path, order_archive=rows))
    assert collect_sorted_values(facts_df, "record_id", "price") == list(
        enumerate(map(Decimal, cases.values()))
    )


def test_logged_size_counts_utf16_code_units(spark, tmp_path):
    sizes_df = payload_size(
        spark,
        write_topic(
            tmp_path, ["a\U0001f600\u00e9", "", None, b"\xff\xfe", "\ufeff\x00"]
        ),
    )
    assert values_in_offset_order(sizes_df, "size_bytes") == [7, 0, None, 2, 4]
    assert values_in_offset_order(sizes_df, "logged_size") == [4, 0, None, None, 2]


def test_schema_drift_uses_last_value_of_duplicate_key(spark, tmp_path):
    drift_df = schema_drift(
        spark,
        write_topic(
            tmp_path,
            ['{"a": 1, "a": "x", "A": [{"deep": 1}], "items": [{"": null}, 3]}'],
        ),
    )
    assert collect_sorted_values(drift_df, "key_level", "key_name", "json_type") == [
        ("event", "A", "array"),
        ("event", "a", "string"),
        ("event", "items", "array"),
        ("item", "", "null"),
    ]


def test_replay_repairs_only_id_formatting_and_quoting(spark, tmp_path):
    cases = [
        (event(order_id="\t ord-2\r\n"), True),
        (event(price="007.505", items=[item(quantity="2.00", unit_price="-0")]), True),
        (event(customer_id=10**45, items=[item(product_id=0)]), True),
        *(
            (event(order_id=text), False)
            for text in ["ord-\u00df", "ord-\u0131", "\x0bORD-1", " "]
        ),
        *(
            (event(price=text), False)
            for text in ["1e3", " 1", "1.", ".5", "+1", "1\n", "-1", "1000000000"]
        ),
        *(
            (event_json_with_raw_field("customer_id", text), False)
            for text in ["-0", "-7", "7.0", "7e0", "true"]
        ),
        (event(items=[item(quantity="2.5")]), False),
        (event(timestamp="1709294400000"), False),
        (event_json_with_raw_field("customer_id", "007"), False),
    ]
    replayed_df = replay_quarantined_orders(
        spark, write_topic(tmp_path, [payload for payload, _ in cases] + [event()])
    )
    rows = sorted(collect_rows(replayed_df), key=lambda row: row["record_offset"])
    assert [row["recovered"] for row in rows] == [recovered for _, recovered in cases]
    assert [(row["order_id"], row["price"], row["is_new"]) for row in rows[:2]] == [
        ("ORD-2", Decimal("21.00"), True),
        ("ORD-1", Decimal("7.51"), False),
    ]


def generate_mutations(text: str, count: int) -> list[str]:
    """Return `count` fuzzed variants of `text`, each with one or two small edits at random positions."""
    rng = random.Random(1)
    tokens = [
        *'"\\{}[]:,.-+ \t\n019eaA\U0001f6d2 ',
        "",
        "00000",
        "null",
        '\\"',
        ',"quantity":true',
        ',"price":"x"',
    ]
    mutations = []
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(tokens)
                + mutated[pos + rng.choice([0, 0, 1]) :]
            )
        mutations.append(mutated)
    return mutations


def compact(value: dict) -> str:
    return json.dumps(value, separators=(",", ":"))


def test_event_fast_path_matches_full_parse(spark, tmp_path):
    ids = {"order_id": "A", "correlation_id": "c"}
    payloads = generate_mutations(
        compact(ids | event(items=[item(note="items"), item(gift=True)], price=9999.5)),
        8_000,
    )
    payloads.append(compact(ids | event(items=[item()] * 20_000)))
    records_df = read_table(spark, write_topic(tmp_path, payloads), "order_topic")
    padded_df = records_df.withColumn(
        "record_value", F.concat(F.lit(b" "), "record_value")
    )

    assert (
        parse_events(records_df).filter("is_usual").count() > 500
        and parse_events(padded_df).filter("is_usual").isEmpty()
    )
    fast_path_rows, full_parse_rows = (
        collect_sorted_values(
            validate_events(df),
            "record_offset",
            *EVENT_COLUMNS,
            "item_count",
            "reasons",
        )
        for df in (records_df, padded_df)
    )
    assert [
        pair for pair in zip(fast_path_rows, full_parse_rows) if pair[0] != pair[1]
    ] == []


def test_request_fast_path_matches_full_parse(spark, tmp_path):
    bodies = generate_mutations(
        compact(
            {
                "customer_id": "items",
                "items": [item(price="x"), item()],
                "price": 9999.5,
            }
        ),
        5_000,
    )
    rows = [request_row(i, body) for i, body in enumerate(bodies)]
    requests_df = read_table(
        spark, write_tables(tmp_path, order_requests=rows), "order_requests"
    )
    padded_df = requests_df.withColumn(
        "request_body", F.concat(F.lit(" "), "request_body")
    )

    def collect_parsed(df):
        parsed_rows = sorted(parse_request_bodies(df).drop("request_body").collect())
        return [
            row.asDict() | {"items_json": json.loads(row.items_json or "null")}
            for row in parsed_rows
        ]

    assert [
        pair
        for pair in zip(collect_parsed(requests_df), collect_parsed(padded_df))
        if repr(pair[0]) != repr(pair[1])
    ] == []
