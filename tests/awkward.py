"""Synthetic edge-case tables with frequent ties, duplicates, boundary values and malformed text.

Values are sampled from short lists, so they collide far more often than in production data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import (
    ABSENT,
    archived,
    request_row,
    event,
    item,
    log_line,
    to_epoch_millis,
    record,
)

# Ids that differ only in case, padding or Unicode form, and two whose UTF-16 order is not their code point order.
CUSTOMERS = ["GUEST"] * 5 + [
    "",
    "c1",
    "C1",
    " C1",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f6d2",
]
PRODUCTS = ["P1", "P1", "P2", "P2", "P3", "p3", "", "\uff5e", "\U0001f6d2"]
PRICES = [
    0.0,
    0.004,
    0.005,
    1.005,
    1.01,
    2.675,
    8.0,
    8.0,
    8.0,
    8.02,
    30.0,
    999_999_999.999,
]
DAYS = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (2023, 10, 31),
        (2023, 12, 31),
        (2024, 1, 1),
        (2024, 1, 8),
        (2024, 1, 15),
        (2024, 1, 31),
        (2024, 2, 1),
    ]
    + [
        (2024, 2, 11),
        (2024, 2, 12),
        (2024, 2, 14),
        (2024, 2, 18),
        (2024, 2, 19),
        (2024, 3, 10),
    ]
]
TIME_OF_DAY_MILLIS = [0, 0, 1, 120_000, 240_001, 600_000, 86_280_000, 86_399_999]
DELAYS = [
    timedelta(microseconds=micros)
    for micros in (-1_000, 0, 0, 999, 120_000_000, 120_000_001, 600_001_000)
]
DELAYS += [timedelta(days=1), timedelta(days=9)]

INVALID_TYPED_FIELDS = [
    {"order_id": None},
    {"order_id": ""},
    {"order_id": " ord-1\n"},
    {"order_id": "ORD-NEW\n"},
    {"customer_id": None},
    {"items": None},
    {"items": []},
    {"items": [item(), None]},
    {"items": [item(product_id=None), item(quantity=0)]},
    {"items": [item(quantity=2**63 - 1), item(quantity=2**63 - 1)]},
    {"items": [item(unit_price=-0.001), item(unit_price=None, quantity=None)]},
    {"items": [item(unit_price=float("nan"))]},
    {"price": None},
    {"price": -0.001},
    {"price": 1e9},
    {"price": 3e19},
    {"price": float("inf")},
    {"timestamp": None},
    {"timestamp": 2**63 - 1},
    {"timestamp": 946_684_799_999},
    {"timestamp": 4_102_444_800_000},
]
INVALID_JSON_FIELDS = INVALID_TYPED_FIELDS + [
    {"order_id": ABSENT, "price": ABSENT},
    {"order_id": 7, "correlation_id": 7},
    {"customer_id": 42},
    {"customer_id": -42},
    {"customer_id": 42.0},
    {"customer_id": True},
    {"customer_id": {"id": "C1"}},
    {"items": item()},
    {"items": ["P1", [item()]]},
    {"items": [item(product_id=9, quantity="2.0", unit_price="007.50")]},
    {"items": [item(quantity=0.5), item(quantity=ABSENT, qty=1)]},
    {"items": [item(quantity=2.0, options={"price": "1"}, note="\U0001f381")]},
    {"price": "21.005"},
    {"price": "1e3"},
    {"timestamp": "1709294400000"},
    {"timestamp": 1_709_294_400_000.5},
    {"timestamp": 1_709_294_400_000.0, "Price": 1},
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"price":1,}',
    "{'price':1}",
    '{"order_id":"ORD-',
    '{"price":1} {}',
]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(DAYS) + timedelta(milliseconds=rng.choice(TIME_OF_DAY_MILLIS))


def _generate_events(
    rng: random.Random, count: int, invalid_fields: list[dict]
) -> list[tuple[dict, datetime]]:
    """Generate (event fields, send time) pairs. About a fifth of the events share one order id."""
    events, content, event_time = [], None, None
    for _ in range(count):
        if content is None or rng.random() < 0.7:
            event_time = _random_timestamp(rng)
            items = [
                item(
                    product_id=rng.choice(PRODUCTS),
                    quantity=rng.randint(1, 3),
                    unit_price=rng.choice(PRICES),
                )
                for _ in range(rng.randint(1, 5))
            ]
            customer_id = (
                rng.choice(CUSTOMERS)
                if rng.random() < 0.7
                else f"RARE-{rng.randrange(40)}"
            )
            content = {
                "customer_id": customer_id,
                "items": items,
                "price": rng.choice(PRICES),
            }
        else:
            event_time += timedelta(milliseconds=rng.choice([0, 5, 120_000, 120_001]))
        number = 1 if rng.random() < 0.2 else rng.randrange(count)
        fields = {
            "order_id": f"ORD-{number}",
            "correlation_id": f"c{number}",
            "timestamp": to_epoch_millis(event_time),
        } | content
        events.append(
            (
                fields | (rng.choice(invalid_fields) if rng.random() < 0.25 else {}),
                event_time + rng.choice(DELAYS),
            )
        )
    return events


def _generate_topic_records(rng: random.Random) -> list[dict]:
    offsets = [99_950, 5, 7_000_000_000]
    messages = [
        (event(**fields), sent_at)
        for fields, sent_at in _generate_events(rng, 400, INVALID_JSON_FIELDS)
    ]
    messages += [
        (payload, _random_timestamp(rng))
        for payload in [*MALFORMED_PAYLOADS, None, b'{"order_id":"\xff"}']
    ]
    messages += rng.sample(messages, 30)
    records = []
    for value, sent_at in messages:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 250_000], [90, 9, 1])[0]
        key_override = (
            {"record_key": rng.choice([None, b"ORD-2", b"\xff"])}
            if rng.random() < 0.1
            else {}
        )
        records.append(
            record(offsets[partition], value, partition, sent_at) | key_override
        )
    return records


def _generate_log_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    lines, line_numbers = [], {1: 99_900, 2: 0}
    for source in rng.choices(records, k=250):
        order_id = (source["record_key"] or b"ORD-LOST").decode(errors="replace")
        trace = f"correlationId: c{order_id.removeprefix('ORD-')}"
        ids = f"{trace}, orderId: {order_id}"
        duration = f"durationMs: {rng.choice([0, 1, 7, 120_000, 86_400_001])}"
        position = f"partition: {source['partition_id']}, offset: {source['record_offset'] + rng.choice([0, 0, 0, 1])}"
        error = rng.choice(
            [
                "null",
                "",
                "gave up after 120 ms, error: 7",
                "gave up after 3 ms, error: 42",
            ]
        )
        stack = [
            "",
            "a.Outer: wrapped: 1",
            "\tat a.B.c(B.java:1)",
            "Caused by: a.Inner: x",
            "Caused by: a.Root",
        ]
        entries = [
            [
                f"INFO  Order request received - {trace}, customerId: {rng.choice([*CUSTOMERS, 'null', 'a, b: c'])}"
            ],
            [f"DEBUG Preparing to send event - {ids}, size: 287 bytes"],
            [f"INFO  Event sent to Kafka - {ids}, {position}, {duration}"],
            [f"INFO Order created successfully - {ids}, {duration}"],
            [f"ERROR Failed to send event - {ids}, {duration}, error: {error}"],
            [
                f"ERROR Failed to create order - {trace}, {duration}",
                *rng.sample(stack, rng.randrange(4)),
            ],
            [
                rng.choice(
                    ["ERROR Out of memory", "WARN  Slow", "INFO  Event sent to"]
                ),
                *rng.sample(stack, 2),
            ],
        ]
        instance = rng.choice([1, 1, 2])
        for entry in rng.sample(entries, rng.randint(1, 5)):
            logged_at = source["record_time"] + rng.choice(
                [*DELAYS, timedelta(minutes=10), timedelta(minutes=-10)]
            )
            for text in entry:
                line_numbers[instance] += rng.choices([1, 3, 200_000], [90, 5, 5])[0]
                lines.append(
                    log_line(line_numbers[instance], text, instance, logged_at)
                )
    return lines + rng.choices(lines, k=80)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _generate_topic_records(rng)
    archive_events = _generate_events(rng, 600, INVALID_TYPED_FIELDS)
    payloads = [
        json.dumps(event(**fields), indent=rng.choice([None, 1]))
        for fields, _ in _generate_events(rng, 200, INVALID_JSON_FIELDS)
    ]
    requests = [
        request_row(request_id, body, _random_timestamp(rng) + rng.choice(DELAYS))
        for request_id, body in enumerate([*payloads, *MALFORMED_PAYLOADS, None])
    ]
    commits = [
        {
            "commit_id": commit_id,
            "group_name": (
                rng.choice(["warehouse-batch", "Warehouse-batch", ""])
                if consumed["partition_id"]
                else ""
            ),
            "partition_id": consumed["partition_id"] if rng.random() < 0.9 else 9,
            "next_offset": consumed["record_offset"] + rng.choice([0, 1, 1, 10**7]),
            "committed_at": _random_timestamp(rng),
        }
        for commit_id, consumed in zip(
            rng.sample(range(500_000), 40), rng.sample(records, 40)
        )
    ]
    runs = [
        {
            "run_id": run_id,
            "order_date": day.date(),
            "run_kind": "retry",
            "started_at": day + rng.choice(DELAYS),
        }
        for run_id, day in enumerate(
            rng.choices([*DAYS[1:], DAYS[0] - timedelta(days=5)], k=30)
        )
    ]
    thresholds = {
        "not_object": 0.0,
        "type:price": 0.02,
        "out_of_range": 0.05,
        "price_min": None,
        "missing:currency": 0.1,
    }
    return {
        "order_archive": [
            archived(record_id, archived_at, **fields)
            for record_id, (fields, archived_at) in zip(
                rng.sample(range(9_999), 600), archive_events
            )
        ],
        "order_topic": records,
        "order_files": [
            {"file_id": line_no % 3, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(
                payloads + payloads[:20] + MALFORMED_PAYLOADS
            )
        ],
        "order_requests": requests + rng.choices(requests, k=40),
        "intake_logs": _generate_log_lines(rng, records),
        "offset_commits": commits,
        "load_runs": runs,
        "alert_thresholds": [
            {"rule_code": code, "max_share": max_share}
            for code, max_share in thresholds.items()
        ],
    }
