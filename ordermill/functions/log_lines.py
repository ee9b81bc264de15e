"""The intake service's log message templates, and expressions that parse them from ``line_text``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")

# Templates of the messages that the service logs while handling a request, keyed by kind.
TEMPLATES = {
    "received": "INFO Order request received - correlationId: {correlation_id}, customerId: {customer_id}",
    "prepared": (
        "DEBUG Preparing to send event - correlationId: {correlation_id}, orderId: {order_id}, "
        "size: {payload_size} bytes"
    ),
    "sent": (
        "INFO Event sent to Kafka - correlationId: {correlation_id}, orderId: {order_id}, "
        "partition: {partition_id}, offset: {record_offset}, durationMs: {duration_ms}"
    ),
    "send_failed": (
        "ERROR Failed to send event - correlationId: {correlation_id}, orderId: {order_id}, "
        "durationMs: {duration_ms}, error: {error}"
    ),
    "created": (
        "INFO Order created successfully - correlationId: {correlation_id}, orderId: {order_id}, "
        "durationMs: {duration_ms}"
    ),
    "create_failed": "ERROR Failed to create order - correlationId: {correlation_id}, durationMs: {duration_ms}",
}
KINDS = tuple(TEMPLATES)
SEND_KINDS = ("sent", "send_failed")
REQUEST_KINDS = ("created", "create_failed")
OTHER = "other"

_ID = r"[^,\s]+"
_NUMBER = "[0-9]{1,18}"
_REST_OF_LINE = "(?s:.*)"
FIELDS = {
    "correlation_id": _ID,
    "order_id": _ID,
    "customer_id": _REST_OF_LINE,
    "payload_size": _NUMBER,
    "partition_id": _NUMBER,
    "record_offset": _NUMBER,
    "duration_ms": _NUMBER,
    "error": _REST_OF_LINE,
}


def _build_line_pattern(kind: str) -> str:
    """Build a full-line regex with one capture group per field. The log level may be padded with spaces."""
    groups = {name: f"({pattern})" for name, pattern in FIELDS.items()}
    return r"\A" + TEMPLATES[kind].replace(" ", " +", 1).format(**groups) + r"\z"


def extract_log_level() -> Column:
    """Extract the leading log level; null for a line without one, such as part of a stack trace."""
    branches = " ".join(
        f"WHEN startswith(line_text, '{level} ') THEN '{level}'" for level in LEVELS
    )
    return F.expr(f"CASE {branches} END")


def classify_line(kinds: Sequence[str] = KINDS) -> Column:
    """Return the kind in ``kinds`` whose template matches the whole line, or 'other'."""
    branches = " ".join(
        f"WHEN line_text RLIKE r'{_build_line_pattern(kind)}' THEN '{kind}'"
        for kind in kinds
    )
    return F.expr(f"CASE {branches} ELSE '{OTHER}' END")


def extract_line_field(name: str) -> Column:
    """Extract a field from a line based on its ``kind`` column; null if its template has no such field."""
    branches = []
    for kind, template in TEMPLATES.items():
        fields = re.findall(r"{(\w+)}", template)
        if name in fields:
            branches.append(
                f"WHEN '{kind}' THEN regexp_extract(line_text, r'{_build_line_pattern(kind)}', {fields.index(name) + 1})"
            )
    raw_value = f"CASE kind {' '.join(branches)} END"
    expr_by_pattern = {
        _ID: raw_value,
        _NUMBER: f"bigint({raw_value})",
        _REST_OF_LINE: f"nullif({raw_value}, 'null')",
    }
    return F.expr(expr_by_pattern[FIELDS[name]])
