"""Helpers for building small input tables and comparing results."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ordermill.statements import sql_statement

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ITEM_TYPE = pa.struct(
    {"product_id": pa.string(), "quantity": pa.int64(), "unit_price": pa.float64()}
)
_COLUMNS = {
    "order_requests": {
        "request_id": pa.int64(),
        "request_body": pa.string(),
        "received_at": _TIMESTAMP_TYPE,
    },
    "order_topic": {
        "partition_id": pa.int64(),
        "record_offset": pa.int64(),
        "topic": pa.string(),
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "record_time": _TIMESTAMP_TYPE,
    },
    "order_files": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "order_archive": {
        "record_id": pa.int64(),
        "order_id": pa.string(),
        "correlation_id": pa.string(),
        "customer_id": pa.string(),
        "order_items": pa.list_(_ITEM_TYPE),
        "price": pa.float64(),
        "timestamp_ms": pa.int64(),
        "stored_at": _TIMESTAMP_TYPE,
    },
    "intake_logs": {
        "instance_id": pa.int64(),
        "line_no": pa.int64(),
        "logged_at": _TIMESTAMP_TYPE,
        "line_text": pa.string(),
    },
    "offset_commits": {
        "commit_id": pa.int64(),
        "group_name": pa.string(),
        "partition_id": pa.int64(),
        "next_offset": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
    },
    "load_runs": {
        "run_id": pa.int64(),
        "order_date": pa.date32(),
        "run_kind": pa.string(),
        "started_at": _TIMESTAMP_TYPE,
    },
    "alert_thresholds": {"rule_code": pa.string(), "max_share": pa.float64()},
}

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
ABSENT = object()


def sample_data_dir() -> str:
    """Return the generated sample data directory, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def item(**overrides) -> dict:
    return _drop_absent_fields(
        {"product_id": "P1", "quantity": 2, "unit_price": 10.5} | overrides
    )


def event(**overrides) -> dict:
    """Build an event from valid defaults and overrides. Fields set to ``ABSENT`` are omitted."""
    defaults = {
        "order_id": "ORD-1",
        "customer_id": "C1",
        "items": [item()],
        "price": 21.0,
        "timestamp": to_epoch_millis(NOON),
    }
    return _drop_absent_fields(defaults | overrides)


def record(
    offset: int,
    value: dict | str | bytes | None,
    partition: int = 0,
    at: datetime = NOON,
) -> dict:
    """Build a topic record, keyed by its order ID if it has one."""
    key = value.get("order_id") if isinstance(value, dict) else None
    payload = (
        json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
    )
    return {
        "partition_id": partition,
        "record_offset": offset,
        "topic": "order-created",
        "record_key": key.encode() if isinstance(key, str) else None,
        "record_value": payload.encode() if isinstance(payload, str) else payload,
        "record_time": at,
    }


def archived(record_id: int, stored_at: datetime = NOON, **overrides) -> dict:
    """Build an archive row from ``event(**overrides)``."""
    fields = event(**overrides)
    renamed_fields = {
        "order_items": fields.pop("items"),
        "timestamp_ms": fields.pop("timestamp"),
    }
    return {"record_id": record_id, "stored_at": stored_at} | fields | renamed_fields


def request_row(request_id: int, body: dict | str | None, at: datetime = NOON) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {"request_id": request_id, "request_body": payload, "received_at": at}


def log_line(
    line_no: int, text: str, instance_id: int = 1, at: datetime = NOON
) -> dict:
    return {
        "instance_id": instance_id,
        "line_no": line_no,
        "logged_at": at,
        "line_text": text,
    }


def add_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_writing"
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name])), temp_path
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as two files and return the directory. Unspecified tables are written empty."""
    for table_name in _COLUMNS:
        for file_index in (0, 1):
            add_rows(data_dir, table_name, tables.get(table_name, [])[file_index::2])
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps normalised to UTC."""

    def to_utc(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    values = [
        tuple(row.values()) if columns[1:] else row[columns[0]]
        for row in collect_rows(df.select(*columns))
    ]
    return sorted(values)


def reference_sql_table(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in _COLUMNS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql_statement(query_name)).to_arrow_table()


def reference_sql_rows(query_name: str, data_dir: str) -> list[dict]:
    return collect_rows(reference_sql_table(query_name, data_dir))


def column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            column.name,
            _TIMESTAMP_TYPE if pa.types.is_timestamp(column.type) else column.type,
        )
        for column in table.schema
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows, columns and value types match, ignoring row order and floating-point rounding error."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row), f"{actual_row} != {expected_row}"
        for actual_value, expected_value in zip(
            actual_row.values(), expected_row.values()
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            values_match = (
                math.isclose(actual_value, expected_value, rel_tol=1e-12)
                if both_floats
                else repr(actual_value) == repr(expected_value)
            )
            assert values_match, f"{actual_row} != {expected_row}"
