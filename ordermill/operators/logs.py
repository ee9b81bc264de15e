"""Parse raw log lines into typed trace events and aggregate them into one trace per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.log_lines import (
    FIELDS,
    KINDS,
    OTHER,
    REQUEST_KINDS,
    SEND_KINDS,
    extract_line_field,
    classify_line,
)
from ordermill.operators.payloads import with_costly_column

LINE_KEY = ("instance_id", "line_no")


def extract_trace_events(lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add each line's ``kind`` and template fields. Lines matching none of ``kinds`` are classified as 'other'."""
    return with_costly_column(lines, "kind", classify_line(kinds)).withColumns(
        {name: extract_line_field(name) for name in FIELDS}
    )


def trace_events(lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return parsed trace events of the given ``kinds``, without removing duplicates."""
    return (
        extract_trace_events(lines, kinds)
        .filter(f"kind != '{OTHER}'")
        .drop("line_text")
    )


def extract_distinct_trace_events(
    lines: DataFrame, kinds: Sequence[str], *columns: str
) -> DataFrame:
    """Return deduplicated trace events of the given ``kinds``, selecting ``LINE_KEY`` and ``columns``.

    Deduplication runs after parsing, so only a few fields are shuffled instead of the full text.
    """
    return trace_events(lines, kinds).select(*LINE_KEY, *columns).distinct()


def request_traces(lines: DataFrame) -> DataFrame:
    """Return one row per correlation ID, with the request outcome derived from the available log lines.

    Every aggregate is a minimum or a flag, so line order and duplicates do not affect the result.
    """

    def has_kind(kind: str):
        return F.bool_or(F.col("kind") == kind)

    def min_duration(kinds: Sequence[str]):
        return F.min(F.when(F.col("kind").isin(*kinds), F.col("duration_ms")))

    outcome = (
        F.when(has_kind("sent"), "delivered")
        .when(has_kind("send_failed"), "send_failed")
        .when(has_kind("create_failed"), "create_failed")
        .otherwise("unconfirmed")
    )
    return (
        trace_events(lines)
        .groupBy("correlation_id")
        .agg(
            outcome.alias("outcome"),
            has_kind("created").alias("accepted"),
            F.min("logged_at").alias("started_at"),
            *(
                F.min(name).alias(name)
                for name in ("order_id", "customer_id", "partition_id", "record_offset")
            ),
            min_duration(REQUEST_KINDS).alias("request_ms"),
            min_duration(SEND_KINDS).alias("send_ms"),
        )
    )
