"""Reconcile the intake service's delivery logs with topic records.

Log lines and records are unioned and aggregated rather than joined, so hot keys are partially
aggregated before the shuffle instead of causing a many-to-many join explosion.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.event_rules import is_valid
from ordermill.functions.wire import decode_utf8, utf16_length
from ordermill.operators.events import (
    flag_valid_events,
    parse_events,
    archive_to_events,
)
from ordermill.operators.joins import join_per_key
from ordermill.operators.logs import trace_events
from ordermill.session import materialize
from ordermill.sources.tables import read_table

_FUNNEL_STAGES = ("accepted", "acknowledged", "on_topic", "valid_on_topic")


def find_delivery_discrepancies(log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return and classify order IDs that have no matching topic record at a logged partition and offset."""
    delivery_key = ["order_id", "partition_id", "record_offset"]
    log_events = trace_events(
        log_lines, ["prepared", "sent", "send_failed", "created"]
    ).select(*delivery_key, "kind")
    topic_events = (
        parse_events(records)
        .filter("order_id IS NOT NULL")
        .select(*delivery_key, F.lit("record").alias("kind"))
    )
    deliveries = (
        log_events.union(topic_events)
        .groupBy(*delivery_key)
        .agg(
            F.expr("count_if(kind = 'record') AS records"),
            F.expr("bool_or(kind != 'record') AS logged"),
            F.expr("bool_or(kind = 'sent') AS sent"),
            F.expr("bool_or(kind = 'created') AS accepted"),
        )
    )
    finding_expr = """CASE
        WHEN bool_or(sent AND records > 0) THEN NULL
        WHEN bool_or(sent) THEN if(sum(records) > 0, 'elsewhere', 'lost')
        WHEN bool_or(logged) THEN if(sum(records) > 0, 'arrived_unconfirmed', 'never_arrived')
        ELSE 'unlogged'
    END"""
    return (
        deliveries.groupBy("order_id")
        .agg(
            F.expr(finding_expr).alias("finding"),
            F.bool_or("accepted").alias("accepted"),
            F.sum("records").alias("topic_records"),
        )
        .filter("finding IS NOT NULL")
    )


def _request_funnel_flags(log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return each logged request's start time and a flag for each funnel stage."""
    log_events = trace_events(log_lines).select("correlation_id", "kind", "logged_at")
    topic_events = flag_valid_events(records).select(
        "correlation_id", F.lit("record").alias("kind"), "is_valid"
    )
    return (
        log_events.unionByName(topic_events, allowMissingColumns=True)
        .groupBy("correlation_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.expr("bool_or(kind = 'created') AS accepted"),
            F.expr("bool_or(kind = 'sent') AS acknowledged"),
            F.expr("bool_or(kind = 'record') AS on_topic"),
            F.bool_or("is_valid").alias("valid_on_topic"),
        )
        .filter("started_at IS NOT NULL")
    )


def request_funnel(log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count daily requests reaching each successive funnel stage: accepted, acknowledged, on topic and valid."""
    stage_counts = [
        F.expr(f"count_if({' AND '.join(_FUNNEL_STAGES[:depth])}) AS {stage}")
        for depth, stage in enumerate(_FUNNEL_STAGES, start=1)
    ]
    requests_by_date = _request_funnel_flags(log_lines, records).groupBy(
        utc_date("started_at").alias("request_date")
    )
    return requests_by_date.agg(F.count("*").alias("requests"), *stage_counts)


def find_customers_with_lost_orders(
    log_lines: DataFrame, records: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count each customer's accepted (HTTP 201) orders that have no valid event in the topic or archive.

    Orders are matched on ``order_id``. ``invalid_orders`` have only invalid events; ``lost_orders`` have no events.
    Orders with no logged customer are grouped under a null ``customer_id``.
    """
    log_events = materialize(
        trace_events(log_lines).select(
            "correlation_id", "kind", "logged_at", "customer_id", "order_id"
        )
    )
    requests = log_events.groupBy("correlation_id").agg(
        F.min("logged_at").alias("started_at"),
        F.min("customer_id").alias("customer_id"),
    )
    accepted_orders = log_events.filter("kind = 'created'").select(
        "correlation_id", "order_id"
    )
    topic_events = flag_valid_events(records).select("order_id", "is_valid")
    archive_events = archive_to_events(archive).select(
        "order_id", is_valid().eqNullSafe(True)
    )
    lost_or_invalid_orders = (
        join_per_key(accepted_orders, requests, ["correlation_id"])
        .unionByName(topic_events.union(archive_events), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("customer_id").alias("customer_id"),
            F.bool_or("is_valid").alias("is_valid"),
        )
        .filter("started_at IS NOT NULL AND is_valid IS NOT TRUE")
    )
    return lost_or_invalid_orders.groupBy("customer_id").agg(
        F.expr("count_if(is_valid IS NULL) AS lost_orders"),
        F.count("is_valid").alias("invalid_orders"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )


def find_size_discrepancies(log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Compare logged and stored payload sizes at each acknowledged offset and count the outcomes per day.

    Unlike matching on ID, this detects payloads that were truncated or replaced after the service wrote them.
    Each (partition, offset) is attributed to the first request that logged it and counted in exactly one outcome.
    """
    position_columns = ["partition_id", "record_offset"]
    log_events = trace_events(log_lines, ["prepared", "sent"])
    payload_events = materialize(
        log_events.select(
            "correlation_id", "kind", "logged_at", "payload_size", *position_columns
        )
    )
    logged_sizes = (
        payload_events.filter("kind = 'prepared'")
        .groupBy("correlation_id")
        .agg(F.min("payload_size").alias("logged_size"))
    )
    first_sends = (
        payload_events.filter("kind = 'sent'")
        .groupBy(*position_columns)
        .agg(F.expr("min((logged_at, correlation_id)) AS first"))
    )
    sends = join_per_key(
        first_sends.select(*position_columns, "first.*"),
        logged_sizes,
        ["correlation_id"],
        "left",
    )
    stored_sizes = records.select(
        *position_columns,
        "record_time",
        utf16_length(decode_utf8("record_value")).alias("stored_size"),
    )
    return (
        join_per_key(sends, stored_sizes, position_columns, "left")
        .groupBy(utc_date("logged_at").alias("send_date"))
        .agg(
            F.count("*").alias("sends"),
            F.expr("count_if(stored_size = logged_size) AS intact"),
            F.expr("count_if(stored_size != logged_size) AS resized"),
            F.expr(
                "count_if(stored_size IS NOT NULL AND logged_size IS NULL) AS size_unknown"
            ),
            F.expr(
                "count_if(stored_size IS NULL AND record_time IS NOT NULL) AS unreadable"
            ),
            F.expr("count_if(record_time IS NULL) AS missing"),
        )
    )


def _read_logs_and_topic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "intake_logs"), read_table(
        spark, data_dir, "order_topic"
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery discrepancies, such as orders accepted but lost or delivered without acknowledgement."""
    return find_delivery_discrepancies(*_read_logs_and_topic(spark, data_dir))


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel from request receipt to a valid event on the topic."""
    return request_funnel(*_read_logs_and_topic(spark, data_dir))


def customers_with_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers to contact about accepted orders that are missing or invalid."""
    return find_customers_with_lost_orders(
        *_read_logs_and_topic(spark, data_dir),
        read_table(spark, data_dir, "order_archive"),
    )


def payload_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many acknowledged payloads are still on the topic and match their logged size."""
    return find_size_discrepancies(*_read_logs_and_topic(spark, data_dir))
