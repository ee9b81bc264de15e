"""Streaming monitors for topic data quality and the service's message delivery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import HOUR_SECONDS, floor_timestamp, utc_date
from ordermill.functions.log_lines import SEND_KINDS
from ordermill.operators.events import validate_events
from ordermill.operators.joins import join_per_key
from ordermill.operators.logs import LINE_KEY, trace_events
from ordermill.operators.violations import compute_violation_rates, with_breach_flag
from ordermill.session import checkpoint
from ordermill.sources.catalog import (
    DAILY_RULE_ALERTS,
    DELIVERY_MATCHES,
    SEEN_RECORDS,
    SEND_HEALTH,
    UNCONFIRMED_ORDERS,
    PENDING_SENDS,
)
from ordermill.sources.tables import read_table, stream_table
from ordermill.sources.topic import PRODUCER_SETTINGS, Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.changes import first_sightings
from ordermill.streaming.runner import StreamRunConfig, scratch_run

DELIVERY_TIMEOUT_MILLIS = int(PRODUCER_SETTINGS["delivery.timeout.ms"])
CLOCK_TOLERANCE_MICROS = 600_000_000
MAX_FAILURE_PERCENT = 5


def start_rule_alerts(
    topic: Topic, thresholds: DataFrame, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Alert on each day and rule whose violation rate exceeds its threshold; clear the alert if it recovers."""
    alerts = warehouse.versioned(DAILY_RULE_ALERTS)
    validated = validate_events(topic.stream()).withColumn(
        "record_date", utc_date("record_time")
    )

    def write_batch(violation_rates: DataFrame, version: int) -> None:
        flagged_rates = with_breach_flag(
            violation_rates.join(thresholds, "rule_code", "left")
        )
        alerts.write(
            flagged_rates.filter("violating_records > 0"),
            version,
            deleted=~F.col("breached"),
        )

    return run.start(
        compute_violation_rates(validated, "record_date"), write_batch, alerts
    )


def start_unconfirmed_alerts(
    lines: DataFrame, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Alert on each request that returned HTTP 201 but has no topic acknowledgement within the delivery timeout.

    The alert is raised in the micro-batch that contains the 201, without waiting for later log lines to
    advance event time, because a hung service logs nothing. A subsequent acknowledgement clears the alert,
    or updates it if the timeout was exceeded. ``current_alerts`` distinguishes provisional alerts from
    actionable ones.
    """
    alerts = warehouse.versioned(UNCONFIRMED_ORDERS)
    requests = (
        trace_events(lines, ["created", *SEND_KINDS])
        .groupBy("correlation_id")
        .agg(
            F.expr(
                "min(if(kind = 'created', struct(logged_at, instance_id, line_no, order_id), NULL)) AS created"
            ),
            F.expr("min(if(kind = 'sent', logged_at, NULL)) AS sent_at"),
            F.expr("bool_or(kind = 'send_failed') AS failed"),
        )
        .filter("created IS NOT NULL")
        .selectExpr(
            "correlation_id",
            "created.order_id",
            "created.logged_at AS accepted_at",
            f"""CASE
                WHEN unix_micros(sent_at) - unix_micros(created.logged_at) <= {DELIVERY_TIMEOUT_MILLIS * 1000} THEN NULL
                WHEN sent_at IS NOT NULL THEN 'sent_late'
                WHEN failed THEN 'send_failed'
                ELSE 'silent'
            END AS final_state""",
        )
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        batch = checkpoint(batch)
        stale_alerts = alerts.read(
            before=version, matching=batch.select("correlation_id")
        )
        alerts.swap(stale_alerts, batch.filter("final_state IS NOT NULL"), version)

    return run.start(requests, write_batch, alerts)


def current_alerts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the open alerts, setting ``is_provisional`` for silent requests still within the delivery timeout."""
    elapsed_ms = F.unix_millis(
        F.lit(now) if now else F.current_timestamp()
    ) - F.unix_millis("accepted_at")
    is_provisional = (F.col("final_state") == "silent") & (
        elapsed_ms <= DELIVERY_TIMEOUT_MILLIS
    )
    return warehouse.read(UNCONFIRMED_ORDERS).withColumn(
        "is_provisional", is_provisional
    )


def start_delivery_matching(
    lines: DataFrame, topic: Topic, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Reconcile acknowledged sends with topic records by partition, offset, key and approximate timestamp.

    Either side may arrive first, with any delay, so a stream-stream join would need unbounded state.
    Instead, the records and the few unmatched sends are stored by time bucket (``slot``), and new rows are
    matched against their own and adjacent buckets.
    """
    results = warehouse.versioned(DELIVERY_MATCHES)
    seen_records = warehouse.versioned(SEEN_RECORDS)
    pending_sends = warehouse.versioned(PENDING_SENDS)
    join_keys = ["partition_id", "record_offset", "record_key"]
    sends = trace_events(lines, ["sent"]).selectExpr(
        *LINE_KEY,
        "order_id",
        *join_keys[:2],
        "binary(order_id) AS record_key",
        "unix_micros(logged_at) AS logged_us",
    )
    records = topic.stream().selectExpr(
        *join_keys, "unix_micros(record_time) AS sent_us"
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        batch = checkpoint(
            batch.withColumn(
                "slot",
                F.expr(f"coalesce(sent_us, logged_us) DIV {CLOCK_TOLERANCE_MICROS}"),
            )
        )
        new_records = batch.filter("sent_us IS NOT NULL")
        seen_records.write(new_records, version)
        previously_unmatched = pending_sends.read(
            before=version, where=_adjacent_slot_filter(new_records)
        )
        sends_to_match = PENDING_SENDS.conform(
            batch.filter("logged_us IS NOT NULL")
        ).union(previously_unmatched)
        candidates = seen_records.read(
            where=_adjacent_slot_filter(sends_to_match)
        ).drop("slot")
        match_results = join_per_key(
            sends_to_match.distinct(), candidates, join_keys, "left"
        ).selectExpr(
            "*",
            f"(abs(logged_us - sent_us) <= {CLOCK_TOLERANCE_MICROS}) IS TRUE AS matched",
            "if(matched, floor(logged_us / 1000.0) - floor(sent_us / 1000.0), NULL) AS ack_delay_ms",
        )
        match_results = checkpoint(match_results)
        pending_sends.swap(
            previously_unmatched, match_results.filter("NOT matched"), version
        )
        results.write(match_results, version)

    return run.start(
        sends.unionByName(records, allowMissingColumns=True),
        write_batch,
        seen_records,
        pending_sends,
        results,
    )


def _adjacent_slot_filter(df: DataFrame) -> Column:
    """Build a predicate for the slots in ``df`` and their adjacent slots, so the Parquet scan can skip other files."""
    slots = {
        slot + offset
        for (slot,) in df.select("slot").distinct().collect()
        for offset in (-1, 0, 1)
    }
    return F.col("slot").isin(sorted(slots))


def current_matches(warehouse: Warehouse) -> DataFrame:
    """Return each acknowledged send with its match status and acknowledgement delay."""
    return warehouse.read(DELIVERY_MATCHES).select(
        *LINE_KEY, "order_id", "matched", "ack_delay_ms"
    )


def start_send_health(
    lines: DataFrame, warehouse: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain hourly send, failure and latency metrics per instance, and alert on a high failure rate."""
    health = warehouse.versioned(SEND_HEALTH)
    sends = trace_events(lines, SEND_KINDS).select(
        *LINE_KEY,
        floor_timestamp("logged_at", HOUR_SECONDS).alias("window_start"),
        F.expr("if(kind = 'sent', duration_ms, NULL) AS sent_ms"),
    )

    def write_batch(new_sends: DataFrame, version: int) -> None:
        hourly = new_sends.groupBy(*SEND_HEALTH.key).agg(
            F.count("*").alias("sends"),
            F.expr("count_if(sent_ms IS NULL) AS failures"),
            F.expr("sum(double(sent_ms)) AS total_sent_ms"),
            F.max("sent_ms").alias("max_sent_ms"),
        )
        hourly = checkpoint(hourly)
        stored = health.read(
            before=version, matching=hourly.select(*SEND_HEALTH.key)
        ).select(*hourly.columns)
        sums = (
            F.sum(name).alias(name) for name in ("sends", "failures", "total_sent_ms")
        )
        totals = (
            hourly.union(stored)
            .groupBy(*SEND_HEALTH.key)
            .agg(*sums, F.max("max_sent_ms").alias("max_sent_ms"))
        )
        metrics = totals.selectExpr(
            "*",
            "failures / sends AS failure_share",
            "try_divide(total_sent_ms, sends - failures) AS mean_sent_ms",
            f"failures * 100 > sends * {MAX_FAILURE_PERCENT} AS alert",
        )
        health.write(metrics, version)

    return run.start(first_sightings(sends), write_batch, health)


def current_health(warehouse: Warehouse) -> DataFrame:
    """Return the current hourly send metrics for each instance."""
    return warehouse.read(SEND_HEALTH).drop("total_sent_ms")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the days and rules whose final violation rate exceeds the threshold."""
    warehouse, run = scratch_run(spark, "live-rule-alerts")
    thresholds = read_table(spark, data_dir, "alert_thresholds")
    start_rule_alerts(
        open_stored_topic(spark, data_dir), thresholds, warehouse, run
    ).awaitTermination()
    return warehouse.read(DAILY_RULE_ALERTS)


def stream_unconfirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and return the accepted requests that were not confirmed in time."""
    warehouse, run = scratch_run(spark, "unconfirmed")
    start_unconfirmed_alerts(
        stream_table(spark, data_dir, "intake_logs"), warehouse, run
    ).awaitTermination()
    return warehouse.read(UNCONFIRMED_ORDERS)


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and the topic, and return the match status of each acknowledged send."""
    warehouse, run = scratch_run(spark, "delivery-match")
    lines = stream_table(spark, data_dir, "intake_logs")
    start_delivery_matching(
        lines, open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return current_matches(warehouse)


def stream_send_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and return each instance's hourly send health."""
    warehouse, run = scratch_run(spark, "send-health")
    start_send_health(
        stream_table(spark, data_dir, "intake_logs"), warehouse, run
    ).awaitTermination()
    return current_health(warehouse)
