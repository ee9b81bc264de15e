"""Intake service metrics derived from its logs: latency, load, outages and root causes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import DAY_MILLIS, DAY_SECONDS, floor_timestamp, utc_date
from ordermill.functions.log_lines import (
    FIELDS,
    REQUEST_KINDS,
    SEND_KINDS,
    extract_log_level,
)
from ordermill.operators.joins import join_per_key
from ordermill.operators.logs import (
    LINE_KEY,
    extract_distinct_trace_events,
    extract_trace_events,
)
from ordermill.operators.ordered import (
    interpolated,
    with_position_blocks,
    with_range_blocks,
    build_cumulative_histogram,
    with_preceding_aggregates,
)
from ordermill.session import materialize
from ordermill.sources.tables import read_table

OUTAGE_WINDOW_SECONDS = 600

_CAUSE_PREFIX = "Caused by: "
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _latency_metric() -> Column:
    """Label a duration as send or request latency; they differ because the service responds before a send completes."""
    return (
        F.when(F.col("kind").isin(*SEND_KINDS), "send")
        .otherwise("request")
        .alias("measure")
    )


def daily_latency(logs: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum duration per day and event kind."""
    events = extract_distinct_trace_events(
        logs, SEND_KINDS + REQUEST_KINDS, "logged_at", "kind", "duration_ms"
    )
    return (
        build_cumulative_histogram(
            events.withColumn("log_date", utc_date("logged_at")),
            ["log_date", "kind"],
            "duration_ms",
        )
        .groupBy("log_date", "kind")
        .agg(
            _latency_metric(),
            F.sum("frequency").alias("line_count"),
            interpolated("duration_ms", 50).alias("p50_ms"),
            interpolated("duration_ms", 95).alias("p95_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def instance_latency(logs: DataFrame) -> DataFrame:
    """Estimate median and tail latency per service instance using bounded-size quantile sketches."""
    quantiles = F.percentile_approx(
        "duration_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        extract_distinct_trace_events(
            logs, SEND_KINDS + REQUEST_KINDS, "kind", "duration_ms"
        )
        .groupBy("instance_id", _latency_metric())
        .agg(
            F.count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def acknowledged_offsets(logs: DataFrame) -> DataFrame:
    """Count acknowledged sends per topic partition, and the offsets in their range that are missing from the logs."""
    partition_stats = (
        extract_distinct_trace_events(logs, ["sent"], "partition_id", "record_offset")
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("records"),
            (F.count("*") / F.sum(F.count("*")).over(Window.partitionBy())).alias(
                "share"
            ),
            F.min("record_offset").alias("min_offset"),
            F.max("record_offset").alias("max_offset"),
            F.count_distinct("record_offset").alias("distinct_offsets"),
        )
    )
    return partition_stats.withColumn(
        "unseen_offsets", F.expr("max_offset - min_offset + 1 - distinct_offsets")
    )


def detect_outages(
    logs: DataFrame, window_seconds: int = OUTAGE_WINDOW_SECONDS
) -> DataFrame:
    """Group consecutive time windows with a send failure rate of at least 50% into outages.

    Only a healthy window ends an outage; a window with no sends does not.
    """
    sends = materialize(
        extract_distinct_trace_events(
            logs, SEND_KINDS, "logged_at", "kind", "order_id"
        ).select(
            "instance_id",
            floor_timestamp("logged_at", window_seconds).alias("window_start"),
            F.expr("if(kind = 'send_failed', order_id, NULL) AS failed_order"),
        )
    )
    windows = sends.groupBy("window_start").agg(
        F.expr("int(count(failed_order) * 2 < count(*)) AS is_good")
    )
    # Gaps and islands: unhealthy windows in the same outage share a running count of preceding healthy windows.
    blocks = with_position_blocks(
        windows, "unix_seconds(window_start)", 365 * DAY_SECONDS
    )
    outage_windows = with_preceding_aggregates(
        blocks, [], ["window_start"], sums={"outage_no": "is_good"}
    ).filter("is_good = 0")
    return (
        join_per_key(
            sends.filter("failed_order IS NOT NULL"), outage_windows, ["window_start"]
        )
        .groupBy("outage_no")
        .agg(
            F.min("window_start").alias("outage_start"),
            F.expr(
                f"timestamp_seconds(unix_seconds(max(window_start)) + {window_seconds}) AS outage_end"
            ),
            F.count_distinct("window_start").alias("bad_windows"),
            F.count("*").alias("failed_sends"),
            F.count_distinct("failed_order").alias("orders_hit"),
            F.count_distinct("instance_id").alias("instances"),
        )
        .drop("outage_no")
    )


def count_failures_by_root_cause(logs: DataFrame) -> DataFrame:
    """Count failures by root cause: the error with numbers masked for failed sends, otherwise the innermost exception.

    A line without a log level is a continuation of the latest line that has one in the same instance's log.
    """
    entries = materialize(
        extract_trace_events(
            logs.withColumn("level", extract_log_level()),
            ["send_failed", "create_failed"],
        ).selectExpr(
            *LINE_KEY,
            "if(level = 'ERROR', struct(kind, logged_at, error), NULL) AS failure",
            "if(level IS NULL, line_text, NULL) AS trace_line",
        )
    )
    latest_entry = {
        "entry": F.expr(
            "if(trace_line IS NULL, struct(line_no, failure IS NOT NULL AS failed), NULL)"
        )
    }
    lines_with_parent = with_preceding_aggregates(
        with_position_blocks(entries, "line_no"),
        ["instance_id"],
        ["line_no"],
        maxima=latest_entry,
    )
    is_cause_line = f"startswith(trace_line, '{_CAUSE_PREFIX}')"
    failures = (
        lines_with_parent.filter(
            "failure IS NOT NULL OR trace_line IS NOT NULL AND entry.failed"
        )
        .groupBy(
            "instance_id", F.expr("if(trace_line IS NULL, line_no, entry.line_no)")
        )
        .agg(
            F.max("failure").alias("failure"),
            F.expr(
                "min_by(trace_line, line_no) FILTER (WHERE trace_line IS NOT NULL) AS first_line"
            ),
            F.expr(
                f"max_by(trace_line, line_no) FILTER (WHERE {is_cause_line}) AS last_cause"
            ),
        )
    )
    root_cause = f"""CASE failure.kind
        WHEN 'send_failed' THEN regexp_replace(failure.error, '[0-9]+', '#')
        ELSE substring_index(coalesce(substr(last_cause, {len(_CAUSE_PREFIX) + 1}), first_line), ':', 1)
    END"""
    return failures.groupBy(
        "failure.kind", F.expr(f"coalesce({root_cause}, 'unknown')").alias("cause")
    ).agg(
        F.count("*").alias("failures"),
        F.min("failure.logged_at").alias("first_at"),
        F.max("failure.logged_at").alias("last_at"),
    )


def peak_concurrent_sends(logs: DataFrame) -> DataFrame:
    """Compute the peak number of in-flight sends per instance and day, and when it was first reached.

    Uses a sweep line: each send contributes +1 at its start and -1 at its end. The running sum of these
    deltas is the in-flight count, which avoids a self-join.
    """
    sends = extract_distinct_trace_events(logs, SEND_KINDS, "logged_at", "duration_ms")
    deltas = (
        sends.filter(F.col("duration_ms").between(1, DAY_MILLIS))
        .selectExpr(
            "instance_id",
            "stack(2, timestamp_micros(unix_micros(logged_at) - duration_ms * 1000), 1, logged_at, -1) AS (at, step)",
        )
        .groupBy("instance_id", "at")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step = 1) AS starts"))
    )
    return (
        with_preceding_aggregates(
            with_range_blocks(deltas, ["instance_id", "at"]),
            ["instance_id"],
            ["at"],
            sums={"waiting": "step"},
        )
        .filter("starts > 0")
        .groupBy("instance_id", utc_date("at").alias("send_date"))
        .agg(
            F.sum("starts").alias("sends"),
            F.expr("max(waiting + step) AS peak_in_flight"),
            F.expr("min(struct(-(waiting + step), at)).at AS peak_at"),
        )
    )


def parse_trace_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log lines and parse each into its kind, log level and template fields."""
    logs = read_table(spark, data_dir, "intake_logs").distinct()
    return extract_trace_events(logs).select(
        *LINE_KEY, "logged_at", "kind", extract_log_level().alias("log_level"), *FIELDS
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request and send latency, separately for successes and failures."""
    return daily_latency(read_table(spark, data_dir, "intake_logs"))


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate latency percentiles per service instance."""
    return instance_latency(read_table(spark, data_dir, "intake_logs"))


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of acknowledged sends across topic partitions."""
    return acknowledged_offsets(read_table(spark, data_dir, "intake_logs"))


def send_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report send outages and the number of orders affected by each."""
    return detect_outages(read_table(spark, data_dir, "intake_logs"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service failure counts by root cause."""
    return count_failures_by_root_cause(read_table(spark, data_dir, "intake_logs"))


def peak_sends_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak of in-flight sends per instance, for sizing buffers."""
    return peak_concurrent_sends(read_table(spark, data_dir, "intake_logs"))
