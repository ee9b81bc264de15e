"""Data quality checks that validate data before loading and raise alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.event_rules import typed_rejection_reasons
from ordermill.operators.dedup import first_per_key
from ordermill.operators.events import (
    validate_events,
    split_valid_and_rejected,
    archive_to_events,
)
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.violations import compute_violation_rates, with_breach_flag
from ordermill.session import materialize
from ordermill.sources.catalog import (
    FAILED_DAY_ALERTS,
    QUALITY_FINDINGS,
    QUALITY_REPORT,
    RULE_ALERTS,
    RULE_REPORT,
)
from ordermill.sources.tables import read_table
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse, scratch_warehouse

MIN_CLEAN_PERCENT = 90

_REQUIRED_COLUMNS = ("order_id", "customer_id", "items", "price", "timestamp_ms")


def find_invalid_or_duplicate_rows(archive: DataFrame) -> DataFrame:
    """Return rows that are invalid or have a duplicate order ID, which are expected to be rare.

    Duplicate detection reads only the ``order_id`` column.
    """
    duplicate_ids = materialize_lookup_table(
        archive.groupBy("order_id").count().filter("count > 1")
    )
    validated = archive_to_events(archive).select(
        "record_id",
        "order_id",
        "stored_at",
        utc_date("stored_at").alias("stored_date"),
        typed_rejection_reasons().alias("reasons"),
        F.expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)).alias(
            "has_null"
        ),
    )
    return validated.join(duplicate_ids, "order_id", "left").filter(
        "reasons IS NOT NULL OR count IS NOT NULL"
    )


def _classify_quality_issues(flagged_rows: DataFrame) -> DataFrame:
    """Label rejected rows as 'null' or 'invalid', and later copies of a valid order as 'duplicate'."""
    valid, rejected = split_valid_and_rejected(flagged_rows)
    first_occurrences = first_per_key(valid, ["order_id"], ["stored_at", "record_id"])
    # Join on the unique record_id rather than order_id to avoid skew from heavily duplicated orders.
    duplicates = valid.join(first_occurrences, "record_id", "left_anti").withColumn(
        "finding", F.lit("duplicate")
    )
    return rejected.withColumn(
        "finding", F.expr("if(has_null, 'null', 'invalid')")
    ).unionByName(duplicates)


def check_stored_days(
    archive: DataFrame, warehouse: Warehouse, min_clean_percent: int = MIN_CLEAN_PERCENT
) -> DataFrame:
    """Write row-level findings and a quality report per storage date, and return the report.

    Duplicates are identified in storage order, so later rows never change an earlier day's results.
    Alerting is idempotent: each failed day raises one alert across all runs.
    """
    findings = warehouse.replace(
        QUALITY_FINDINGS,
        _classify_quality_issues(materialize(find_invalid_or_duplicate_rows(archive))),
    )
    daily_metrics = (
        archive.select(utc_date("stored_at").alias("stored_date"))
        .unionByName(
            findings.select("stored_date", "finding"), allowMissingColumns=True
        )
        .groupBy("stored_date")
        .agg(
            F.expr("count_if(finding IS NULL) AS records"),
            F.expr("count_if(finding = 'null') AS null_records"),
            F.expr("count_if(finding = 'invalid') AS other_invalid"),
            F.expr("count_if(finding = 'duplicate') AS duplicate_records"),
            F.expr("count_if(finding IS NULL) - count(finding) AS clean_records"),
        )
        .withColumn(
            "passed", F.expr(f"clean_records * 100 >= records * {min_clean_percent}")
        )
    )
    report = warehouse.replace(QUALITY_REPORT, daily_metrics)
    failed_days = report.filter("NOT passed").withColumn(
        "raised_at", F.current_timestamp()
    )
    warehouse.versioned(FAILED_DAY_ALERTS).add_missing(failed_days)
    return report


def check_topic_rules(
    topic: Topic, thresholds: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Report each rule that has violations or a threshold, and write an alert for each threshold breach."""
    violated_rules = compute_violation_rates(validate_events(topic.read())).filter(
        "violating_records > 0"
    )
    rules = violated_rules.join(thresholds, "rule_code", "full").fillna(
        0, ["violating_records", "share"]
    )
    report = warehouse.replace(RULE_REPORT, with_breach_flag(rules))
    warehouse.replace(RULE_ALERTS, report.filter("breached"))
    return report


def check_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return null, invalid and duplicate counts and pass/fail status per storage date."""
    return check_stored_days(
        read_table(spark, data_dir, "order_archive"),
        scratch_warehouse(spark, "quality-check"),
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic and return each rule's violation rate and alert threshold."""
    thresholds = read_table(spark, data_dir, "alert_thresholds")
    return check_topic_rules(
        open_stored_topic(spark, data_dir),
        thresholds,
        scratch_warehouse(spark, "rule-alerts"),
    )
