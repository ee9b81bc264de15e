"""Load the order fact table by date: backfills, retries and scheduled daily runs."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import DAY_MILLIS, midnight_millis
from ordermill.functions.money import total
from ordermill.functions.ranges import in_ranges, find_consecutive_ranges
from ordermill.operators.calendar import daily_totals
from ordermill.operators.events import get_valid_archive_events
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import with_range_blocks, with_preceding_aggregates
from ordermill.operators.orders import (
    ARCHIVE_PRECEDENCE,
    extract_archive_orders,
    normalize_orders,
)
from ordermill.session import materialize
from ordermill.sources.catalog import FACT_ORDERS, LOAD_ALERTS, RUN_LOG
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse, scratch_warehouse

FIRST_LOAD_AT = datetime(2024, 2, 15, tzinfo=UTC)
BACKFILL_DATES = tuple(date(2024, 2, 12) + timedelta(days) for days in range(7))


def rebuild_dates(
    archive: DataFrame, dates: Collection[date], warehouse: Warehouse
) -> None:
    """Overwrite the given dates in the order fact table from the current archive.

    Only the range covering those dates is deduplicated. Later duplicates never take precedence over a row
    in that range, so the scan skips them. Any valid earlier duplicate does take precedence.
    """
    if not dates:
        return
    start = midnight_millis(min(dates))
    end = midnight_millis(max(dates)) + DAY_MILLIS
    rows_in_range = archive.filter(F.col("timestamp_ms").between(start, end - 1))
    orders = materialize_lookup_table(
        FACT_ORDERS.conform(extract_archive_orders(rows_in_range))
    )
    superseded_ids = find_earlier_valid_duplicates(archive, orders, start).distinct()
    warehouse.replace_dates(
        FACT_ORDERS, orders.join(superseded_ids, "order_id", "left_anti"), dates
    )


def find_earlier_valid_duplicates(
    archive: DataFrame, orders: DataFrame, before_ms: int
) -> DataFrame:
    """Return the ``order_id`` of each valid archive row before ``before_ms`` that matches the materialized ``orders``.

    The full-history scan reads only ids and timestamps. Items are read only for the few days with duplicates.
    """
    duplicates = archive.filter(F.col("timestamp_ms").between(0, before_ms - 1)).join(
        orders, "order_id", "left_semi"
    )
    day_ranges = find_consecutive_ranges(
        day
        for (day,) in duplicates.selectExpr(f"timestamp_ms DIV {DAY_MILLIS}")
        .distinct()
        .collect()
    )
    time_ranges = (
        (first * DAY_MILLIS, (last + 1) * DAY_MILLIS - 1) for first, last in day_ranges
    )
    return get_valid_archive_events(
        duplicates.filter(in_ranges("timestamp_ms", time_ranges))
    ).select("order_id")


def build_order_versions(archive: DataFrame) -> DataFrame:
    """Return every version of each order, valid from ``stored_at`` until ``outranked_at`` (null if current).

    For nearly every order, the highest-precedence row was also stored first, so it is the only version.
    The remaining orders are scanned by order id and precedence: a row is superseded at the earliest
    ``stored_at`` among that order's higher-precedence rows.
    """
    sort_columns = ["order_id", *ARCHIVE_PRECEDENCE]
    version_columns = [*FACT_ORDERS.columns, "stored_at"]
    order_rows = normalize_orders(get_valid_archive_events(archive)).select(
        *ARCHIVE_PRECEDENCE, *version_columns
    )
    current_versions = materialize(
        order_rows.groupBy("order_id")
        .agg(
            F.min(F.struct(*order_rows.drop("order_id").columns)).alias("best"),
            F.min("stored_at").alias("first_stored_at"),
        )
        .select("order_id", "best.*", "first_stored_at")
    )
    multi_version_ids = materialize_lookup_table(
        current_versions.filter("stored_at > first_stored_at").select("order_id")
    )
    candidates = with_range_blocks(
        materialize(order_rows.join(multi_version_ids, "order_id", "left_semi")),
        sort_columns,
    )
    earliest_stored_key = F.expr(
        "struct(order_id, -unix_micros(stored_at) AS earliness, stored_at)"
    )
    superseded_versions = (
        with_preceding_aggregates(
            candidates, [], sort_columns, maxima={"better": earliest_stored_key}
        )
        .filter("better.order_id = order_id AND better.stored_at > stored_at")
        .selectExpr(*version_columns, "better.stored_at AS outranked_at")
    )
    return current_versions.select(*version_columns).unionByName(
        materialize(superseded_versions), allowMissingColumns=True
    )


def run_loads(archive: DataFrame, runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run a schedule of daily loads, each against the archive as of its start time, and return the run log.

    All runs are computed together to avoid one archive scan per run. The order fact table holds the
    output of each date's latest run. Alerts are written for dates that have since become stale, or that
    have orders but were never loaded.
    """
    versions = build_order_versions(archive)
    latest_first = Window.partitionBy("order_date").orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    runs = materialize_lookup_table(
        runs.withColumn("is_current", F.row_number().over(latest_first) == 1)
    )
    loaded = versions.join(runs, "order_date").filter(
        "stored_at <= started_at AND (outranked_at IS NULL OR outranked_at > started_at)"
    )
    warehouse.replace(FACT_ORDERS, loaded.filter("is_current"))

    run_totals = loaded.groupBy("run_id").agg(
        F.count("*").alias("order_count"), total("price").alias("revenue")
    )
    expected_totals = daily_totals(versions.filter("outranked_at IS NULL")).toDF(
        "order_date", "orders_due", "revenue_due"
    )
    reconciled = materialize(
        runs.join(run_totals, "run_id", "left")
        .join(expected_totals, "order_date", "full")
        .fillna(0, ["order_count", "revenue", "orders_due", "revenue_due"])
        .selectExpr(
            "*",
            "orders_due - order_count AS missing_orders",
            "revenue_due - revenue AS missing_revenue",
        )
        .withColumn(
            "is_stale",
            F.expr("is_current AND (missing_orders != 0 OR missing_revenue != 0)"),
        )
    )
    alerts = reconciled.filter("is_stale OR run_id IS NULL")
    warehouse.replace(
        LOAD_ALERTS,
        alerts.withColumn("alert", F.expr("if(is_stale, 'stale', 'never_loaded')")),
    )
    return warehouse.replace(RUN_LOG, reconciled.filter("run_id IS NOT NULL"))


def load_order_dates(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    dates: Collection[date] = BACKFILL_DATES,
) -> DataFrame:
    """Load the archive as of ``first_load_at``, backfill ``dates``, and return the daily totals."""
    archive = read_table(spark, data_dir, "order_archive")
    warehouse = scratch_warehouse(spark, "backfill")
    warehouse.replace(
        FACT_ORDERS,
        extract_archive_orders(archive.filter(F.col("stored_at") < first_load_at)),
    )
    rebuild_dates(archive, dates, warehouse)
    return daily_totals(warehouse.read(FACT_ORDERS)).withColumn(
        "rebuilt", F.col("order_date").isin(list(dates))
    )


def run_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recorded load schedule and return the run log."""
    archive, runs = (
        read_table(spark, data_dir, name) for name in ("order_archive", "load_runs")
    )
    return run_loads(archive, runs, scratch_warehouse(spark, "scheduled-loads"))
