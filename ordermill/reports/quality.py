"""Data quality reports: null profiling, resubmissions, price mismatches and topic-to-archive reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.event_rules import ITEM_FIELDS, amount_in_range, is_valid
from ordermill.functions.money import TOTAL_TYPE, round_to_cents, safe_divide, total
from ordermill.operators.events import archive_to_events
from ordermill.operators.orders import (
    ORDER_KEY,
    extract_archive_orders,
    item_total,
    extract_topic_orders,
)
from ordermill.operators.resubmissions import (
    content_digest,
    find_resubmission_candidates,
    find_resubmission_chains,
    with_previous_order,
)
from ordermill.session import materialize
from ordermill.sources.datasets import read_orders
from ordermill.sources.tables import read_table

PRICE_TOLERANCE = "0.01"

_EVENT_FIELDS = (
    "order_id",
    "correlation_id",
    "customer_id",
    "order_items",
    "price",
    "timestamp_ms",
)


def count_nulls(archive: DataFrame) -> DataFrame:
    """Count nulls in every event and item field in a single pass, without exploding the item arrays."""
    field_exprs = [
        f"'{name}', count(*), count_if({name} IS NULL)" for name in _EVENT_FIELDS
    ]
    for name in ITEM_FIELDS:
        null_count_expr = (
            f"array_size(filter(order_items.{name}, value -> value IS NULL))"
        )
        field_exprs.append(
            f"'order_items.{name}', coalesce(sum(array_size(order_items)), 0), coalesce(sum({null_count_expr}), 0)"
        )
    return (
        archive.selectExpr(
            f"array({', '.join(f'struct({expr})' for expr in field_exprs)}) AS fields"
        )
        .selectExpr("inline(fields) AS (field_name, value_count, null_count)")
        .withColumn("null_share", safe_divide("null_count", "value_count"))
    )


def resubmissions(orders: DataFrame) -> DataFrame:
    """Return orders submitted shortly after an identical order. Resubmissions are flagged, never dropped."""
    digests = orders.select(
        "order_id",
        "timestamp_ms",
        "customer_id",
        "price",
        content_digest().alias("content"),
    )
    chains = find_resubmission_chains(
        find_resubmission_candidates(materialize(digests))
    )
    return chains.select(
        "order_id",
        "previous_order_id",
        "first_order_id",
        "gap_ms",
        "customer_id",
        "price",
    )


def find_price_mismatches(
    orders: DataFrame, tolerance: str = PRICE_TOLERANCE
) -> DataFrame:
    """Return orders whose stated price differs from their item total by more than ``tolerance``."""
    return (
        orders.select(
            "order_id",
            "customer_id",
            "order_date",
            "price",
            item_total().alias("item_total"),
        )
        .withColumn("difference", F.expr(f"CAST(price - item_total AS {TOTAL_TYPE})"))
        .filter(F.abs("difference") > F.lit(tolerance).cast(TOTAL_TYPE))
    )


def revenue_categories(archive: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by storage month and category: invalid, repeated ID, resubmitted or clean.

    All valid rows start as ``repeated_id``. Offsetting entries reclassify the deduplicated orders as ``clean``,
    then the resubmissions among them as ``resubmitted``. This avoids a ``row_number`` window per order, which
    would send all copies of a heavily duplicated order to a single task.
    """

    def build_adjustments(
        df: DataFrame, from_category: str, to_category: str
    ) -> DataFrame:
        return df.selectExpr(
            "stored_month",
            f"stack(2, '{from_category}', -1, -price, '{to_category}', 1, price)",
        )

    stored_month = F.trunc(utc_date("stored_at"), "month").alias("stored_month")
    all_rows = archive_to_events(archive).select(
        stored_month,
        F.when(is_valid(), "repeated_id").otherwise("invalid").alias("category"),
        F.lit(1).alias("records"),
        F.when(F.expr(amount_in_range("price")), round_to_cents("price")).alias(
            "amount"
        ),
    )
    digest = content_digest().alias("content")
    deduplicated = materialize(
        extract_archive_orders(archive).select(
            "order_id", "timestamp_ms", "price", stored_month, digest
        )
    )
    resubmitted = with_previous_order(
        find_resubmission_candidates(deduplicated)
    ).filter("gap_ms IS NOT NULL")
    return (
        all_rows.union(build_adjustments(deduplicated, "repeated_id", "clean"))
        .union(build_adjustments(resubmitted, "clean", "resubmitted"))
        .groupBy("stored_month", "category")
        .agg(F.sum("records").alias("records"), total("amount").alias("amount"))
        .filter("records > 0")
    )


def compare_orders(topic_orders: DataFrame, archive_orders: DataFrame) -> DataFrame:
    """Return daily order counts and revenue by match status: topic only, archive only, equal or different."""

    def select_comparison_struct(orders: DataFrame, alias: str) -> DataFrame:
        return orders.selectExpr(
            *ORDER_KEY,
            f"struct(order_date, timestamp_ms, price, customer_id, items) AS {alias}",
        )

    status_expr = """CASE
        WHEN archived IS NULL THEN 'only_topic'
        WHEN on_topic IS NULL THEN 'only_archive'
        WHEN on_topic = archived THEN 'equal'
        ELSE 'different'
    END"""
    return (
        select_comparison_struct(topic_orders, "on_topic")
        .join(
            select_comparison_struct(archive_orders, "archived"),
            list(ORDER_KEY),
            "full",
        )
        .groupBy(
            F.coalesce("on_topic.order_date", "archived.order_date").alias(
                "order_date"
            ),
            F.expr(status_expr).alias("status"),
        )
        .agg(
            F.count("*").alias("order_count"),
            total("on_topic.price").alias("topic_revenue"),
            total("archived.price").alias("archive_revenue"),
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate for each field in the archive."""
    return count_nulls(read_table(spark, data_dir, "order_archive"))


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived orders that are likely request retries."""
    return resubmissions(read_orders(spark, data_dir))


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived orders whose price does not match their item total."""
    return find_price_mismatches(read_orders(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bridge from raw archive revenue to clean revenue."""
    return revenue_categories(read_table(spark, data_dir, "order_archive"))


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matching, missing and mismatched orders between the topic and the archive."""
    return compare_orders(
        extract_topic_orders(read_table(spark, data_dir, "order_topic")),
        read_orders(spark, data_dir),
    )
