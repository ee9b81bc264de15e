"""Order trends over time. Window functions run over daily totals, so their input is bounded by the date range."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    MINUTE_SECONDS,
    iso_weekday,
    floor_timestamp,
    utc_date,
    utc_hour,
)
from ordermill.functions.money import TOTAL_TYPE, safe_divide, total
from ordermill.operators.calendar import daily_totals, fill_calendar
from ordermill.operators.events import valid_events
from ordermill.operators.orders import (
    FILE_PRECEDENCE,
    deduplicate_orders,
    normalize_orders,
    extract_topic_orders,
)
from ordermill.sources.datasets import read_orders
from ordermill.sources.tables import read_table

VOLUME_FACTOR = 2
_BASELINE_LAGS = (7, 14, 21, 28)


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with its 7-day moving average, month-to-date total and week-over-week change."""
    date_window = Window.orderBy("order_date")
    week_window = date_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy(F.trunc("order_date", "month")).orderBy(
        "order_date"
    )
    revenue_lag_7d = F.lag("revenue", 7).over(date_window)
    return fill_calendar(daily_totals(orders)).select(
        "order_date",
        "revenue",
        F.when(
            F.count("*").over(week_window) == 7,
            safe_divide(F.sum("revenue").over(week_window), F.lit(7)),
        ).alias("average_7d"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
        safe_divide(F.col("revenue") - revenue_lag_7d, revenue_lag_7d).alias(
            "week_change"
        ),
    )


def detect_volume_anomalies(
    orders: DataFrame, factor: float = VOLUME_FACTOR
) -> DataFrame:
    """Compare each day's order count with the median for the same weekday over the previous four weeks."""
    lagged_counts = [
        F.lag("order_count", lag).over(Window.orderBy("order_date"))
        for lag in _BASELINE_LAGS
    ]
    trimmed_sum = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    )
    status = f"""CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN order_count > baseline * {factor} THEN 'spike'
        WHEN order_count * {factor} < baseline THEN 'drop'
        ELSE 'normal'
    END"""
    return (
        fill_calendar(daily_totals(orders))
        .select("order_date", "order_count", (trimmed_sum / 2).alias("baseline"))
        .withColumn("status", F.expr(status))
    )


def late_revenue(orders: DataFrame) -> DataFrame:
    """Compute each order date's incremental and cumulative revenue by the date its orders were stored."""
    increments = orders.groupBy(
        "order_date", utc_date("stored_at").alias("stored_date")
    ).agg(F.count("*").alias("added_orders"), total("price").alias("added_revenue"))
    order_date_window = Window.partitionBy("order_date")
    cumulative_revenue = F.sum("added_revenue").over(
        order_date_window.orderBy("stored_date")
    )
    return increments.select(
        "order_date",
        "stored_date",
        F.datediff("stored_date", "order_date").alias("days_late"),
        "added_orders",
        "added_revenue",
        cumulative_revenue.alias("revenue_so_far"),
        safe_divide(
            cumulative_revenue, F.sum("added_revenue").over(order_date_window)
        ).alias("share_of_final"),
    )


def demand_by_hour_of_week(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and peak orders per minute for each of the 168 hours of the week."""
    minute_totals = (
        orders.groupBy(floor_timestamp("event_time", MINUTE_SECONDS).alias("minute"))
        .agg(F.count("*").alias("order_count"), total("price").alias("revenue"))
        .select(
            iso_weekday(utc_date("minute")),
            utc_hour("minute"),
            "order_count",
            "revenue",
        )
    )
    hour_spine = orders.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS iso_weekday",
        "int(id % 24) AS hour_of_day",
        "0L AS order_count",
        f"CAST(0 AS {TOTAL_TYPE}) AS revenue",
    )
    return (
        hour_spine.union(minute_totals)
        .groupBy("iso_weekday", "hour_of_day")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
            F.max("order_count").alias("peak_minute_orders"),
        )
    )


def combined_history(**sources: DataFrame) -> DataFrame:
    """Aggregate daily orders and revenue across multiple sources, with an order count per source.

    Orders are deduplicated across sources, with earlier sources taking precedence.
    """
    ranked_sources = (
        orders.selectExpr("order_id", "order_date", "price", f"{rank} AS source_rank")
        for rank, orders in enumerate(sources.values())
    )
    return (
        deduplicate_orders(reduce(DataFrame.union, ranked_sources), ["source_rank"])
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            total("price").alias("revenue"),
            *(
                F.expr(f"count_if(source_rank = {rank}) AS from_{name}")
                for rank, name in enumerate(sources)
            ),
        )
    )


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full daily order history across the topic, the archive and the exported files."""
    exported_orders = normalize_orders(
        valid_events(read_table(spark, data_dir, "order_files"), "line_text")
    )
    return combined_history(
        topic=extract_topic_orders(read_table(spark, data_dir, "order_topic")),
        archive=read_orders(spark, data_dir),
        files=deduplicate_orders(exported_orders, FILE_PRECEDENCE),
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue with its moving average and running totals."""
    return daily_revenue_trend(read_orders(spark, data_dir))


def order_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's order volume as a spike, a drop or normal."""
    return detect_volume_anomalies(read_orders(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long late-arriving orders kept changing each day's revenue, for sizing the reload lookback window."""
    return late_revenue(read_orders(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order demand by hour of the week, for capacity planning."""
    return demand_by_hour_of_week(read_orders(spark, data_dir))
