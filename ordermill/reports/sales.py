"""Sales by customer, product and calendar period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.ids import prepend_key_hash
from ordermill.functions.money import safe_divide, total
from ordermill.operators.dedup import top_per_key
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import (
    nearest_rank,
    with_range_blocks,
    build_cumulative_histogram,
    with_preceding_aggregates,
    with_rank,
)
from ordermill.operators.orders import aggregate_order_products
from ordermill.session import checkpoint, materialize
from ordermill.sources.datasets import read_orders

GRAINS = ("day", "week", "month", "quarter", "year")

# ABC class thresholds, applied to the cumulative revenue percentage of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def customer_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units, distinct products and revenue per customer, ranked by revenue."""
    # Take order-level measures from the first exploded row only, so a single pass avoids double counting.
    is_first_product = F.col("position") == 0
    totals = (
        orders.selectExpr(
            "customer_id",
            "units",
            "price",
            "posexplode(product_ids) AS (position, product_id)",
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(is_first_product).alias("order_count"),
            F.sum(F.when(is_first_product, F.col("units"))).alias("units"),
            F.count_distinct("product_id").alias("products"),
            total(F.when(is_first_product, F.col("price"))).alias("revenue"),
        )
    )
    return with_rank(totals, [F.desc("revenue"), "customer_id"], "revenue_rank")


def product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers, units and line revenue per product, and assign its ABC class."""
    # Range partitioning scans its input twice, so checkpoint to avoid running the final aggregation twice.
    totals = checkpoint(
        aggregate_order_products(orders, "customer_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )
    order_by = [F.desc("revenue"), "product_id"]
    ranked = with_preceding_aggregates(
        with_range_blocks(totals, order_by),
        [],
        order_by,
        sums={"ahead": "revenue"},
        totals={"whole": "revenue"},
    )
    abc_class = f"""CASE
        WHEN ahead * 100 < whole * {CLASS_A_PERCENT} THEN 'A'
        WHEN ahead * 100 < whole * {CLASS_B_PERCENT} THEN 'B'
        ELSE 'C'
    END"""
    return ranked.select(
        *totals.columns,
        safe_divide(F.expr("ahead + revenue"), "whole").alias("cumulative_share"),
        F.expr(abc_class).alias("abc_class"),
    )


def period_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct customers, units and revenue at every calendar grain.

    A customer is counted only on their first order date in a period, detected from their previous order date.
    This makes the distinct count additive, so five grains need no more shuffling than one.
    """
    customer_days = orders.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("price").alias("revenue"),
    )
    previous_date = F.lag("order_date").over(
        Window.partitionBy(*prepend_key_hash("customer_id")).orderBy("order_date")
    )
    periods = ", ".join(
        f"'{g}', order_date" if g == "day" else f"'{g}', trunc(order_date, '{g}')"
        for g in GRAINS
    )
    return (
        customer_days.withColumn("previous_date", previous_date)
        .selectExpr("*", f"stack({len(GRAINS)}, {periods}) AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.expr(
                "count_if(previous_date IS NULL OR previous_date < period_start) AS customers"
            ),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )


def rank_monthly_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by revenue, with their overall rank in the previous month.

    The previous rank is computed by counting the products ranked at or above each one, which avoids a full sort.
    """
    monthly_sales = materialize(
        aggregate_order_products(orders, "order_date")
        .groupBy(F.trunc("order_date", "month").alias("month_start"), "product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )
    join_keys = ["month_start", "product_id"]
    top_products = top_per_key(
        monthly_sales,
        ["month_start"],
        [F.desc("revenue"), "product_id"],
        top_n,
        "revenue_rank",
    )
    previous_month_keys = top_products.select(
        F.add_months("month_start", -1).alias("month_start"), "product_id"
    )
    previous_month_sales = monthly_sales.join(
        previous_month_keys, join_keys
    ).selectExpr("month_start", "product_id AS leader", "revenue AS leader_revenue")
    previous_ranks = (
        monthly_sales.join(
            materialize_lookup_table(previous_month_sales), "month_start"
        )
        .filter(
            "revenue > leader_revenue OR revenue = leader_revenue AND product_id <= leader"
        )
        .groupBy(F.add_months("month_start", 1), "leader")
        .count()
        .toDF(*join_keys, "previous_rank")
    )
    return (
        top_products.join(previous_ranks, join_keys, "left")
        .withColumn("revenue_rank", F.col("revenue_rank").cast("bigint"))
        .select(
            "month_start",
            "revenue_rank",
            "product_id",
            "order_count",
            "units",
            "revenue",
            "previous_rank",
        )
    )


def monthly_order_value_stats(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of each month's order prices, and the mean basket size."""
    orders_with_month = orders.withColumn("month_start", F.trunc("order_date", "month"))
    histogram = build_cumulative_histogram(
        orders_with_month,
        ["month_start"],
        "price",
        F.sum("item_count").alias("item_count"),
    )
    return histogram.groupBy("month_start").agg(
        F.sum("frequency").alias("order_count"),
        safe_divide(F.expr("sum(price * frequency)"), F.sum("frequency")).alias(
            "mean_price"
        ),
        safe_divide(F.sum("item_count"), F.sum("frequency")).alias("mean_items"),
        *(
            nearest_rank("price", percentile).alias(f"p{percentile}_price")
            for percentile in (25, 50, 75, 99)
        ),
        F.max("price").alias("max_price"),
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per customer, ranked by revenue."""
    return customer_sales(read_orders(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and ABC class per product."""
    return product_sales(read_orders(spark, data_dir))


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by day, week, month, quarter and year."""
    return period_sales(read_orders(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top ten products by revenue."""
    return rank_monthly_products(read_orders(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order values per month."""
    return monthly_order_value_stats(read_orders(spark, data_dir))
