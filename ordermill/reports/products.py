"""Product-level reports: pricing, repeat purchases and share of order lines."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.ids import prepend_key_hash
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import nearest_rank, build_cumulative_histogram
from ordermill.operators.orders import explode_order_items
from ordermill.session import checkpoint_with_sort_aggregation, materialize
from ordermill.sources.datasets import read_orders

OUTLIER_FACTOR = 3
MIN_LINES_FOR_MEDIAN = 10
MIN_DAYS_FOR_ELASTICITY = 10
HEAVY_HITTER_MIN_SHARE = 0.002

# The sketch overestimates a count by at most (3.5 / counters) * total order lines.
_SKETCH_COUNTERS = 10_000
# collect_set drops nulls, so null dates are encoded as a sentinel that sorts before all real dates.
_NO_DATE_SENTINEL = -(2**31)


def daily_prices(order_lines: DataFrame) -> DataFrame:
    """Return units sold and the modal unit price per product and day, breaking ties by lowest price."""
    return (
        order_lines.groupBy("product_id", "order_date", "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy(*prepend_key_hash("product_id", "order_date"))
        .agg(
            F.expr("min(struct(-lines, unit_price)).unit_price AS unit_price"),
            F.sum("units").alias("units"),
        )
    )


def build_price_versions(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price dimension with one row per run of selling days at the same modal price."""
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    price_changed = ~F.col("unit_price").eqNullSafe(
        F.lag("unit_price").over(product_window)
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("version_no")
    )
    return (
        daily_prices(explode_order_items(orders))
        .withColumn("changed", price_changed.cast("int"))
        .withColumn("version_no", F.sum("changed").over(product_window).cast("int"))
        .groupBy("product_id", "version_no", "unit_price")
        .agg(F.min("order_date").alias("valid_from"), F.sum("units").alias("units"))
        .select(
            "product_id",
            "version_no",
            "valid_from",
            valid_to.alias("valid_to"),
            "unit_price",
            "units",
        )
    )


def fit_demand_curves(
    orders: DataFrame, min_days: int = MIN_DAYS_FOR_ELASTICITY
) -> DataFrame:
    """Fit a log-log OLS regression of daily units on daily price per product, excluding zero-price lines."""
    return (
        daily_prices(explode_order_items(orders).filter("unit_price > 0"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("selling_days"),
            F.count_distinct("unit_price").alias("price_levels"),
            F.expr("round(regr_slope(ln(units), ln(unit_price)), 6) AS elasticity"),
            F.expr("round(regr_intercept(ln(units), ln(unit_price)), 6) AS intercept"),
        )
        .filter(f"selling_days >= {min_days} AND price_levels >= 2")
    )


def find_price_outliers(
    orders: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_lines: int = MIN_LINES_FOR_MEDIAN,
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below the product's exact median price."""
    order_lines = materialize(
        explode_order_items(orders).select(
            "order_id", "line_no", "product_id", "unit_price"
        )
    )
    medians = (
        build_cumulative_histogram(order_lines, ["product_id"], "unit_price")
        .filter(F.col("group_size") >= min_lines)
        .groupBy("product_id")
        .agg(nearest_rank("unit_price", 50).alias("median_price"))
    )
    direction_expr = f"""CASE
        WHEN unit_price > median_price * {factor} THEN 'high'
        WHEN unit_price * {factor} < median_price THEN 'low'
    END"""
    return (
        order_lines.join(materialize_lookup_table(medians), "product_id")
        .selectExpr(
            *order_lines.columns, "median_price", f"{direction_expr} AS direction"
        )
        .filter("direction IS NOT NULL")
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Compute buyer counts, repeat buyer counts and reorder intervals in days for each product.

    A single shuffle deduplicates same-day purchases and collects each buyer's purchase dates. Each task emits
    one date set per product and buyer, bounded by the number of calendar days regardless of order volume.
    """
    purchase_histories = (
        orders.selectExpr(
            "customer_id", "explode(product_ids) AS product_id", "order_date"
        )
        .groupBy("product_id", "customer_id")
        .agg(
            F.expr(
                f"sort_array(collect_set(coalesce(unix_date(order_date), {_NO_DATE_SENTINEL}))) AS days"
            )
        )
    )
    gaps = purchase_histories.selectExpr(
        "*", "posexplode(days) AS (position, day)"
    ).selectExpr(
        "product_id",
        "position + 1 AS purchase_no",
        f"day - nullif(get(days, position - 1), {_NO_DATE_SENTINEL}) AS gap_days",
    )
    histogram = gaps.groupBy("product_id", "gap_days").agg(
        F.count("*").alias("purchases"),
        F.expr("count_if(purchase_no = 2) AS second_purchases"),
    )
    # The exact median keeps one counter per distinct gap, so its state is bounded by the date range.
    reorder_count_expr = "sum(if(gap_days IS NULL, 0, purchases))"
    product_stats = histogram.groupBy("product_id").agg(
        F.expr(f"sum(purchases) - {reorder_count_expr} AS buyers"),
        F.sum("second_purchases").alias("repeat_buyers"),
        F.expr(f"{reorder_count_expr} AS reorders"),
        F.expr(
            f"try_divide(sum(gap_days * purchases), {reorder_count_expr}) AS mean_gap_days"
        ),
        F.expr("percentile(gap_days, 0.5, purchases) AS median_gap_days"),
    )
    return checkpoint_with_sort_aggregation(product_stats)


def find_heavy_hitter_products(
    orders: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find products on at least ``min_share`` of all order lines using a fixed-size frequent-items sketch.

    The sketch never underestimates counts, so there are no false negatives.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = max(_SKETCH_COUNTERS, 10 * top_k)
    return (
        orders.selectExpr("explode(quantities.product_id) AS product_id")
        .selectExpr(
            f"approx_top_k(product_id, {top_k}, {num_counters}) AS leaders",
            "count(*) AS total_items",
        )
        .selectExpr("inline(leaders) AS (product_id, estimated_items)", "total_items")
        .filter(f"estimated_items >= total_items * {min_share}")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's modal prices with their effective date ranges."""
    return build_price_versions(read_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from daily sales."""
    return fit_demand_curves(read_orders(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose client-supplied unit price is an outlier relative to the product's median."""
    return find_price_outliers(read_orders(spark, data_dir))


def product_reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and reorder intervals for each product."""
    return reorder_gaps(read_orders(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter products by estimated order line count."""
    return find_heavy_hitter_products(read_orders(spark, data_dir))
