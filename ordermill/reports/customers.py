"""Customer lifecycle reports: acquisition, retention, value and activity.

Orders are pre-aggregated to one row per customer and period, so each customer's window partition is
bounded by the number of periods, even for a hot key such as the guest account.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.ids import prepend_key_hash
from ordermill.functions.money import safe_divide, total
from ordermill.operators.ordered import nearest_rank, build_cumulative_histogram
from ordermill.session import materialize
from ordermill.sources.catalog import CUSTOMER_SKETCHES
from ordermill.sources.datasets import read_orders
from ordermill.sources.warehouse import scratch_warehouse

ACTIVITY_WINDOW_DAYS = (1, 7, 28)

# 2^14 registers per day give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUINTILES = (20, 40, 60, 80)
# Metric expression for each score. Recency is negated so that higher is always better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "revenue",
}


def _aggregate_customer_periods(
    orders: DataFrame, granularity: str, period_column: str
) -> DataFrame:
    return orders.groupBy(
        "customer_id", F.trunc("order_date", granularity).alias(period_column)
    ).agg(F.count("*").alias("order_count"), F.sum("price").alias("revenue"))


def weekly_customer_mix(orders: DataFrame) -> DataFrame:
    """Return weekly customer counts, order counts and revenue for new, continuing and won-back customers."""
    previous_week = F.lag("week_start").over(
        Window.partitionBy(*prepend_key_hash("customer_id")).orderBy("week_start")
    )
    gap_days = F.datediff("week_start", previous_week)
    customer_type = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "continuing")
        .otherwise("won_back")
    )
    return (
        _aggregate_customer_periods(orders, "week", "week_start")
        .withColumn("customer_type", customer_type)
        .groupBy("week_start", "customer_type")
        .agg(
            F.count("*").alias("customers"),
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )


def monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention, revenue and cumulative value per customer for each acquisition cohort."""
    cohort_activity = (
        _aggregate_customer_periods(orders, "month", "month")
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy(*prepend_key_hash("customer_id"))),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    # Zero-fill inactive months up to the cohort's next active month, or through the last month in the data.
    next_active_month = F.lead("month").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    last_month = F.max("month").over(Window.partitionBy())
    gap_filled = (
        cohort_activity.withColumn(
            "last_covered", F.coalesce(F.add_months(next_active_month, -1), last_month)
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_covered, month)))) AS months_on",
        )
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) + months_on AS months_since",
            "if(months_on = 0, active_customers, 0) AS active_customers",
            "if(months_on = 0, revenue, 0) AS revenue",
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return gap_filled.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return each customer's recency in days, order count and revenue as of the latest order date in the data."""
    customer_totals = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("order_count"),
            total("price").alias("revenue"),
        )
    )
    as_of_date = F.lit(customer_totals.agg(F.max("last_date")).first()[0]).cast("date")
    return customer_totals.select(
        "customer_id",
        F.datediff(as_of_date, "last_date").alias("recency_days"),
        "order_count",
        "revenue",
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) scores from 1 to 5 by quintile.

    Each score is one plus the number of quintile boundaries the customer strictly exceeds. This requires
    only twelve boundaries and avoids a global sort of customers.
    """
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS DECIMAL(38,2))"
        for score, metric in _RFM_SCORE_EXPRESSIONS.items()
    )
    boundaries = (
        build_cumulative_histogram(
            activity.selectExpr(
                f"stack({len(_RFM_SCORE_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
            ),
            ["score"],
            "merit",
        )
        .groupBy("score")
        .agg(F.array(*(nearest_rank("merit", percentile) for percentile in _QUINTILES)))
    )
    boundaries_by_score = dict(boundaries.collect())
    return activity.withColumns(
        {
            score: F.expr(
                " + ".join(
                    [
                        "1",
                        *(
                            f"int({metric} > {boundary})"
                            for boundary in boundaries_by_score.get(score, [])
                        ),
                    ]
                )
            )
            for score, metric in _RFM_SCORE_EXPRESSIONS.items()
        }
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a fixed-size HyperLogLog sketch of customer IDs for each day."""
    # Hash the IDs first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"), customer_sketch.alias("customers")
    )


def active_customers(
    sketches: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers over rolling windows ending on each order date."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.expr("max(if(age = 0, order_count, NULL)) AS order_count"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(if(age < {days}, customers, NULL))) AS customers_{days}d"
                )
                for days in window_days
            ),
        )
        .filter("order_count IS NOT NULL")
    )


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue from new, continuing and won-back customers."""
    return weekly_customer_mix(read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative value for each monthly cohort."""
    return monthly_cohorts(read_orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary scores for each customer."""
    return rfm_scores(customer_activity(read_orders(spark, data_dir)))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches and use them to estimate 1-, 7- and 28-day active customers."""
    sketches = daily_customer_sketches(read_orders(spark, data_dir))
    return active_customers(
        scratch_warehouse(spark, "active-customers").replace(
            CUSTOMER_SKETCHES, sketches
        )
    )
