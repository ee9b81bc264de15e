"""Daily sales and per-product demand forecasts, with actuals for comparison."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.money import TOTAL_TYPE
from ordermill.models import HOLDOUT_START
from ordermill.operators.calendar import daily_totals, fill_calendar
from ordermill.session import checkpoint
from ordermill.sources.datasets import read_orders

HALF_LIFE_DAYS = 28

# Days that deviate from their weekday's median by more than this fraction are outliers, such as promotions or outages.
_ORDINARY_DEVIATION = 0.3
# The sales rate of a new product is computed as if it had been available for at least this many days.
_MIN_DAYS_ON_OFFER = 14


def forecast_daily_sales(
    orders: DataFrame,
    start: date,
    horizon_days: int = 28,
    trend_half_life_days: int = 91,
) -> DataFrame:
    """Forecast daily orders and revenue for ``horizon_days`` from ``start``, fitted on the full prior history only.

    Each weekday has its own level and all share one growth rate, fitted by weighted least squares without outliers.
    Weights decay with a half-life of ``trend_half_life_days``, counting back from the last training day with orders.
    Revenue is the order forecast multiplied by the recent average order value.
    """
    daily = checkpoint(daily_totals(orders))
    day_offset = F.datediff("order_date", F.lit(start))
    weekday_window = Window.partitionBy("weekday")
    age = F.expr("max(day) OVER () - day")
    reaches_half_weight = (
        F.sum("weight").over(weekday_window.orderBy("order_count"))
        >= F.sum("weight").over(weekday_window) / 2
    )

    def weighted_weekday_mean(column: str) -> Column:
        return F.sum(F.col("weight") * F.col(column)).over(weekday_window) / F.sum(
            "weight"
        ).over(weekday_window)

    inliers = (
        fill_calendar(daily.filter(day_offset < 0))
        .withColumns({"day": day_offset, "weekday": F.pmod(day_offset, F.lit(7))})
        .withColumns(
            {
                "weight": F.pow(0.5, age / trend_half_life_days),
                "recency": F.pow(0.5, age / HALF_LIFE_DAYS),
            }
        )
        .withColumn("past_half", reaches_half_weight)
        .withColumn(
            "median",
            F.min(F.when(F.col("past_half"), F.col("order_count"))).over(
                weekday_window
            ),
        )
        .filter(f"abs(order_count - median) <= median * {_ORDINARY_DEVIATION}")
        .withColumns(
            {
                "level": weighted_weekday_mean("order_count"),
                "level_day": weighted_weekday_mean("day"),
            }
        )
    )
    weekday_params = inliers.groupBy("weekday", "level", "level_day").agg(
        F.expr("""try_divide(
                sum(sum(weight * (day - level_day) * (order_count - level))) OVER (),
                round(sum(sum(weight * pow(day - level_day, 2) * level)) OVER (), 9)
            ) AS growth"""),
        F.expr(
            "try_divide(sum(sum(recency * revenue)) OVER (), sum(sum(recency * order_count)) OVER ()) AS order_value"
        ),
    )
    horizon = orders.sparkSession.range(0, horizon_days, numPartitions=1).selectExpr(
        "int(id) AS day", "int(id % 7) AS weekday"
    )
    return (
        horizon.join(weekday_params, "weekday", "left")
        .join(
            daily.select(day_offset.alias("day"), "order_count", "revenue"),
            "day",
            "left",
        )
        .selectExpr(
            f"date_add(DATE '{start}', day) AS order_date",
            "greatest(0D, level * (1 + coalesce(growth, 0) * (day - level_day))) AS predicted_orders",
            "predicted_orders * coalesce(order_value, 0) AS predicted_revenue",
            "coalesce(order_count, 0) AS actual_orders",
            f"CAST(coalesce(revenue, 0) AS {TOTAL_TYPE}) AS actual_revenue",
        )
    )


def forecast_weekly_units(
    orders: DataFrame,
    start: date,
    horizon_weeks: int = 4,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast weekly units for ``horizon_weeks`` from ``start``, for each product sold before that date.

    The forecast is the exponentially weighted sales rate since the product's first order. This takes a
    single aggregation, so all products are fitted at once and best sellers do not cause skew.
    """
    decay = 0.5 ** (1 / half_life_days)
    actuals_sql = ", ".join(
        f"sum(if(floor(day / 7) = {week}, quantity, 0))"
        for week in range(horizon_weeks)
    )
    weighted_days_sql = f"(1 - pow({decay}D, greatest(-first_day, {_MIN_DAYS_ON_OFFER}))) / {1 - decay}D"
    return (
        orders.selectExpr(
            f"datediff(order_date, DATE '{start}') AS day", "inline(quantities)"
        )
        .groupBy("product_id")
        .agg(
            F.min("day").alias("first_day"),
            F.expr(
                f"sum(if(day < 0, quantity * pow({decay}D, -1 - day), 0)) AS weighted_units"
            ),
            F.expr(f"array({actuals_sql}) AS actuals"),
        )
        .filter("first_day < 0")
        .selectExpr("*", "posexplode(actuals) AS (week, actual_units)")
        .selectExpr(
            "product_id",
            f"date_add(DATE '{start}', 7 * week) AS period_start",
            f"7 * weighted_units / ({weighted_days_sql}) AS predicted_units",
            "actual_units",
        )
    )


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return four weeks of predicted and actual daily orders and revenue."""
    return forecast_daily_sales(read_orders(spark, data_dir), start)


def forecast_product_demand(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return four weeks of predicted and actual units per product, for inventory planning."""
    return forecast_weekly_units(read_orders(spark, data_dir), start)
