"""Load orders through a daily quality gate: each storage date is loaded or held back as one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.money import total
from ordermill.operators.events import (
    get_rejected_archive_events,
    get_valid_archive_events,
)
from ordermill.operators.orders import extract_archive_orders
from ordermill.plans.quality_gates import MIN_CLEAN_PERCENT, check_stored_days
from ordermill.plans.steps import replace_tables
from ordermill.sources.catalog import GATED_ORDERS, HELD_ROWS, QUARANTINED_ROWS
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse, scratch_warehouse


def load_passed_batches(
    archive: DataFrame, warehouse: Warehouse, min_clean_percent: int = MIN_CLEAN_PERCENT
) -> DataFrame:
    """Load orders from the days that pass the quality check, and return a load summary per day.

    Check results and alerts are written before anything is loaded. Rows from failed days are held unchanged,
    and a rerun with a lower ``min_clean_percent`` releases them. ``withheld_orders`` counts a day's valid
    orders that are missing from the warehouse.
    """
    check_results = check_stored_days(archive, warehouse, min_clean_percent)
    rows = archive.withColumn("stored_date", utc_date("stored_at"))
    failed_days = check_results.filter("NOT passed").select("stored_date").collect()
    is_held = F.col("stored_date").isin([day for (day,) in failed_days])
    written_tables = replace_tables(
        warehouse,
        {
            HELD_ROWS: rows.filter(is_held),
            QUARANTINED_ROWS: get_rejected_archive_events(rows.filter(~is_held)),
            GATED_ORDERS: extract_archive_orders(rows.filter(~is_held)),
        },
    )

    held_orders = (
        get_valid_archive_events(written_tables[HELD_ROWS])
        .select("stored_date", "order_id")
        .distinct()
    )
    outcomes = (
        held_orders.join(written_tables[GATED_ORDERS], "order_id", "left_anti")
        .unionByName(
            written_tables[GATED_ORDERS].select("stored_date", "price"),
            allowMissingColumns=True,
        )
        .unionByName(check_results, allowMissingColumns=True)
    )
    return outcomes.groupBy("stored_date").agg(
        F.expr("if(bool_or(passed), 'loaded', 'held') AS status"),
        F.max("records").alias("records"),
        F.max("clean_records").alias("clean_records"),
        F.count("price").alias("loaded_orders"),
        total("price").alias("loaded_revenue"),
        F.count("order_id").alias("withheld_orders"),
    )


def load_with_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive through the quality gate, and return whether each storage date was loaded or held."""
    return load_passed_batches(
        read_table(spark, data_dir, "order_archive"),
        scratch_warehouse(spark, "gated-load"),
    )
