"""Read and curate exported JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.events import split_valid_and_rejected
from ordermill.operators.orders import (
    FILE_PRECEDENCE,
    deduplicate_orders,
    normalize_orders,
)
from ordermill.plans.steps import LoadCounts, checked_once, count_load
from ordermill.session import scratch_folder
from ordermill.sources.catalog import CURATED_ORDERS, QUARANTINED_LINES
from ordermill.sources.order_files import (
    read_json_lines,
    scan_order_files,
    write_json_lines,
)
from ordermill.sources.tables import read_table, table_path
from ordermill.sources.warehouse import Warehouse, scratch_warehouse


def curate_files(input_folder: str, warehouse: Warehouse) -> LoadCounts:
    """Rebuild the curated orders by date, including their items, and quarantine invalid lines."""
    with checked_once(
        read_json_lines(warehouse.spark, input_folder), "line_text"
    ) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        warehouse.replace(QUARANTINED_LINES, rejected)
        # The extra columns break any remaining ties, so deduplication is deterministic.
        orders = deduplicate_orders(
            normalize_orders(valid), [*FILE_PRECEDENCE, "items", "correlation_id"]
        )
        return count_load(validated, warehouse.replace(CURATED_ORDERS, orders).count())


def _restore_exported_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the exported files from the data directory's table of lines, and return their directory."""
    folder = scratch_folder(spark, "order-files")
    write_json_lines(read_table(spark, data_dir, "order_files"), folder)
    return folder


def curate_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the exported files and return the stored orders."""
    warehouse = scratch_warehouse(spark, "curate")
    curate_files(_restore_exported_files(spark, data_dir), warehouse)
    curated = warehouse.read(CURATED_ORDERS)
    return curated.select(
        "order_id", "customer_id", "event_time", "order_date", "price", "item_count"
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported lines and archived rows into a common schema, including corrupt lines."""
    exported = scan_order_files(spark, _restore_exported_files(spark, data_dir), "json")
    archived = scan_order_files(spark, table_path(data_dir, "order_archive"), "parquet")
    return exported.unionByName(archived).selectExpr(
        "source_format",
        "is_corrupt",
        "order_id",
        "customer_id",
        "array_size(items) AS item_count",
        "price",
        "timestamp_ms",
    )
