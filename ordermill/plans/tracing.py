"""Build the request trace table from the intake service's logs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.logs import request_traces
from ordermill.sources.catalog import REQUEST_TRACES
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse, scratch_warehouse


def load_request_traces(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the trace table and return it.

    The service returns HTTP 201 without waiting for a broker acknowledgement, so an accepted but
    undelivered trace indicates an order that was confirmed to the client but may have been lost.
    """
    return warehouse.replace(REQUEST_TRACES, request_traces(lines))


def trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every request in the logs and return the stored traces."""
    return load_request_traces(
        read_table(spark, data_dir, "intake_logs"), scratch_warehouse(spark, "traces")
    )
