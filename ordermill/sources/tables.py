"""Input schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.event_rules import ITEMS_TYPE

INPUT_SCHEMAS = {
    "order_requests": "request_id bigint, request_body string, received_at timestamp",
    "order_topic": (
        "partition_id bigint, record_offset bigint, topic string, record_key binary, record_value binary, "
        "record_time timestamp"
    ),
    "order_files": "file_id bigint, line_no bigint, line_text string",
    "order_archive": (
        f"record_id bigint, order_id string, correlation_id string, customer_id string, order_items {ITEMS_TYPE}, "
        "price double, timestamp_ms bigint, stored_at timestamp"
    ),
    "intake_logs": "instance_id bigint, line_no bigint, logged_at timestamp, line_text string",
    "offset_commits": (
        "commit_id bigint, group_name string, partition_id bigint, next_offset bigint, committed_at timestamp"
    ),
    "load_runs": "run_id bigint, order_date date, run_kind string, started_at timestamp",
    "alert_thresholds": "rule_code string, max_share double",
}

# Approximate input bytes per core in each micro-batch while a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of the input table ``name``."""
    # A topic directory has one subdirectory per append.
    return (
        spark.read.schema(INPUT_SCHEMAS[name])
        .option("recursiveFileLookup", name == "order_topic")
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_input(spark, table_path(data_dir, name), name)


def stream_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read like ``read_input``, but as a stream that also picks up newly added files regardless of their age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    ).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory as a stream."""
    return stream_input(spark, table_path(data_dir, name), name)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) LIMIT 0"
    )
