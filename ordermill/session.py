"""Spark session defaults and helpers for persisting intermediate results that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OBJECT_HASH_SETTING = "spark.sql.execution.useObjectHashAggregateExec"
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this encoding has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Even a 1 MB shuffle is often followed by seconds of parsing or pair generation, which is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64kb",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this lock, concurrent calls would mistake each other's overrides for the original session settings.
_object_hash_setting_lock = threading.Lock()


def build_session(
    app_name: str = "ordermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/ordermill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_sort_aggregation(rows: DataFrame) -> DataFrame:
    """Run ``checkpoint`` with less memory per task, for plans that collect short lists over high-cardinality keys.

    Forces sort-based aggregation up front, since Spark's hash aggregation fallback sorts every row with a copy of its key.
    Also halves the AQE advisory partition size, because lists use more memory than their shuffle size suggests.
    """
    spark = rows.sparkSession
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    with _object_hash_setting_lock:
        partition_bytes = parse_byte_size(spark.conf.get(_TASK_SIZE_SETTING))
        with configured(
            spark,
            {
                _OBJECT_HASH_SETTING: "false",
                _TASK_SIZE_SETTING: str((partition_bytes + 1) // 2),
            },
        ):
            return checkpoint(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Unlike a checkpoint, the result has size statistics, which Spark checks against its broadcast
    threshold, and downstream reads benefit from column pruning.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
