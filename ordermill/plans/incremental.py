"""Incremental loads of unread topic offsets and of orders missing from the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.events import split_valid_and_rejected
from ordermill.operators.orders import (
    extract_archive_orders,
    normalize_orders,
    extract_topic_orders,
)
from ordermill.plans.steps import checked_once
from ordermill.session import materialize
from ordermill.sources.catalog import (
    MERGED_ORDERS,
    READER_POSITIONS,
    STAGED_EVENTS,
    STAGED_QUARANTINE,
)
from ordermill.sources.relational import RelationalTable
from ordermill.sources.tables import read_table
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import VersionedTable, Warehouse, scratch_warehouse

BATCH_CONSUMER_GROUP = "warehouse-batch"


def _resolve_start_offsets(
    commits: DataFrame, group: str, saved_offsets: DataFrame
) -> DataFrame:
    """Return each partition's start offset: the saved offset, falling back to the consumer group's latest commit."""
    committed = (
        commits.filter(F.col("group_name") == group)
        .groupBy("partition_id")
        .agg(F.max_by("next_offset", "commit_id").alias("committed_offset"))
    )
    return committed.join(
        saved_offsets.filter("next_offset IS NOT NULL"), "partition_id", "full"
    ).select(
        "partition_id",
        F.coalesce("next_offset", "committed_offset").alias("start_offset"),
    )


def load_unread_records(
    topic: Topic,
    commits: DataFrame,
    warehouse: Warehouse,
    group: str = BATCH_CONSUMER_GROUP,
) -> DataFrame:
    """Stage the topic's unread records, and return the record counts and next offset per partition.

    Staged events, rejected records and offsets are written in that order under one version number.
    A run that fails before saving its offsets is retried under the same version and overwrites its
    own output, so no records are lost or duplicated.
    """
    positions = warehouse.versioned(READER_POSITIONS)
    staged = warehouse.versioned(STAGED_EVENTS)
    quarantine = warehouse.versioned(STAGED_QUARANTINE)
    version = positions.next_version()
    start_offsets = materialize(
        _resolve_start_offsets(commits, group, positions.read())
    )
    # Collects only one offset per topic partition, which the source needs to skip consumed records.
    with checked_once(topic.read(dict(start_offsets.collect()))) as validated:
        valid, rejected = split_valid_and_rejected(validated)
        staged.write(normalize_orders(valid), version)
        quarantine.write(rejected, version)

    written_records = (
        staged.changes(version)
        .select("partition_id", "record_offset")
        .unionByName(
            quarantine.changes(version).select(
                "partition_id", "record_offset", "reasons"
            ),
            allowMissingColumns=True,
        )
    )
    # Listing partitions may scan the topic. After the first run, new ones are discovered from their records.
    known_partitions = (
        positions.read().select("partition_id")
        if version > 1
        else topic.partition_ids()
    )
    progress = (
        written_records.unionByName(known_partitions, allowMissingColumns=True)
        .groupBy("partition_id")
        .agg(
            F.count("record_offset").alias("records_read"),
            F.count("reasons").alias("rejected_records"),
            F.min("record_offset").alias("first_read"),
            F.max("record_offset").alias("last_read"),
        )
        .join(start_offsets, "partition_id", "left")
        .withColumns(
            {
                "start_offset": F.coalesce("start_offset", "first_read"),
                "valid_records": F.expr("records_read - rejected_records"),
                "next_offset": F.expr("coalesce(last_read + 1, start_offset)"),
            }
        )
    )
    positions.write(progress, version)
    return positions.changes(version).drop("deleted")


def load_history(archive: DataFrame, target: VersionedTable | RelationalTable) -> None:
    """Insert archived orders that are missing from the target, leaving previously merged orders unchanged."""
    target.add_missing(extract_archive_orders(archive))


def merge_topic_orders(
    topic: Topic, target: VersionedTable | RelationalTable
) -> DataFrame:
    """Atomically upsert the topic's orders, and return each order's ``merge_action``.

    Only new or changed orders are written, so the merge is idempotent.
    """
    values = f"struct({', '.join(name for name in target.table.columns if name != 'order_id')})"
    action = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN stored = {values} THEN 'unchanged' ELSE 'updated' END"
    classified_orders = materialize(
        target.table.conform(extract_topic_orders(topic.read()))
        .join(
            target.read().selectExpr("order_id", f"{values} AS stored"),
            "order_id",
            "left",
        )
        .withColumn("merge_action", F.expr(action))
        .drop("stored")
    )
    target.write(classified_orders.filter("merge_action != 'unchanged'"))
    return classified_orders.select("order_id", "merge_action")


def resume_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic from the batch consumer's last committed offsets, and return the progress per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return load_unread_records(
        open_stored_topic(spark, data_dir),
        commits,
        scratch_warehouse(spark, "resume-load"),
    )


def merge_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the archived history, and return the final orders with their ``merge_action``."""
    target = scratch_warehouse(spark, "merge").versioned(MERGED_ORDERS)
    load_history(read_table(spark, data_dir, "order_archive"), target)
    actions = merge_topic_orders(open_stored_topic(spark, data_dir), target)
    return (
        target.read()
        .join(actions, "order_id", "left")
        .fillna({"merge_action": "untouched"})
    )
