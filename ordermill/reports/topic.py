"""Topic health reports: duplicates, schema drift, key partitioning, out-of-order events and consumer lag.

A topic has few partitions and each can hold a large share of all records, so no step here processes an
entire topic partition in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import json_values as js
from ordermill.functions.dates import utc_date
from ordermill.functions.event_rules import EVENT_FIELDS, ITEM_FIELDS
from ordermill.functions.usual_form import BARE_KEYS, is_bare_event
from ordermill.functions.wire import decode_utf8
from ordermill.operators.events import parse_events, valid_events
from ordermill.operators.joins import materialize_lookup_table
from ordermill.operators.ordered import (
    BLOCK_WIDTH,
    with_position_blocks,
    with_range_blocks,
    with_preceding_aggregates,
)
from ordermill.operators.payloads import with_costly_column, with_json_object
from ordermill.session import materialize
from ordermill.sources.tables import read_table

CANDIDATE_DELAYS_SECONDS = (0, 120, 600, 3_600, 86_400)


def find_duplicate_order_ids(records: DataFrame) -> DataFrame:
    """Find order ids with multiple records, valid or not. A single distinct payload indicates redelivery."""
    return (
        parse_events(records)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.unhex(F.sha2("record_value", 256))).alias(
                "distinct_payloads"
            ),
            F.size(F.collect_set("partition_id"))
            .cast("bigint")
            .alias("partition_count"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
        )
        .filter("copies > 1")
    )


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Profile each combination of key and JSON type in events and their items, with first and last seen times."""
    object_schema = "MAP<STRING, VARIANT>"

    def build_keys_sql(json_object: str, level: str) -> str:
        key_struct = f"struct('{level}' AS key_level, entry.key AS key_name, {js.json_type('entry.value')} AS json_type)"
        return f"transform(map_entries({json_object}), entry -> {key_struct})"

    items = js.cast_to("try_element_at(event, 'items')", f"ARRAY<{object_schema}>")
    item_keys = f"flatten(transform(array_compact({items}), item -> {build_keys_sql('item', 'item')}))"
    in_schema = F.when(
        F.col("key_level") == "event", F.col("key_name").isin(*EVENT_FIELDS)
    ).otherwise(F.col("key_name").isin(*ITEM_FIELDS))
    # Fast path: most events have identical keys, which a regex can verify. Only the rest are parsed as JSON.
    standard_keys = ", ".join(
        "('{}' AS key_level, '{}' AS key_name, '{}' AS json_type)".format(*key)
        for key in BARE_KEYS
    )
    parsed_keys = f"array_union({build_keys_sql('event', 'event')}, coalesce({item_keys}, array()))"
    decoded_records = records.withColumn("text", decode_utf8("record_value"))
    decoded_records = with_costly_column(
        decoded_records, "is_bare", F.expr(is_bare_event("text"))
    )
    return (
        with_json_object(
            decoded_records, "event", F.expr("if(is_bare, NULL, text)"), object_schema
        )
        .selectExpr(
            "record_time", f"inline(if(is_bare, array({standard_keys}), {parsed_keys}))"
        )
        .groupBy("key_level", "key_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
        )
        .withColumn("in_schema", in_schema)
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Count the missing offsets between each partition's first and last record, and find the longest gap."""
    offsets = with_position_blocks(
        records.select("partition_id", "record_offset"), "record_offset"
    )
    return (
        with_preceding_aggregates(
            offsets,
            ["partition_id"],
            ["record_offset"],
            maxima={"previous": "record_offset"},
        )
        .withColumn("gap", F.expr("coalesce(record_offset - previous - 1, 0)"))
        .groupBy("partition_id")
        .agg(F.sum("gap").alias("missing_offsets"), F.max("gap").alias("longest_gap"))
    )


def check_key_integrity(records: DataFrame) -> DataFrame:
    """Count records per partition whose key is null, differs from the order id, or also occurs in another partition."""
    key_partition_counts = (
        parse_events(records)
        .groupBy("record_key", "partition_id")
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(record_key != binary(order_id)) AS wrong_keys"),
        )
        .withColumn("partitions", F.count("*").over(Window.partitionBy("record_key")))
    )
    partition_stats = key_partition_counts.groupBy("partition_id").agg(
        F.sum("records").alias("records"),
        F.expr("sum(if(record_key IS NULL, records, 0)) AS null_keys"),
        F.sum("wrong_keys").alias("wrong_keys"),
        F.expr(
            "sum(if(record_key IS NOT NULL AND partitions > 1, records, 0)) AS split_key_records"
        ),
    )
    return partition_stats.join(find_offset_gaps(records), "partition_id")


def lateness_profile(
    records: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count the valid events per partition that each candidate watermark delay would have dropped.

    Events timestamped after their send time are excluded, since one future timestamp would make all others late.
    """
    events = valid_events(records).filter("timestamp_ms <= unix_millis(record_time)")
    blocks = with_position_blocks(
        materialize(events.select("partition_id", "record_offset", "timestamp_ms")),
        "record_offset",
    )
    late_counts = ", ".join(
        f"{delay}, count_if(newest - timestamp_ms > {delay * 1000})"
        for delay in delays_seconds
    )
    return (
        with_preceding_aggregates(
            blocks,
            ["partition_id"],
            ["record_offset"],
            maxima={"newest": "timestamp_ms"},
        )
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("records"),
            F.expr(f"map({late_counts}) AS late_by_delay"),
        )
        .selectExpr(
            "partition_id",
            "explode(late_by_delay) AS (delay_seconds, late_records)",
            "records",
        )
        .selectExpr(
            "partition_id",
            "delay_seconds",
            "records",
            "late_records",
            "late_records / records AS late_share",
        )
    )


def reader_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` and the rewind count per consumer group and partition."""
    consumer_keys = ["group_name", "partition_id"]
    previous_commit = {"previous": F.struct("commit_id", "next_offset")}
    return (
        with_preceding_aggregates(
            with_range_blocks(commits, [*consumer_keys, "commit_id"]),
            consumer_keys,
            ["commit_id"],
            maxima=previous_commit,
        )
        .groupBy(*consumer_keys)
        .agg(
            F.max_by("next_offset", "commit_id").alias("next_offset"),
            F.expr("count_if(next_offset < previous.next_offset) AS rewinds"),
        )
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unread records for every consumer group and partition.

    Records are pre-aggregated into offset blocks. A group's backlog is the rest of the block containing its
    committed offset plus all later blocks, which avoids duplicating the records for each group.
    """
    consumer_keys = ["group_name", "partition_id"]
    backlog_aggs = [
        F.count("*").alias("unread_records"),
        F.min("record_time").alias("oldest_unread"),
    ]
    records = with_position_blocks(
        records.select("partition_id", "record_offset", "record_time"), "record_offset"
    )
    committed_offsets = materialize_lookup_table(reader_positions(commits))
    consumer_groups = committed_offsets.agg(F.collect_set("group_name")).scalar()

    is_unread_block = f"next_offset IS NULL OR block > next_offset DIV {BLOCK_WIDTH}"
    full_block_lag = (
        records.groupBy("partition_id", "block")
        .agg(*backlog_aggs, F.max("record_offset").alias("last_offset"))
        .withColumn("readers", consumer_groups)
        .withColumn("group_name", F.explode("readers"))
        .join(committed_offsets, consumer_keys, "left")
        .selectExpr(
            *consumer_keys,
            "next_offset",
            "rewinds",
            "last_offset",
            f"if({is_unread_block}, unread_records, 0) AS unread_records",
            f"if({is_unread_block}, oldest_unread, NULL) AS oldest_unread",
        )
    )
    partial_block_lag = (
        records.join(
            with_position_blocks(committed_offsets, "next_offset"),
            ["partition_id", "block"],
        )
        .filter("record_offset >= next_offset")
        .groupBy(*consumer_keys)
        .agg(*backlog_aggs)
    )
    return (
        full_block_lag.unionByName(partial_block_lag, allowMissingColumns=True)
        .groupBy(*consumer_keys)
        .agg(
            F.max("next_offset").alias("next_offset"),
            F.expr("max(last_offset) + 1 AS end_offset"),
            F.sum("unread_records").alias("unread_records"),
            F.min("oldest_unread").alias("oldest_unread"),
            F.expr("coalesce(max(rewinds), 0) AS rewinds"),
        )
    )


def compute_commit_latency(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the latency from each record to the first commit past its offset, per consumer group and day.

    Each record counts once per group that has committed it; reprocessing after a rewind is ignored.
    The committed offsets of all groups split a partition into offset ranges. Records are pre-aggregated by range
    to avoid duplicating them for each group, and each range is then joined to its commit.
    """
    consumer_keys = ["group_name", "partition_id"]
    commit_blocks = with_range_blocks(commits, [*consumer_keys, "commit_id"])
    advancing_commits = materialize(
        with_preceding_aggregates(
            commit_blocks,
            consumer_keys,
            ["commit_id"],
            maxima={"furthest": "next_offset"},
        )
        .filter("furthest IS NULL OR next_offset > furthest")
        .selectExpr(
            *consumer_keys,
            "next_offset - 1 AS offset",
            "struct(commit_id, committed_at) AS stop",
        )
    )
    range_ends = advancing_commits.selectExpr(
        "partition_id", "offset", "offset AS stop"
    )
    offset_ranges = (
        _join_asof_next_offset(
            records.selectExpr(
                "partition_id", "record_offset AS offset", "record_time"
            ),
            range_ends,
            consumer_keys[1:],
        )
        .groupBy("partition_id", F.col("stop").alias("offset"))
        .agg(
            F.count("*").alias("records"),
            F.expr(
                "sum(CAST(unix_millis(record_time) AS decimal(20,0))) AS total_sent_ms"
            ),
            F.expr("min(unix_millis(record_time)) AS first_sent_ms"),
        )
        .join(
            materialize_lookup_table(
                advancing_commits.select(*consumer_keys).distinct()
            ),
            "partition_id",
        )
    )
    committed_ms = "unix_millis(stop.committed_at)"
    total_wait_ms = (
        f"sum(CAST(records AS decimal(18,0)) * {committed_ms} - total_sent_ms)"
    )
    return (
        _join_asof_next_offset(
            materialize(offset_ranges), advancing_commits, consumer_keys
        )
        .groupBy("group_name", utc_date("stop.committed_at").alias("commit_date"))
        .agg(
            F.count_distinct("stop.commit_id").alias("commits"),
            F.sum("records").alias("records"),
            F.expr(f"double({total_wait_ms}) / sum(records) AS mean_wait_ms"),
            F.expr(f"max({committed_ms} - first_sent_ms) AS max_wait_ms"),
        )
    )


def _join_asof_next_offset(
    df: DataFrame, boundaries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Forward as-of join each row to the nearest ``stop`` at or after its ``offset``, dropping unmatched rows."""
    order_by = [F.desc("offset"), F.desc_nulls_last("stop")]
    blocks = with_range_blocks(
        df.unionByName(boundaries, allowMissingColumns=True), [*join_keys, *order_by]
    )
    match_candidate = F.expr(
        "if(stop IS NULL, NULL, struct(-offset AS nearness, stop))"
    )
    rows_with_nearest = with_preceding_aggregates(
        blocks, join_keys, order_by, maxima={"nearest": match_candidate}
    )
    return rows_with_nearest.filter("stop IS NULL AND nearest IS NOT NULL").select(
        *df.columns, "nearest.stop"
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order ids that appear on the topic more than once."""
    return find_duplicate_order_ids(read_table(spark, data_dir, "order_topic"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types observed on the topic, and when each first appeared."""
    return profile_json_keys(read_table(spark, data_dir, "order_topic"))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid record keys and missing offsets per partition."""
    return check_key_integrity(read_table(spark, data_dir, "order_topic"))


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late out-of-order events arrive, for choosing a watermark delay."""
    return lateness_profile(read_table(spark, data_dir, "order_topic"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "order_topic"),
        read_table(spark, data_dir, "offset_commits"),
    )


def consumer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily lag per consumer group, measured in time rather than records."""
    return compute_commit_latency(
        read_table(spark, data_dir, "order_topic"),
        read_table(spark, data_dir, "offset_commits"),
    )
