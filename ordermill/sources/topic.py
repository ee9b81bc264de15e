"""Access to the order topic, backed by Kafka or by a directory that emulates it.

Both backends return records with the ``order_topic`` schema and accept records with
``record_key``, ``record_value`` and ``record_time``.
"""

import json
import math
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.ids import partition_for_key
from ordermill.functions.ranges import in_ranges, find_consecutive_ranges
from ordermill.sources import folders
from ordermill.sources.catalog import TOPIC_BACKUP
from ordermill.sources.tables import (
    INPUT_SCHEMAS,
    empty_dataframe,
    read_input,
    stream_input,
    table_path,
)
from ordermill.sources.warehouse import Warehouse

DEFAULT_NAME = "order-created"
DEFAULT_PARTITIONS = 3
KAFKA_SCHEME = "kafka://"
BACKUP_PREFIX = "backup:"

# Kafka producer settings used by the intake service.
PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "3",
    "enable.idempotence": "true",
    "retry.backoff.ms": "100",
    "retry.backoff.max.ms": "32000",
    "compression.type": "snappy",
    "delivery.timeout.ms": "120000",
}

_EARLIEST_OFFSET = -2
_RECORDS_PER_TASK = 250_000
_OFFSET_BANDS = 32
_CLOCK_TOLERANCE_MILLIS = 600_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to every reader and writer, e.g. for authentication.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_NAME
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return options for reading from ``start_offsets``; unlisted partitions start at the earliest offset."""
        starting_offsets_option = "earliest"
        if start_offsets:
            offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | dict(
                start_offsets
            )
            starting_offsets_option = json.dumps({self.name: offsets})
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets_option,
            # Without this, reading and parsing would be limited to one task per topic partition.
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return options for publishing with the intake service's producer settings."""
        producer_options = {
            f"kafka.{name}": value for name, value in PRODUCER_SETTINGS.items()
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }

    def partition_ids(self) -> DataFrame:
        """Return one row per partition."""
        return self.spark.range(self.partitions).toDF("partition_id")

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Batch-read the topic from ``start_offsets``; unlisted partitions are read in full."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.reader_options(start_offsets))
            .load()
        )

    def stream(self) -> DataFrame:
        """Stream all existing and new records."""
        max_offsets_per_trigger = (
            _RECORDS_PER_TASK * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets_per_trigger
        )
        return from_kafka(reader.options(**self.reader_options()).load())

    def mark(self) -> int:
        """Return a bookmark preceding all future records: the current epoch millis minus a clock skew margin."""
        return time.time_ns() // 10**6 - _CLOCK_TOLERANCE_MILLIS

    def read_since(self, bookmark: int) -> DataFrame:
        """Read records starting from a bookmark returned by ``mark``."""
        options = {
            name: value
            for name, value in self.reader_options().items()
            if name != "startingOffsets"
        }
        reader = self.spark.read.format("kafka").options(**options)
        return from_kafka(
            reader.options(
                startingTimestamp=bookmark, startingOffsetsByTimestampStrategy="latest"
            ).load()
        )

    def append(self, records_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish records at least once. ``idempotency_key`` is ignored, so consumers deduplicate by order ID."""
        to_kafka(records_df).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Concurrent writers are not supported.

    Each append is committed atomically to a subdirectory named after its first offset. Offsets
    increase across appends but may have gaps, which lets all tasks assign offsets in parallel
    instead of requiring one task per topic partition.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_NAME
    partitions: int = DEFAULT_PARTITIONS

    def partition_ids(self) -> DataFrame:
        """Return one row per non-empty partition."""
        return self.read().select("partition_id").distinct()

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Batch-read the topic from ``start_offsets``; unlisted partitions are read in full."""
        records_df = read_input(self.spark, self.path, "order_topic")
        return (
            records_df.filter(_start_offset_filter(start_offsets))
            if start_offsets
            else records_df
        )

    def stream(self) -> DataFrame:
        """Stream all existing and new records."""
        return stream_input(self.spark, self.path, "order_topic")

    def mark(self) -> int:
        """Return the next offset as a bookmark for reading all future records."""
        return self._end_offset(self._appends())

    def read_since(self, bookmark: int) -> DataFrame:
        """Read records starting from a bookmark returned by ``mark``."""
        return published_records(self).filter(F.col("record_offset") >= bookmark)

    def append(self, records_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish records, unless an append with the same ``idempotency_key`` has already succeeded."""
        idempotency_key = idempotency_key or uuid.uuid4().hex
        append_dirs = self._appends()
        if any(name.partition("-")[2] == idempotency_key for name in append_dirs):
            return
        first_offset = self._end_offset(append_dirs)
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        records_df.select(
            partition_for_key("record_key", self.partitions).alias("partition_id"),
            (F.monotonically_increasing_id() + first_offset).alias("record_offset"),
            F.lit(self.name).alias("topic"),
            "record_key",
            "record_value",
            "record_time",
        ).write.parquet(staging_path)
        folders.rename(
            self.spark,
            staging_path,
            f"{self.path}/{first_offset:020d}-{idempotency_key}",
        )

    def _appends(self) -> list[str]:
        return [
            name
            for name in folders.entries(self.spark, self.path)
            if re.match(r"\d{20}-", name)
        ]

    def _end_offset(self, append_dirs: list[str]) -> int:
        """Return an offset greater than all existing offsets, scanning only the latest append."""
        if append_dirs:
            path = f"{self.path}/{append_dirs[-1]}"
            base_offset = int(append_dirs[-1].partition("-")[0])
        elif folders.exists(self.spark, self.path):
            path, base_offset = self.path, 0
        else:
            return 0
        max_offset = (
            read_input(self.spark, path, "order_topic")
            .agg(F.max("record_offset"))
            .first()[0]
        )
        return max(base_offset, max_offset or 0) + 1


@dataclass(frozen=True)
class BackupTopic:
    """A topic backup with the same batch read interface as a live topic."""

    backup: Warehouse

    def partition_ids(self) -> DataFrame:
        """Return one row per non-empty partition."""
        return self.read().select("partition_id").distinct()

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Batch-read the backup from ``start_offsets``; unlisted partitions are read in full."""
        records_df = self.backup.read(TOPIC_BACKUP).drop(TOPIC_BACKUP.date_column)
        return (
            records_df.filter(_start_offset_filter(start_offsets))
            if start_offsets
            else records_df
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    location: str,
    name: str = DEFAULT_NAME,
    partitions: int = DEFAULT_PARTITIONS,
) -> Topic | BackupTopic:
    """Open the topic at ``location``: ``kafka://host:port[,host:port]``, ``backup:<path>`` or a directory path."""
    if location.startswith(BACKUP_PREFIX):
        return BackupTopic(Warehouse(spark, location.removeprefix(BACKUP_PREFIX)))
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, location.removeprefix(KAFKA_SCHEME), name, partitions)
    return FolderTopic(spark, location, name, partitions)


def open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the data directory's ``order_topic`` table as a topic for reading."""
    return FolderTopic(spark, table_path(data_dir, "order_topic"))


def published_records(topic: Topic) -> DataFrame:
    """Read all topic records, or return an empty DataFrame if the topic directory does not exist yet."""
    if isinstance(topic, FolderTopic) and not folders.exists(topic.spark, topic.path):
        return empty_dataframe(topic.spark, INPUT_SCHEMAS["order_topic"])
    return topic.read()


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``order_topic`` schema."""
    return kafka_df.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS record_offset",
        "topic",
        "key AS record_key",
        "value AS record_value",
        "timestamp AS record_time",
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema. The producer assigns partitions by key."""
    return records_df.selectExpr("record_key AS key", "record_value AS value")


def _start_offset_filter(start_offsets: Mapping[int, int]) -> Column:
    """Build a predicate matching records at or after their partition's start offset, or in unlisted partitions.

    The exact check is a map lookup, which cannot be pushed down to Parquet. Partitions with similar offsets are
    therefore also grouped into a few buckets, and filtering on each bucket's minimum offset skips files already read.
    """
    sorted_partitions = sorted(start_offsets, key=start_offsets.get)
    bucket_predicates = (
        f"partition_id IN ({', '.join(f'{partition:d}L' for partition in bucket)}) AND record_offset >= {start_offsets[bucket[0]]:d}"
        for bucket in batched(
            sorted_partitions, math.ceil(len(sorted_partitions) / _OFFSET_BANDS)
        )
    )
    pushdown_filter = F.expr(
        " OR ".join(
            [
                f"NOT {in_ranges('partition_id', find_consecutive_ranges(start_offsets))}",
                *bucket_predicates,
            ]
        )
    )
    map_entries = ", ".join(
        f"{partition:d}L, {offset:d}L" for partition, offset in start_offsets.items()
    )
    return pushdown_filter & F.expr(
        f"(record_offset < map({map_entries})[partition_id]) IS NOT TRUE"
    )
