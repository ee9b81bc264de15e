"""Durable, byte-exact topic backup with a manifest for verifying completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import utc_date
from ordermill.sources.catalog import BACKUP_MANIFEST, TOPIC_BACKUP
from ordermill.sources.tables import read_table
from ordermill.sources.topic import BackupTopic, FolderTopic, Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import StreamRunConfig, run_with_restart, scratch_run


def build_manifest(records_df: DataFrame) -> DataFrame:
    """Aggregate record counts, offset ranges, sizes and CRC-32 sums per UTC date and partition."""
    return _merge_manifest_entries(
        records_df.select("*", utc_date("record_time").alias("day")).selectExpr(
            "day AS record_date",
            "partition_id",
            "1L AS records",
            "record_offset AS min_offset",
            "record_offset AS max_offset",
            "bigint(record_key IS NULL) AS null_keys",
            "bigint(record_value IS NULL) AS null_values",
            "coalesce(octet_length(record_value), 0L) AS value_bytes",
            "coalesce(crc32(record_key), 0) + coalesce(crc32(record_value), 0) AS checksum",
        )
    )


def _merge_manifest_entries(entries_df: DataFrame) -> DataFrame:
    agg_funcs = {"min_offset": F.min, "max_offset": F.max}
    measures = (
        name for name in BACKUP_MANIFEST.columns if name not in BACKUP_MANIFEST.key
    )
    return entries_df.groupBy(*BACKUP_MANIFEST.key).agg(
        *(agg_funcs.get(name, F.sum)(name).alias(name) for name in measures)
    )


def start_topic_backup(
    topic: Topic, backup: Warehouse, run: StreamRunConfig
) -> StreamingQuery:
    """Start a stream that appends raw records to the backup, partitioned by record date, and updates the manifest.

    The job is stateless and does not parse records. The manifest is computed from the written files.
    Compaction is left to ``merge_backup_files``, so that each record is rewritten only once.
    """
    backup_table = backup.versioned(TOPIC_BACKUP)
    manifest_table = backup.versioned(BACKUP_MANIFEST)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        backup_table.write(
            batch_df.withColumn("record_date", utc_date("record_time")), version
        )
        new_entries_df = build_manifest(backup_table.changes(version))
        existing_entries_df = manifest_table.read(
            before=version, matching=new_entries_df.select(*BACKUP_MANIFEST.key)
        )
        manifest_table.write(
            _merge_manifest_entries(existing_entries_df.unionByName(new_entries_df)),
            version,
        )

    return run.start(topic.stream(), write_batch, manifest_table)


def merge_backup_files(backup: Warehouse) -> None:
    """Compact the small files written to each date partition since the last compaction.

    Readers switch to the compacted files only once all are written, so an interrupted compaction has no effect.
    This is safe while the stream is running, since a replayed micro-batch contains the same records.
    """
    backup_table = backup.versioned(TOPIC_BACKUP)
    if versions := backup_table.unmerged_versions():
        backup_table.merge_versions(versions[0], versions[-1])


def stream_topic_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the topic, restarting and compacting midway, and return a manifest computed from the backup."""
    backup, run = scratch_run(spark, "topic-backup")

    def start_query(input_dir: str) -> StreamingQuery:
        merge_backup_files(backup)
        return start_topic_backup(FolderTopic(spark, input_dir), backup, run)

    run_with_restart(
        read_table(spark, data_dir, "order_topic"), "record_time", start_query
    )
    return build_manifest(BackupTopic(backup).read())
