"""Helpers for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import configured, scratch_folder, unless_configured
from ordermill.sources import folders
from ordermill.sources.warehouse import VersionedTable, Warehouse

# Applied unless overridden in the session config.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger interval (e.g. '1 minute') for a streaming job.

    Without an ``interval``, the job processes all available input and stops. ``state_partitions`` is fixed
    for the lifetime of the checkpoint. It defaults to the session's shuffle partitions, or to the number
    of cores in a local session that does not configure them.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    merge_every: int = 16

    def start(
        self,
        changes: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        *outputs: VersionedTable,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch of ``changes`` and the version to write.

        Spark retries an interrupted micro-batch with the same rows and batch id, so deriving the table version
        from that id gives exactly-once writes. Version 0 is reserved for the initial load. A new checkpoint
        would reset the batch ids, so it is rejected if the ``outputs`` already have later versions.

        Every evaluation of a micro-batch reruns its state update, and caching does not prevent that within
        a self-join. If ``write_batch`` uses the rows more than once, it must ``checkpoint`` them first.
        """
        spark = changes.sparkSession
        if outputs[0].next_version() > 1 and not folders.exists(
            spark, f"{self.checkpoint}/offsets"
        ):
            raise RuntimeError(
                f"{outputs[0].path} was not written from the checkpoint {self.checkpoint}"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._merge_versions(outputs, batch_id)
            write_batch(batch, batch_id + 1)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        defaults = dict(STATE_DEFAULTS)
        if spark.sparkContext.master.startswith("local"):
            defaults[_PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
        overrides = (
            {_PARTITIONS_SETTING: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(spark, overrides), unless_configured(spark, defaults):
            return writer.start()

    def _merge_versions(
        self, outputs: Sequence[VersionedTable], last_version: int
    ) -> None:
        """Run tiered compaction on the versions up to ``last_version``, which are already committed.

        Every ``merge_every`` blocks in one tier are merged into one block in the next. Both the number of
        folders opened per read and the number of rewrites per row grow only logarithmically with ``last_version``.
        """
        block_size = 1
        while last_version and last_version % (block_size * self.merge_every) == 0:
            block_size *= self.merge_every
        for output in outputs if block_size > 1 else ():
            output.merge_versions(last_version - block_size + 1, last_version)


def scratch_run(
    spark: SparkSession, job_name: str
) -> tuple[Warehouse, StreamRunConfig]:
    """Return a new warehouse and a run config with a new checkpoint, both in the shared scratch folder."""
    folder = scratch_folder(spark, job_name)
    return Warehouse(spark, f"{folder}/warehouse"), StreamRunConfig(
        f"{folder}/checkpoint"
    )


def run_with_restart(
    df: DataFrame, arrival_col: str, start_query: Callable[[str], StreamingQuery]
) -> None:
    """Replay ``df`` through a streaming job, restarting the job at the mean ``arrival_col`` timestamp.

    ``start_query`` is called with the input directory twice: for the initial run and for the restart.
    """
    input_dir = scratch_folder(df.sparkSession, "inbox")
    seconds_expr = f"unix_seconds({arrival_col})"
    split_point = df.agg(F.expr(f"coalesce(avg({seconds_expr}), 0)")).first()[0]
    for predicate in (
        F.expr(seconds_expr) < split_point,
        F.expr(seconds_expr) >= split_point,
    ):
        df.filter(predicate).write.parquet(input_dir, mode="append")
        start_query(input_dir).awaitTermination()
