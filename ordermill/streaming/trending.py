"""The most ordered products over a 24-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.dedup import top_per_key
from ordermill.plans.steps import update_totals
from ordermill.sources.catalog import TRENDING_LEDGER, TRENDING_PRODUCTS, WINDOW_UNITS
from ordermill.sources.topic import Topic, open_stored_topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.changes import (
    record_leaders,
    records_and_verdicts,
    split_verdicts,
)
from ordermill.streaming.runner import StreamRunConfig, scratch_run


def start_trending_products(
    topic: Topic,
    warehouse: Warehouse,
    run: StreamRunConfig,
    top: int = 5,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain units per product and sliding window, and re-rank the windows affected by each micro-batch."""
    ledger = warehouse.versioned(TRENDING_LEDGER)
    units = warehouse.versioned(WINDOW_UNITS)
    ranking = warehouse.versioned(TRENDING_PRODUCTS)

    def write_batch(batch: DataFrame, version: int) -> None:
        orders, _ = split_verdicts(batch)
        changes = (
            record_leaders(ledger, orders, version)
            .withColumn("window", F.window("event_time", length, slide))
            .withColumn("window_ms", F.unix_millis("window.start"))
        )
        # The collected list is bounded by the valid event time range and usually has only a few entries.
        window_starts = [
            start for (start,) in changes.select("window_ms").distinct().collect()
        ]
        window_filter = F.col("window_ms").isin(window_starts)
        line_items = changes.selectExpr("window_ms", "deleted", "inline(quantities)")
        update_totals(
            units, line_items, version, {"units": "quantity"}, where=window_filter
        )

        current_units = units.read(where=window_filter).withColumn(
            "window_start", F.timestamp_millis("window_ms")
        )
        new_ranks = top_per_key(
            current_units,
            ["window_start"],
            [F.desc("units"), "product_id"],
            top,
            "product_rank",
        )
        stale_ranks = ranking.read(
            before=version, where=F.unix_millis("window_start").isin(window_starts)
        )
        ranking.swap(stale_ranks, new_ranks, version)

    return run.start(
        records_and_verdicts(topic.stream()), write_batch, ledger, units, ranking
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the five most ordered products in each window."""
    warehouse, run = scratch_run(spark, "trending")
    start_trending_products(
        open_stored_topic(spark, data_dir), warehouse, run
    ).awaitTermination()
    return warehouse.read(TRENDING_PRODUCTS)
