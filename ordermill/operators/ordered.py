"""Running totals, ranks and exact quantiles over groups that are too large for one task.

A window function sends a whole group to one task. These operators split each group into blocks of
adjacent rows instead. Each block is scanned independently, and only one summary row per block goes
through the window that spans the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import checkpoint

BLOCK_WIDTH = 20_000


def with_position_blocks(
    df: DataFrame, position: str, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Add ``block`` by bucketing an integer ``position``, such as an offset, that has few duplicates per group."""
    return df.withColumn("block", F.expr(f"({position}) DIV {width}"))


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``block`` by range partitioning on ``order_by``, which balances blocks even when values cluster.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_preceding_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    totals: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``blocks`` needs a ``block`` column that is non-decreasing along ``order_by``. ``sums`` start at 0 and
    ``maxima`` at null; the maximum of a struct that begins with the sort columns gives the previous
    row. ``totals`` are sums over the whole group. All three map output column names to input expressions.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    running_aggs = {name: (F.sum, value) for name, value in sums.items()}
    running_aggs |= {name: (F.max, value) for name, value in maxima.items()}
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    block_summaries = blocks.groupBy(*keys, "block").agg(
        *(
            agg_fn(agg_fn(value)).over(preceding_blocks).alias(f"{name}_carried")
            for name, (agg_fn, value) in running_aggs.items()
        ),
        *(
            F.sum(F.sum(value)).over(all_blocks).alias(name)
            for name, value in totals.items()
        ),
    )
    partial_aggs = blocks.withColumns(
        {
            name: agg_fn(value).over(preceding_rows)
            for name, (agg_fn, value) in running_aggs.items()
        }
    )
    combined = {
        name: F.expr(f"coalesce({name}, 0) + coalesce({name}_carried, 0)")
        for name in sums
    }
    combined |= {name: F.greatest(name, f"{name}_carried") for name in maxima}
    return (
        partial_aggs.join(block_summaries, [*keys, "block"])
        .withColumns(combined)
        .drop(*(f"{name}_carried" for name in running_aggs))
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number in one shuffle, broadcasting only one offset per partition."""
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks = checkpoint(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS block",
            "monotonically_increasing_id() AS serial",
        )
    )
    offsets = blocks.groupBy("block").agg(
        F.expr("sum(count(*)) OVER (ORDER BY block) - max(serial) AS serial_to_rank")
    )
    return blocks.join(F.broadcast(offsets), "block").selectExpr(
        *df.columns, f"serial + serial_to_rank AS {rank_col}"
    )


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: str, *measures: Column
) -> DataFrame:
    """Build a per-group cumulative histogram of an integer or decimal column, for use with ``value_at_rank``.

    Returns one row per group and distinct value, with the aggregated ``measures``, the row count
    (``frequency``), the number of rows with a smaller value (``below``), and the ``group_size``.
    """
    scale = getattr(df.schema[value].dataType, "scale", 0)
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("frequency"), *measures)
    blocks = with_position_blocks(checkpoint(histogram), f"{value} * {10**scale}")
    return with_preceding_aggregates(
        blocks,
        keys,
        [value],
        sums={"below": "frequency"},
        totals={"group_size": "frequency"},
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate ``build_cumulative_histogram`` output to the value at a 1-based ascending ``rank`` in the group."""
    return F.max(F.when(F.col("below") < rank, F.col(value)))


def nearest_rank(value: str, percent: int) -> Column:
    """Aggregate ``build_cumulative_histogram`` output to a percentile using the nearest-rank method."""
    return value_at_rank(value, F.expr(f"(group_size * {percent} + 99) DIV 100"))


def interpolated(value: str, percent: int) -> Column:
    """Aggregate ``build_cumulative_histogram`` output to a percentile, interpolating linearly between ranks."""
    lower_rank = F.expr(f"(group_size - 1) * {percent} DIV 100 + 1")
    fraction = F.expr(f"(max(group_size) - 1) * {percent} % 100 / 100")
    return value_at_rank(value, lower_rank) + fraction * (
        value_at_rank(value, lower_rank + 1) - value_at_rank(value, lower_rank)
    )
