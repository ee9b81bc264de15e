"""Deduplication and top-k selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, top_k: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark plans a limit on ``row_number`` as a partial top-k before the shuffle, so each input task
    emits at most ``top_k`` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {top_k}")


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "copy_no").drop("copy_no")
