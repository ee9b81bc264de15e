"""Join a large, potentially skewed table to a lookup table with one row per key.

Adaptive query execution splits a hot key across tasks only if both sides of the join come directly
from a shuffle. It cannot do so when one side comes from an aggregation on the join key, as lookup
tables usually do. These helpers restructure the plan so that skew join optimization applies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def _enable_skew_join_optimization(df: DataFrame) -> None:
    """Force skew join optimization, which Spark skips by default if it would add a downstream shuffle.

    The setting does not affect results. A value already set on the session is preserved.
    """
    if df.sparkSession.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        df.sparkSession.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a lookup table that is expected to be small, for joins with a much larger table.

    Spark then broadcasts it only if its measured size is below the broadcast threshold. Otherwise, both
    sides are shuffled and hot keys are split.
    """
    _enable_skew_join_optimization(df)
    return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough. Use when Spark cannot estimate the size."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def join_per_key(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table without materializing it. Adding a hash to the join keys gives each side its own shuffle."""
    _enable_skew_join_optimization(df)
    left, right = (
        side.selectExpr("*", f"hash({', '.join(keys)}) AS key_hash")
        for side in (df, lookup)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")
