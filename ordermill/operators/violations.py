"""Compute rule violation rates and check them against thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.event_rules import RULE_CODES


def compute_violation_rates(validated: DataFrame, *keys: str) -> DataFrame:
    """Return ``violating_records``, total ``records`` and the violation rate (``share``) per group and rule.

    The only state is one row of counters per group, so this also works on streaming DataFrames.
    """
    counters = ", ".join(
        f"named_struct('rule_code', '{code}', 'violating_records', count_if(find_in_set('{code}', reasons) > 0))"
        for code in RULE_CODES
    )
    return (
        validated.groupBy(*keys)
        .agg(F.count("*").alias("records"), F.expr(f"array({counters}) AS counters"))
        .selectExpr(*keys, "inline(counters)", "records")
        .withColumn(
            "share", F.expr("coalesce(try_divide(violating_records, records), 0)")
        )
    )


def with_breach_flag(violation_rates: DataFrame) -> DataFrame:
    """Add ``breached``, true when ``share`` exceeds ``max_share``. A rule without a threshold is never breached."""
    return violation_rates.withColumn("breached", F.expr("(share > max_share) IS TRUE"))
