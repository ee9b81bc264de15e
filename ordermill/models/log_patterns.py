"""Mine message patterns from log lines that match no known template."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.log_lines import (
    OTHER,
    TEMPLATES,
    classify_line,
    extract_log_level,
)
from ordermill.operators.joins import join_per_key
from ordermill.operators.payloads import with_costly_column
from ordermill.session import materialize
from ordermill.sources.tables import read_table

WILDCARD = "<*>"
MIN_LINES = 3
MIN_VARIANTS = 3
NEW_WITHIN_DAYS = 7

# UUIDs, long hexadecimal IDs and numbers are always treated as parameters, regardless of frequency.
_VARIABLE_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b|\d++(\.\d++)*+"


def _with_shape(lines: DataFrame) -> DataFrame:
    """Add each line's ``category`` and ``shape`` (its text with whitespace normalized and variables masked).

    Truncated or corrupted known messages are categorized as 'damaged' and take their shape from the template prefix.
    """
    text = F.col("text")
    prefixes = [template.partition(" - ")[0] for template in TEMPLATES.values()]
    damaged_shape = F.coalesce(
        *(
            F.when(
                text.startswith(prefix) | F.lit(prefix).startswith(text),
                f"{prefix} {WILDCARD}",
            )
            for prefix in prefixes
        )
    )
    category = (
        F.when(text == "", "blank")
        .when(damaged_shape.isNotNull(), "damaged")
        .when(extract_log_level().isNull(), "continuation")
        .otherwise("message")
    )
    shape = F.when(F.col("category") == "damaged", damaged_shape).otherwise(
        F.regexp_replace(text, _VARIABLE_PATTERN, WILDCARD)
    )
    normalized = lines.withColumn(
        "text", F.trim(F.regexp_replace("line_text", r"\s+", " "))
    )
    return normalized.withColumn("category", category).withColumn("shape", shape)


def _generalize_shapes(shapes: DataFrame) -> DataFrame:
    """Replace the parameter tokens in each distinct shape with wildcards, ignoring how often the shape was logged.

    A token is a parameter if at least ``MIN_VARIANTS`` shapes differ only in that token. To detect parameters that
    vary together, it also qualifies if the shape's median token support is at least ``MIN_VARIANTS`` times its own.
    """
    token_key = ["length", "position", "word"]
    tokens = (
        shapes.withColumn("words", F.split("shape", " "))
        .withColumn(
            "whole",
            F.expr(
                "reduce(transform(words, (word, at) -> xxhash64(word, at)), 0L, (a, b) -> a ^ b)"
            ),
        )
        .selectExpr(
            "shape_id",
            "category",
            "whole",
            "size(words) AS length",
            "posexplode(words) AS (position, word)",
        )
        .withColumn("other_words", F.expr("whole ^ xxhash64(word, position)"))
    )
    token_support = tokens.groupBy(*token_key).agg(F.count("*").alias("support"))
    variant_counts = tokens.groupBy("other_words").agg(F.count("*").alias("variants"))
    is_parameter = (
        f"(one.variants >= {MIN_VARIANTS} OR one.support * {MIN_VARIANTS} <= typical)"
    )
    masked_tokens = f"transform(words, one -> if({is_parameter} AND category != 'damaged', '{WILDCARD}', one.word))"
    return (
        join_per_key(
            join_per_key(tokens, token_support, token_key),
            variant_counts,
            ["other_words"],
        )
        .groupBy("shape_id", "category")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, word, support, variants))) AS words"
            )
        )
        .transform(
            with_costly_column,
            "typical",
            F.expr("sort_array(words.support)[int((size(words) - 1) / 2)]"),
        )
        .selectExpr("shape_id", f"array_join({masked_tokens}, ' ') AS pattern")
    )


def mine_log_patterns(
    lines: DataFrame, min_lines: int = MIN_LINES, new_within_days: int = NEW_WITHIN_DAYS
) -> DataFrame:
    """Group all unrecognized lines by pattern, with a line count, first and last timestamps, and an example.

    ``is_recurring`` flags patterns with at least ``min_lines`` lines. ``is_new`` flags recurring patterns
    first seen within the last ``new_within_days`` days of the logs.
    """
    unmatched_lines = lines.filter(classify_line() == OTHER).distinct()
    shapes = materialize(
        _with_shape(unmatched_lines)
        .groupBy("category", "shape")
        .agg(
            F.count("*").alias("lines"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("line_text").alias("example"),
        )
        .withColumn("shape_id", F.monotonically_increasing_id())
    )
    log_end = lines.agg(F.max("logged_at")).scalar()
    return (
        shapes.join(_generalize_shapes(shapes), "shape_id")
        .groupBy("category", "pattern")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
        .withColumn("is_recurring", F.col("lines") >= min_lines)
        .withColumn("log_end", log_end)
        .withColumn(
            "is_new",
            F.expr(
                f"is_recurring AND first_seen > log_end - INTERVAL {24 * new_within_days} HOURS"
            ),
        )
        .drop("log_end")
    )


def learn_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns from intake log lines that the parser does not recognize, and flag the new ones."""
    return mine_log_patterns(read_table(spark, data_dir, "intake_logs"))
