"""Strict JSON parsing, evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once.

    Predicate pushdown copies a projection's expressions into the filters that reference them.
    Wrapping the expression in a generator prevents this.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_json_object(
    rows: DataFrame, name: str, text: Column, sql_type: str
) -> DataFrame:
    """Parse ``text`` into the struct or map column ``name``, which is null unless it is exactly one JSON object.

    Duplicate keys keep their last value. Spark's parser ignores anything after the first value, so
    the text is parsed as the array ``[text, checksum of text]``: the checksum is the second element
    only if the text has no trailing content.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.expr(
        "try_parse_json(concat('[', json_text, ',', xxhash64(json_text), ']'))"
    )
    is_single_value = (
        "try_variant_get(json_frame, '$[1]', 'BIGINT') = xxhash64(json_text)"
    )
    return (
        with_costly_column(
            rows.withColumn("json_text", text), "json_frame", wrapped_json
        )
        .withColumn(
            name,
            F.expr(
                f"if({is_single_value}, try_variant_get(json_frame, '$[0]', '{sql_type}'), NULL)"
            ),
        )
        .drop("json_text", "json_frame")
    )
