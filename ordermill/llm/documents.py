"""Corpus table schemas and document helpers shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.sources.folders import total_bytes
from ordermill.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Spark's minimum input split size. This much text takes a task seconds to process.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it exceeds one split but is too small for the scan to use all cores."""
    path = table_path(data_dir, table_name)
    df = spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        _MIN_SPLIT_BYTES < total_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, df.columns[0]) if needs_repartition else df


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols``, to avoid column name collisions in operators."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash the sanitized text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(sanitize_text()).alias("text_hash")


def filter_documents(docs: DataFrame, retained_docs: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``retained_docs`` on ``doc_id`` and ``text_hash``, keeping one full row per key."""
    join_key = f"key_{uuid.uuid4().hex}"
    # Use a string key: a struct would be cast for the join, forcing a second shuffle of the texts to deduplicate.
    keyed_docs = docs.withColumn(
        join_key, F.concat_ws(":", text_hash(), F.col("doc_id").cast("bigint"))
    )
    retained_keys = retained_docs.select(
        F.concat_ws(":", "text_hash", "doc_id").alias(join_key)
    )
    return (
        keyed_docs.join(retained_keys, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def with_start_offset(totals: DataFrame, order_col: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``n_tokens``. Intended for tables with one row per partition."""
    return totals.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy(order_col)) - F.col("n_tokens")
    )
