"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. New data is repartitioned to match the buckets
and sort-merge joined against it, so the index itself is never shuffled, regardless of its size. Texts are
hashed map-side, and only digests are shuffled.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.documents import select_id_and_text, filter_documents, text_hash
from ordermill.llm.tasks import materialize_and_clean_shuffle
from ordermill.sources import folders

_LAYOUT_PREFIX = "buckets-"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text with ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """Persistent index mapping each distinct text's ``digest`` to the ``keep_id`` of its retained document.

    ``buckets`` defaults to the session's shuffle partition count and only applies when creating the index.
    An existing index keeps its bucket count and can be opened from any session. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        layout_dirs = [
            name
            for name in folders.entries(spark, folder)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(
            layout_dirs[0].removeprefix(_LAYOUT_PREFIX)
            if layout_dirs
            else requested_buckets
        )
        self._spark = spark
        location = folders.make_folder(
            spark, f"{folder}/{_LAYOUT_PREFIX}{self.buckets}"
        )
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a bucketed sort-merge anti-join."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` within the batch and against the index, and append new digests to the index.

        Texts are duplicates if they match ignoring ASCII whitespace; null is treated as empty. Texts already
        in the index keep their ``keep_id``. Among new duplicates the longest is retained, with ties broken by
        lowest ``doc_id`` (nulls last). Only one copy of identical rows is retained. The operation is
        idempotent: retrying with the same documents appends no duplicate entries and returns the same result.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs``
        with the same digest), ``kept``, ``digest`` and ``text_hash``.
        """
        hashed_docs = materialize_and_clean_shuffle(
            select_id_and_text(docs).select(
                "doc_id",
                text_digest("text").alias("digest"),
                text_hash(),
                F.length("text").alias("length"),
                F.monotonically_increasing_id().alias("row_id"),
            )
        )
        best_row = F.expr(
            "min(struct(-length, doc_id IS NULL, doc_id, row_id)) AS best"
        )
        groups = materialize_and_clean_shuffle(
            hashed_docs.groupBy("digest").agg(
                best_row, F.count("*").alias("group_size")
            )
        )
        self.unseen(
            groups.selectExpr("digest", "best.doc_id AS keep_id")
        ).write.insertInto(self._table)
        # Materialize so the join below has a plain shuffle on both sides and skewed digests can be split.
        groups = materialize_and_clean_shuffle(self._merge(groups, "inner"))
        is_kept = F.expr("row_id = best.row_id AND doc_id <=> keep_id AS kept")
        return hashed_docs.join(groups, "digest").select(
            "doc_id", "keep_id", "group_size", is_kept, "digest", "text_hash"
        )

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the documents retained by ``index.add``, preserving all columns."""
    return filter_documents(docs, index.add(docs).filter("kept"))
