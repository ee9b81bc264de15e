"""Tests for exact deduplication within a table and across incremental loads."""

from pathlib import Path

import pyarrow.parquet as pq

from ordermill.llm.digest_index import DigestIndex, drop_exact_duplicates
from ordermill.llm.documents import filter_documents
from ordermill.llm.queries import exact_duplicates
from ordermill.session import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    run_reference_sql,
    stored,
)
from tests.support import sample_data_dir


def index_documents(index, docs_df):
    return to_multiset(index.add(docs_df).select("doc_id", "keep_id", "kept"))


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        "exact_duplicates", stored("documents", "doc_id", "text")
    )
    assert to_multiset(exact_duplicates(spark, sample_data_dir())) == expected


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    decisions_df = DigestIndex(spark, str(tmp_path)).add(
        documents(spark, EDGE_CASE_ROWS)
    )
    actual_df = decisions_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest))"
    )
    assert to_multiset(actual_df) == run_reference_sql(
        "exact_duplicates", EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_by_longest_text_then_lowest_id(spark, tmp_path):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (None, "a\tb"),
        (4, "a b"),
        (5, "AB"),
        (5, "AB"),
        (None, "z"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex(spark, str(tmp_path)))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, "a\nb"), (4, "a b"), (5, "AB"), (None, "z")]
    )


def test_index_persists_across_sessions_and_loads_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    assert index_documents(
        DigestIndex(spark, index_dir, buckets=3), documents(spark, [])
    ) == to_multiset([])
    DigestIndex(spark, index_dir).add(documents(spark, [(5, "old")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, index_dir, buckets=7)
    for _ in range(2):
        assert index_documents(
            index, documents(spark, [(1, "o l d"), (2, "new")])
        ) == to_multiset([(1, 5, False), (2, 2, True)])
        assert to_multiset(index.entries().select("keep_id")) == to_multiset(
            [(2,), (5,)]
        )
    assert index.buckets == 3


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(documents(spark, [(doc_id, str(doc_id)) for doc_id in range(60)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(tmp_path).rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_filter_documents_shuffles_text_once(spark, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    retained_keys_df = spark.createDataFrame(
        [(1, 2)], "doc_id bigint, text_hash bigint"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filter_documents(docs_df, retained_keys_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
