"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import corpus_pipeline
from ordermill.llm.documents import CORPUS_SCHEMAS
from ordermill.llm.tasks import materialize_and_clean_shuffle
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.llm.test_tokens import assert_chunks_cover_documents


def test_each_stage_transforms_documents_and_preserves_schema(spark):
    clean_text = random_text(2, 300)
    other_text = random_text(3, 300)
    text_with_secret = f"{random_text(4, 80)} token = 'madeUpForTheTest'"
    rows = [
        *EDGE_CASE_ROWS,
        (20, clean_text),
        (21, clean_text.replace(" ", "  ")),
        (22, other_text),
        (22, other_text),
        (23, f"{other_text} more"),
    ]
    rows += [(24, text_with_secret), (25, f"{random_text(5, 30)}\n" * 5)]
    docs_df = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            sorted(
                row.doc_id for row in docs_df.filter("n_chars = length(text)").collect()
            )
        )
    assert doc_ids_by_stage == [
        [11, 20, 21, 22, 22, 23, 24],
        [11, 21, 22, 23, 24],
        [11, 21, 22, 24],
        [11, 21, 22, 24],
    ]

    expected_texts = dict(rows) | {
        24: text_with_secret.replace("madeUpForTheTest", "[SECRET]")
    }
    chunks_df = materialize_and_clean_shuffle(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    )
    assert chunks_df.filter("crc32(ids) != ids_crc32").isEmpty()
    assert_chunks_cover_documents(
        chunks_df.drop("ids"),
        [(doc_id, expected_texts[doc_id]) for doc_id in doc_ids_by_stage[-1]],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], CORPUS_SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
