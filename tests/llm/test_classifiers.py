"""Tests for language identification and toxicity scoring on held-out documents and edge cases."""

import random
import zlib
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm.language import identify_languages, train_dictionaries
from ordermill.llm.queries import predicted_languages, toxicity_scores
from ordermill.llm.toxicity import LocalModel, train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    stored,
)
from tests.support import sample_data_dir

ALPHABETS = {"aa": "aeln", "oo": "oukt"}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (doc_id, random_text(doc_id, 100, ALPHABETS["oo" if doc_id % 3 else "aa"]))
        for doc_id in range(90)
    ]
    lang = F.expr(
        "CASE WHEN doc_id < 3 THEN NULL WHEN doc_id % 3 = 0 THEN 'aa' ELSE 'oo' END"
    )
    return train_dictionaries(
        documents(spark, [*rows, (90, None)]).withColumn("lang", lang), 20, 400
    )


@pytest.fixture(scope="module")
def training(spark):
    # Words with the stem "grobnar" are synthetic toxic terms. One toxic text is heavily duplicated.
    texts = [
        random_text(seed, 60, "aelnst")
        + f" grobnar{random_text(seed, 1)}" * (seed % 8 == 0)
        for seed in range(160)
    ]
    texts += [texts[0]] * 60
    label_rows = [
        (doc_id, int("grobnar" in text)) for doc_id, text in enumerate(texts)
    ] + [(0, 0), (1, None), (None, 1)]
    return documents(spark, list(enumerate(texts))), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_dictionaries_have_equal_bounded_size_and_are_ordered_by_frequency(
    dictionaries,
):
    assert list(dictionaries) == ["oo", "aa"]
    assert len(dictionaries["aa"]) == len(dictionaries["oo"]) <= 20 * 401


def test_language_identification_uses_full_text_and_rejects_low_margins(
    spark, dictionaries
):
    aa, oo = (random_text(999, 2_000, alphabet) for alphabet in ALPHABETS.values())
    texts = [
        aa.upper(),
        f"{aa} {oo} {oo[::-1]}",
        random_text(1, 50, "жщюя"),
        "123 !",
        "",
        None,
    ]
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    assert [
        (row.language, row.closest, round(row.score, 1))
        for row in sorted(predictions_df.collect())
    ] == [
        ("aa", "aa", 1),
        ("oo", "oo", 1),
        ("und", "oo", 0.5),
        *[("und", "und", 0)] * 3,
    ]


def test_edge_case_rows_get_valid_language_and_toxicity_scores(
    spark, dictionaries, model
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    single_language = {"aa": dictionaries["aa"][:3]}
    language_dfs = [
        identify_languages(docs_df, candidates)
        for candidates in (dictionaries, single_language)
    ]
    for result_df in (*language_dfs, score_toxicity(docs_df, model)):
        assert to_multiset(
            result_df.filter("score BETWEEN 0 AND 1").select("doc_id")
        ) == to_multiset(row[:1] for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "only one class")]])
def test_insufficient_training_data_predicts_undetermined_and_non_toxic(spark, rows):
    train_df = documents(spark, rows)
    docs_df = documents(spark, [(7, "any text"), (8, None)])
    unlabelled_df = train_df.withColumn("lang", F.lit(None))
    assert to_multiset(
        identify_languages(docs_df, train_dictionaries(unlabelled_df)).select(
            "language"
        )
    ) == to_multiset([("und",)] * 2)
    untrained_model = train_toxicity_model(train_df, labels(spark, [(1, 1), (2, 0)]))
    for model_variant in (untrained_model, replace(untrained_model, local=None)):
        assert score_toxicity(docs_df, model_variant).filter("score < 0.5").count() == 2


def test_next_byte_probabilities_sum_to_one_for_both_classes(model):
    for local_model in (LocalModel.collect(model.ngrams), model.local):
        for context in (b"   gro", b"grobna", b"  aeln", b"      ", b"\xff?????"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert local_model.probabilities(ngrams).sum(axis=0) == pytest.approx(
                [1, 1]
            )


def test_broadcast_and_join_scoring_match_full_model_log_ratios(spark, training, model):
    join_model = train_toxicity_model(*training, max_broadcast_bytes=0)
    assert model.local and not join_model.local
    assert (join_model.ordinary_mean, join_model.toxic_mean) == pytest.approx(
        (model.ordinary_mean, model.toxic_mean)
    )

    rows = [
        *EDGE_CASE_ROWS,
        *((seed % 9, random_text(seed, 200, "grobnael")) for seed in range(20)),
    ]
    rows += [(None, "Grobnarish, ungrobnar grobnar grobnar!")] * 2
    ratios = (
        LocalModel.collect(model.ngrams)
        .log_ratios(pa.array([text or "" for _, text in rows]))
        .to_pylist()
    )
    expected = to_multiset(
        (doc_id, ratio and round(ratio, 10)) for (doc_id, _), ratio in zip(rows, ratios)
    )
    for model_variant in (model, join_model):
        scores = score_toxicity(documents(spark, rows), model_variant).collect()
        assert (
            to_multiset(
                (doc_id, ratio and round(ratio, 10)) for doc_id, ratio, _ in scores
            )
            == expected
        )


def test_toxicity_generalizes_to_unseen_word_forms_without_overfitting_duplicates(
    spark, model
):
    unseen_text = random_text(999, 60, "aelnst")
    texts = [
        f"{unseen_text} GROBNARISH!",
        unseen_text,
        random_text(0, 50, "aelnst"),
        random_text(5, 60, "жщюя"),
        None,
    ]
    scores = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True, False, False, False, False]


def test_detects_rare_toxic_term_among_a_million_more_frequent_ngrams(spark):
    # Both toxic terms are synthetic. "grobnar" occurs in six texts; all other words occur in about eleven or more.
    rng = random.Random(1)
    words = random_text(1, 100_000).split()
    texts = [
        " ".join(batch)
        for _ in range(11)
        for batch in batched(rng.sample(words, len(words)), 100)
    ]
    toxic_terms = [""] * 10_000 + ["zulvick"] * 994 + ["grobnar"] * 6
    texts = [f"{text} {term}" for text, term in zip(texts, toxic_terms)]
    label_rows = [(doc_id, int(term != "")) for doc_id, term in enumerate(toxic_terms)]
    large_model = train_toxicity_model(
        documents(spark, list(enumerate(texts))), labels(spark, label_rows)
    )

    # Use a text long enough that the toxic term's prefix, which frequent words share, cannot trigger detection alone.
    unseen_text = " ".join(rng.sample(words, 500))
    scores = sorted(
        score_toxicity(
            documents(spark, [(0, f"{unseen_text} grobnar"), (1, unseen_text)]),
            large_model,
        ).collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True, False]
    assert large_model.ngrams.count() > 1_000_000


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, tmp_path
):
    for name, column, wrong_label in [
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ]:
        table = pq.read_table(f"{sample_data_dir()}/{name}.parquet")
        rows = [
            row | {column: wrong_label} if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{name}.parquet"
        )

    lang_labels = dict(stored("documents", "doc_id", "lang"))
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_held_out(doc_id) for doc_id in lang_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == lang_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )

    toxic_labels = dict(stored("labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, str(tmp_path)).collect()
    confusion = to_multiset(
        (toxic_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in toxic_labels
    )
    assert len(scores) == len(lang_labels)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )
