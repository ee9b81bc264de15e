"""Tests for suffix arrays and repetition filters against brute-force reference implementations."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.queries import repetition_quality
from ordermill.llm.repetition import drop_repetitive, evaluate_repetition
from ordermill.llm.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    stored,
)
from tests.support import sample_data_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "covered_fraction",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_words_in_repeated_ngrams(words: list[str], n: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(n))))
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


def reference_metrics(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    num_repeated_words = count_words_in_repeated_ngrams(words, 3)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
        count_words_in_repeated_ngrams(words, 10) / max(len(words), 1),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(values):
    values = [*values, 9]
    suffix_array = sorted(range(len(values)), key=lambda start: values[start:])
    assert build_suffix_array(np.array(values)).tolist() == suffix_array
    lcp = [0] + [
        len(commonprefix([values[a:], values[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(values), np.array(suffix_array)).tolist() == lcp

    spans = {
        (a, a + len(commonprefix([values[a:], values[b:]])))
        for a in suffix_array
        for b in suffix_array
        if a != b
    }
    maximal_spans = [
        (a, b)
        for a, b in sorted(spans)
        if b - a >= 2 and sum(c <= a and b <= d for c, d in spans) == 1
    ]
    assert list(zip(*find_maximal_repeats(np.array(values), 2))) == maximal_spans


def test_edge_case_metrics_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "a a a a"),
        (51, "x #\n \n \nx #\nx #\r\n<b>"),
        (52, "la " * 100_000),
    ]
    expected = to_multiset(reference_metrics(*row) for row in rows)
    assert (
        to_multiset(
            evaluate_repetition(documents(spark, rows)).select(
                "doc_id", *METRIC_COLUMNS
            )
        )
        == expected
    )
    assert (
        evaluate_repetition(documents(spark, [])).count()
        == drop_repetitive(documents(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force_and_keeps_clean_documents(spark):
    results = repetition_quality(spark, sample_data_dir()).collect()
    expected = to_multiset(
        reference_metrics(*row) for row in stored("documents", "doc_id", "text")
    )
    assert (
        to_multiset(
            [row[name] for name in ("doc_id", *METRIC_COLUMNS)] for row in results
        )
        == expected
    )
    quality_labels = dict(stored("labels", "doc_id", "quality"))
    assert all(
        row.kept
        for row in results
        if quality_labels.get(row.doc_id) == 1 and not row.base_failed
    )


def test_covered_fraction_and_longest_repeat_thresholds_apply_independently(spark):
    def make_text_with_repeat(num_repeated: int, num_filler: int) -> str:
        return f"{random_text(1, num_repeated)} {random_text(2, num_filler)} {random_text(1, num_repeated)}"

    texts = [
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
        make_text_with_repeat(200, 2_000),
        make_text_with_repeat(201, 2_000),
        None,
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])], partitions=1)
    assert to_multiset(
        evaluate_repetition(docs_df).select(
            "doc_id", "base_failed", "longest_repeat", "kept"
        )
    ) == to_multiset(
        [(0, False, 15, True)] * 2
        + [
            (1, False, 15, False),
            (2, False, 200, True),
            (3, False, 201, False),
            (4, True, 0, False),
        ]
    )
    assert to_multiset(drop_repetitive(docs_df)) == to_multiset(
        docs_df.filter("doc_id IN (0, 2)")
    )
