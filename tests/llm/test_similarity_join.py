"""Tests for the grouped prefix-filter similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ordermill.llm.queries import near_duplicate_components
from ordermill.llm.similarity_join import ShingleJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    run_reference_sql,
    stored,
)
from tests.support import sample_data_dir


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= min_jaccard * len(left | right)
    ]


def brute_force_components(rows, width: int, threshold: float):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in brute_force_similar_pairs(shingle_sets, threshold):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return to_multiset(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate documents by applying small edits to earlier ones. Many share a boilerplate suffix."""
    rng = random.Random(seed)
    word_lists = [
        random_text(i, size).split()
        for i, size in enumerate([2, 4, 9, 12, 30, 60, 60, 150])
    ]
    while len(word_lists) < 220:
        words = list(rng.choice(word_lists))
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[start : start + rng.randint(0, 2)] = rng.choices(
            ["the", "The", "of", f"new{len(word_lists)}"], k=start % 3
        )
        word_lists.append(words)
    texts = [
        " ".join(words) + f" {random_text(99, 40)}" * (i % 3 == 0)
        for i, words in enumerate(word_lists)
    ]
    return list(zip(rng.sample(range(1_000), len(texts)), texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_edges_and_components_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(width)
    join = ShingleJoin(documents(spark, rows), width, threshold)
    components_df = join.components().select("doc_id", "n_shingles", "component_id")
    assert to_multiset(components_df) == brute_force_components(rows, width, threshold)

    set_ids = dict(join.members.select("doc_id", "set_id").collect())
    edges = brute_force_similar_pairs(
        [shingles(text, width) for _, text in rows], threshold
    )
    pairs = {tuple(sorted(set_ids[rows[node][0]] for node in edge)) for edge in edges}
    assert to_multiset(join.links().select("one", "other")) == to_multiset(
        pair for pair in pairs if pair[0] != pair[1]
    )
    degrees = Counter(node for edge in edges for node in edge)
    assert to_multiset(join.link_counts()) == to_multiset(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *EDGE_CASE_ROWS,
            (60, "ONE"),
            (61, "É"),
            (62, "é"),
            (63, random_text(1, 39_000)),
        ],
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    components_df = ShingleJoin(documents(spark, rows), 3, 0.9).components()
    assert to_multiset(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == brute_force_components(rows, 3, 0.9)


def test_deduplicates_transitive_matches_at_exact_threshold(spark):
    transitive_matches = [
        (9, random_text(1, 104)),
        (5, random_text(1, 84)),
        (7, random_text(1, 68)),
        (5, random_text(1, 84)),
    ]
    unmatched_rows = [(2, random_text(1, 55)), (3, None), (4, ""), (None, "no id")]
    docs_df = documents(spark, transitive_matches + unmatched_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [transitive_matches[1], *unmatched_rows]
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    words = random_text(1, 200).split()
    pair_counts = []
    original_verify = ShingleJoin._verify

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(ShingleJoin, "_verify", count_and_verify)
    variants = (
        [*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]] for i in range(3_000)
    )
    rows = list(enumerate(map(" ".join, variants)))
    rows += [
        (3_000 + i, f"{random_text(2, 80)} {random_text(i + 3, 40)}")
        for i in range(1_000)
    ]
    components_df = ShingleJoin(documents(spark, rows)).components()
    assert to_multiset(components_df.select("doc_id", "component_id")) == to_multiset(
        (doc_id, doc_id * (doc_id >= 3_000)) for doc_id, _ in rows
    )
    assert sum(pair_counts) < 5 * 3_000


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        "near_duplicate_components", stored("documents", "doc_id", "text")
    )
    assert to_multiset(near_duplicate_components(spark, sample_data_dir())) == expected
