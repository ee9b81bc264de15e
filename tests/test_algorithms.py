"""Test distributed prefix scans, pair counts and graph algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.operators.graphs import connected_components, pagerank
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.ordered import (
    interpolated,
    nearest_rank,
    with_position_blocks,
    with_range_blocks,
    build_cumulative_histogram,
    with_preceding_aggregates,
    with_rank,
)
from ordermill.operators.overlaps import (
    count_shared_baskets,
    find_similar_pairs,
    explode_pairs_distributed,
)
from ordermill.reports.quality import resubmitted_orders
from tests.support import archived, collect_sorted_values, write_tables


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


@pytest.mark.parametrize("cut", ["by position", "by range"])
def test_running_aggregates_carry_across_blocks(spark, cut):
    rng = random.Random(1)
    positions = rng.sample(range(-400, 400), 300)
    rows = sorted(
        (rng.choice("aaab"), position, rng.choice([None, *range(-3, 9)]))
        for position in positions
    )
    df = table(spark, "team place value", rows)
    blocks_df = (
        with_position_blocks(df, "place", 7)
        if cut == "by position"
        else with_range_blocks(df, ["team", "place"])
    )
    aggregated_df = with_preceding_aggregates(
        blocks_df,
        ["team"],
        ["place"],
        sums={"so_far": "value"},
        maxima={"best": "value"},
        totals={"whole": "value"},
    )

    def compute_expected_row(team, position):
        team_values = {
            row_position: value
            for row_team, row_position, value in rows
            if row_team == team and value is not None
        }
        preceding_values = [
            value
            for row_position, value in team_values.items()
            if row_position < position
        ]
        return (
            team,
            position,
            sum(preceding_values),
            max(preceding_values, default=None),
            sum(team_values.values()),
        )

    assert blocks_df.select("block").distinct().count() > 2
    assert collect_sorted_values(
        aggregated_df, "team", "place", "so_far", "best", "whole"
    ) == [compute_expected_row(*row[:2]) for row in rows]


def test_ranks_have_no_gaps_when_most_values_tie(spark):
    rows = [(i % 10 == 0, f"{i * 37 % 200:03}") for i in range(200)]
    ranked_df = with_rank(
        table(spark, "wins name", rows), [F.desc("wins"), "name"], "rank"
    )
    expected = sorted(rows, key=lambda row: (not row[0], row[1]))
    assert collect_sorted_values(ranked_df, "rank", "name") == [
        (rank, name) for rank, (_, name) in enumerate(expected, start=1)
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([5, rng.randrange(10**7)]) for _ in range(size)]
        for size in (1, 2, 20, 101)
    }
    df = table(
        spark,
        "size value",
        [(size, value) for size, values in groups.items() for value in values],
    )
    percentiles = [1, 25, 50, 95, 100]
    quantiles_df = (
        build_cumulative_histogram(df, ["size"], "value")
        .groupBy("size")
        .agg(
            *(
                F.array(
                    *(quantile_fn("value", percentile) for percentile in percentiles)
                )
                for quantile_fn in (nearest_rank, interpolated)
            ),
        )
    )
    for size, nearest_rank_values, interpolated_values in quantiles_df.collect():
        assert nearest_rank_values == list(
            np.percentile(groups[size], percentiles, method="inverted_cdf")
        )
        assert interpolated_values == pytest.approx(
            np.percentile(groups[size], percentiles)
        )


def test_burst_of_identical_orders_forms_one_resubmission_chain(spark, tmp_path):
    order_ids = [f"ORD-{i:04}" for i in range(500)]
    rows = [archived(i, order_id=order_id) for i, order_id in enumerate(order_ids)]
    resubmitted_df = resubmitted_orders(
        spark, write_tables(tmp_path, order_archive=rows)
    )
    expected = [
        (order_id, previous_id, order_ids[0])
        for previous_id, order_id in zip(order_ids, order_ids[1:])
    ]
    assert (
        collect_sorted_values(
            resubmitted_df, "order_id", "previous_order_id", "first_order_id"
        )
        == expected
    )


def random_baskets(
    seed: int, sizes: list[int], products: int
) -> list[tuple[str, list[str]]]:
    rng = random.Random(seed)
    product_ids = ["", *(f"P{i}" for i in range(1, products))]
    return [
        (f"B{i}", sorted(rng.sample(product_ids, size))) for i, size in enumerate(sizes)
    ]


@pytest.mark.parametrize("min_shared", [1, 2, 3, 6])
def test_pair_counts_are_exact_with_large_baskets(spark, min_shared):
    rows = random_baskets(
        min_shared, [1, 2, 3, 4] * 15 + [5, 9, 17, 17, 25, 30], products=30
    )
    pair_counts = Counter(
        pair for _, products in rows for pair in combinations(products, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )

    baskets_df = table(spark, "basket_id product_ids", rows)
    assert (
        collect_sorted_values(
            count_shared_baskets(baskets_df, min_shared, wide=4),
            "product_a",
            "product_b",
            "shared",
        )
        == expected
    )


@pytest.mark.parametrize("least", [0.25, 0.5])
def test_similar_pairs_are_complete_and_exact_with_large_baskets(spark, least):
    rows = random_baskets(9, [1, 2, 3, 4] * 15 + [5, 9, 17, 17, 25, 30], products=30)
    basket_items = [
        (basket_id, product_id)
        for basket_id, products in rows
        for product_id in products
    ]
    product_counts = Counter(product_id for _, product_id in basket_items)
    pair_counts = Counter(
        pair for _, products in rows for pair in combinations(products, 2)
    )
    scored_pairs = (
        (a, b, overlap, overlap / (product_counts[a] + product_counts[b] - overlap))
        for (a, b), overlap in pair_counts.items()
    )
    expected = sorted(pair for pair in scored_pairs if pair[-1] >= least)

    similar_pairs_df = find_similar_pairs(
        table(spark, "basket_id product_id", basket_items), least, wide=4
    )
    assert expected and sorted(map(tuple, similar_pairs_df.collect())) == expected


def test_pair_generation_for_large_basket_is_split_across_tasks(spark):
    rows = random_baskets(1, [3, 4, 41], products=50)
    pairs_df = explode_pairs_distributed(
        table(spark, "basket_id product_ids", rows), wide=4
    ).withColumn("task", F.spark_partition_id())
    expected = sorted(
        (basket_id, *pair)
        for basket_id, products in rows
        for pair in combinations(products, 2)
    )
    assert (
        collect_sorted_values(pairs_df, "basket_id", "product_a", "product_b")
        == expected
    )
    assert (
        len(set(collect_sorted_values(pairs_df.filter("basket_id = 'B2'"), "task"))) > 1
    )


def test_full_catalogue_basket_is_counted_without_enumerating_all_pairs(spark):
    catalogue = sorted(f"P{i}" for i in range(100_000))
    baskets_df = table(
        spark,
        "basket_id product_ids",
        [("all", catalogue), ("again", catalogue), ("few", ["P1", "P7"])],
    )
    assert collect_sorted_values(
        count_shared_baskets(baskets_df, 3), "product_a", "product_b", "shared"
    ) == [("P1", "P7", 3)]


def test_finds_frequent_itemsets_of_all_sizes_with_very_large_basket(spark):
    rows = random_baskets(4, [1, 2, 3, 5, 7] * 8 + [9, 10], products=10)
    support_counts = Counter(
        itemset
        for _, products in rows
        for size in range(2, 11)
        for itemset in combinations(products, size)
    )
    expected = sorted(
        (list(itemset), support)
        for itemset, support in support_counts.items()
        if support >= 4
    )
    assert max(len(itemset) for itemset, _ in expected) >= 6
    rows[-1][1].extend(sorted(f"RARE{i}" for i in range(50_000)))
    assert (
        collect_sorted_values(
            find_frequent_itemsets(table(spark, "basket_id product_ids", rows), 4),
            "products",
            "baskets",
        )
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = [f"N{i:03}" for i in range(300)]
    random.Random(5).shuffle(nodes)
    bounds = list(accumulate([0, 200, 60, 38, 2]))
    chain, star, cycle, pair = (
        nodes[start:end] for start, end in zip(bounds, bounds[1:])
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in sorted(component)[1:]
    )
    assert (
        collect_sorted_values(
            connected_components(table(spark, "one other", edges)), "node", "root"
        )
        == expected
    )


def exact_pagerank(edges) -> dict[str, tuple[int, float]]:
    """Return each node's degree and exact PageRank score, computed by solving the linear system."""
    weights = defaultdict(dict)
    for src, dst, weight in edges:
        weights[src][dst] = weights[dst][src] = weight
    adjacency = np.array(
        [[weights[row].get(column, 0) for column in weights] for row in weights],
        dtype=float,
    )
    node_count = len(weights)
    scores = np.linalg.solve(
        np.eye(node_count) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(node_count, 0.15 / node_count),
    )
    return {node: (len(weights[node]), score) for node, score in zip(weights, scores)}


def assert_pagerank(ranks_df, edges) -> None:
    expected = exact_pagerank(edges)
    actual = {node: (degree, score) for node, degree, score in ranks_df.collect()}
    assert actual == {
        node: (degree, pytest.approx(score, rel=1e-3))
        for node, (degree, score) in expected.items()
    }


def test_pagerank_converges_on_worst_case_graphs(spark):
    star = [("hub", f"leaf{i}", 1 + 999 * (i == 0)) for i in range(200)]
    path = [(f"step{i}", f"step{i + 1}", 2**i) for i in range(20)]
    edges = [*star, *path, ("", "alone", 2)]
    assert_pagerank(pagerank(table(spark, "one other weight", edges)), edges)
