"""Tests for basket reports on orders with too many products to enumerate every pair."""

import random

import pytest

from ordermill.operators.overlaps import WIDE_BASKET_THRESHOLD
from ordermill.reports.baskets import (
    frequent_product_sets,
    product_groups,
    product_pairs,
)
from tests.support import (
    archived,
    assert_same_rows,
    item,
    collect_rows,
    reference_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write an archive with many small baskets and five wide ones that overlap them and each other."""
    rng = random.Random(6)
    product_ids = [f"P{i}" for i in range(3 * WIDE_BASKET_THRESHOLD)]
    baskets = [
        rng.sample(product_ids[start : start + 5], 3)
        for start in rng.choices(range(0, 60, 4), k=600)
    ]
    baskets += [
        rng.sample(product_ids, WIDE_BASKET_THRESHOLD + extra)
        for extra in (0, 1, 1, 200, WIDE_BASKET_THRESHOLD + 1)
    ]
    rows = [
        archived(
            i,
            order_id=f"ORD-{i}",
            customer_id=f"C{i % 400}",
            items=[item(product_id=product_id) for product_id in basket],
        )
        for i, basket in enumerate(baskets)
    ]
    return write_tables(tmp_path_factory.mktemp("wide"), order_archive=rows)


@pytest.mark.parametrize(
    "query", [product_pairs, product_groups, frequent_product_sets]
)
def test_wide_basket_results_match_reference_sql(spark, wide_dir, query):
    expected = reference_sql_rows(query.__name__, wide_dir)
    assert expected
    assert_same_rows(collect_rows(query(spark, wide_dir)), expected)
