"""Tests that the number of candidates aggregated per task stays bounded as order volume grows."""

import random
import re

import pytest

from ordermill.models import recommendations as model
from ordermill.session import configured
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def orders(spark):
    """Build skewed orders: one product appears in all of them, and one customer places a third of them."""
    rng = random.Random(2)
    product_ids = [f"P{i}" for i in range(40)]
    rows = [
        (
            f"ORD-{i}",
            f"C{i}" if i % 3 else "GUEST",
            ["BAG", *rng.sample(product_ids, 3)],
        )
        for i in range(300)
    ]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, product_ids array<string>"
    )


@pytest.fixture(scope="module")
def expected(orders):
    return collect_rows(model.generate_recommendations(orders))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_partition_count_scales_with_candidate_count(
    spark, orders, expected, broadcast_bytes, monkeypatch, capsys
):
    monkeypatch.setattr(model, "CANDIDATES_PER_TASK", 200)
    monkeypatch.setattr(model, "BLOCK_WIDTH", 7)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        recommendations_df = model.generate_recommendations(orders)
        recommendations_df.explain()
        assert_same_rows(collect_rows(recommendations_df), expected)

    implied_partitions, popular_partitions, purchase_partitions = map(
        int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    )
    # 300 orders yield 1,200 purchases. 200 customers need the 14 most popular products, and GUEST needs at most 51.
    assert (popular_partitions, purchase_partitions) == (15, 6)
    assert implied_partitions > popular_partitions
