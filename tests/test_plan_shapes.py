"""Tests for the physical plan properties required to run at scale."""

import re
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill.operators.events import valid_events
from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.operators.orders import aggregate_order_products, extract_topic_orders
from ordermill.reports.star import dim_date
from ordermill.session import CHECKPOINT_SETTING, configured, materialize, shared_folder
from ordermill.sources.datasets import read_orders
from ordermill.sources.tables import read_table
from ordermill.sources.topic import open_stored_topic
from tests.support import archived, item, collect_sorted_values, write_tables

LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


def capture_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_orders_are_deduplicated_before_shuffle_and_unused_columns_are_pruned(
    spark, shop_dir, capsys
):
    operators = re.findall(
        r"Exchange hashpartitioning\(order_hash|WindowGroupLimit.*(?:Partial|Final)",
        capture_plan(dim_date(spark, shop_dir), capsys),
    )
    assert [operator.split()[-1] for operator in operators] == [
        "Final",
        "hashpartitioning(order_hash",
        "Partial",
    ]

    formatted_plan = capture_plan(dim_date(spark, shop_dir), capsys, "formatted")
    assert (
        "GreaterThanOrEqual(timestamp_ms"
        in re.search("PushedFilters: .*", formatted_plan)[0]
    )
    assert "correlation_id" not in re.search("ReadSchema: .*", formatted_plan)[0]


def test_payloads_are_parsed_once_regardless_of_downstream_filters(
    spark, shop_dir, capsys
):
    records_df = read_table(spark, shop_dir, "order_topic")
    plan = capture_plan(
        valid_events(records_df).filter("price > 1 AND customer_id != ''"), capsys
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
    assert capture_plan(extract_topic_orders(records_df), capsys).count("Exchange") == 1


def test_line_items_are_summed_per_order_and_product_without_group_by(
    spark, tmp_path, capsys
):
    interleaved_items = [
        item(),
        item(product_id="P1 "),
        item(quantity=3, unit_price=1.005),
        item(product_id="p1"),
        item(),
    ]
    wide_basket = [item(product_id=f"W{i % 10_000}") for i in range(30_000)]
    rows = [
        archived(1, items=interleaved_items),
        archived(2, order_id="ORD-2"),
        archived(3, order_id="ORD-3", items=wide_basket),
    ]
    products_df = aggregate_order_products(
        read_orders(spark, write_tables(tmp_path, order_archive=rows)), "customer_id"
    )

    assert collect_sorted_values(
        products_df, "order_id", "product_id", "customer_id", "units", "revenue"
    ) == [
        ("ORD-1", "P1", "C1", 7, Decimal("45.03")),
        ("ORD-1", "P1 ", "C1", 2, 21),
        ("ORD-1", "p1", "C1", 2, 21),
        ("ORD-2", "P1", "C1", 2, 21),
        *sorted(("ORD-3", f"W{i}", "C1", 6, 63) for i in range(10_000)),
    ]
    plan = capture_plan(products_df, capsys)
    assert (
        "Aggregate" not in plan
        and plan.count("Exchange") == 1
        and plan.count("sort_array") == 1
    )


def test_start_offsets_are_pushed_down_to_scan(spark, shop_dir, capsys):
    formatted_plan = capture_plan(
        open_stored_topic(spark, shop_dir).read({0: 42}), capsys, "formatted"
    )
    assert (
        "GreaterThanOrEqual(record_offset,42)"
        in re.search("PushedFilters: .*", formatted_plan)[0]
    )


@pytest.mark.parametrize("stored", [True, False])
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, capsys, stored
):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    lookup_df = skewed_df.groupBy("key").count()
    with configured(spark, LARGE_JOIN_SETTINGS):
        joined_df = (
            skewed_df.join(materialize_lookup_table(lookup_df), "key")
            if stored
            else join_per_key(skewed_df, lookup_df, ["key"])
        )
        aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
        aggregated_df.collect()
    assert "skew=true" in capture_plan(aggregated_df, capsys)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
