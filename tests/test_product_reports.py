"""Tests for the product reports' shuffle behavior and handling of duplicate and incomplete orders."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

from ordermill.reports.products import product_reorder_intervals, reorder_gaps
from ordermill.reports.sales import product_sales, sales_by_product
from ordermill.sources.datasets import read_orders
from tests.support import NOON, archived, item, to_epoch_millis, write_tables
from tests.test_batch_costs import DAY

SINGLE_REPEAT_CUSTOMER_COLUMNS = (
    "'C1' AS customer_id",
    "array('P1') AS product_ids",
    "DATE '2024-03-01' + int(id % 5) * 2 AS order_date",
)


def run_report(report_fn, orders_df) -> tuple[list[tuple], list]:
    """Run a report and return its rows with the executed plans of each checkpoint and the final result."""
    df_class = type(orders_df)
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = report_fn(orders_df)
    rows = [tuple(row) for row in result_df.collect()]
    executed_dfs = [
        *(call.args[0] for call in checkpoint_spy.call_args_list),
        result_df,
    ]
    return rows, [df._jdf.queryExecution().executedPlan() for df in executed_dfs]


def shuffle_row_counts(plan, metric: str) -> list[int]:
    """Return the given row count metric for each shuffle in the plan, last shuffle first."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return shuffle_row_counts(plan.executedPlan(), metric)
    if node_name.endswith("QueryStage"):
        return shuffle_row_counts(plan.plan(), metric)
    counts = [plan.longMetric(metric).value()] if node_name == "Exchange" else []
    for i in range(plan.children().size()):
        counts += shuffle_row_counts(plan.children().apply(i), metric)
    return counts


def test_purchases_are_shuffled_once_with_one_row_per_task_for_repeat_customer(spark):
    rows, plans = run_report(
        reorder_gaps,
        spark.range(0, 6_000, numPartitions=3).selectExpr(
            *SINGLE_REPEAT_CUSTOMER_COLUMNS
        ),
    )
    assert rows == [("P1", 1, 1, 4, 2, 2)]
    *gap_row_counts, purchase_row_count = (
        count
        for plan in plans
        for count in shuffle_row_counts(plan, "shuffleRecordsWritten")
    )
    assert purchase_row_count == 3 and len(gap_row_counts) == 2
    assert not any(
        re.search("ObjectHashAggregate.*collect_set", plan.toString()) for plan in plans
    )


def test_concurrent_reorder_reports_leave_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                reorder_gaps,
                [
                    spark.range(count).selectExpr(*SINGLE_REPEAT_CUSTOMER_COLUMNS)
                    for count in (1, 1_000, 100_000)
                ],
            )
        )
    assert spark.conf.getAll == original_conf


def test_reorders_ignore_duplicates_invalid_orders_and_same_day_purchases(
    spark, tmp_path
):
    day_offsets = [9, 0, 0, 1, 9, 4, 20]
    rows = [
        archived(
            i,
            order_id=f"ORD-{i}",
            items=[item(), item()],
            timestamp=to_epoch_millis(NOON + day_offset * DAY),
        )
        for i, day_offset in enumerate(day_offsets)
    ]
    rows += [
        archived(10, order_id="ORD-0", timestamp=to_epoch_millis(NOON + 30 * DAY)),
        archived(11, order_id="ORD-11", customer_id=None),
        archived(12, order_id="ORD-12", items=[item(product_id=None)]),
        archived(
            13, order_id="ORD-13", customer_id="", items=[item(), item(product_id="")]
        ),
    ]
    result_df = product_reorder_intervals(
        spark, write_tables(tmp_path, order_archive=rows)
    )
    assert set(map(tuple, result_df.collect())) == {
        ("P1", 2, 1, 4, 5, 4),
        ("", 1, 0, 0, None, None),
    }


def test_null_ids_are_grouped_and_null_dates_produce_no_reorder_gap(spark):
    orders_df = spark.sql(
        """SELECT customer_id, product_ids, DATE '1969-12-30' + day AS order_date FROM VALUES
            (NULL, array('P1', NULL), 0), (NULL, array('P1', NULL, NULL), 3),
            ('C1', array('P2', 'P3'), NULL), ('C1', array('P2'), NULL), ('C1', array('P2'), 1), ('C1', array('P2'), 8),
            ('C2', array(), 1), ('C2', NULL, 2)
        AS orders(customer_id, product_ids, day)"""
    )
    assert set(map(tuple, reorder_gaps(orders_df).collect())) == {
        (None, 1, 1, 1, 3, 3),
        ("P1", 1, 1, 1, 3, 3),
        ("P2", 2, 1, 1, 7, 7),
        ("P3", 1, 0, 0, None, None),
    }


def test_product_sales_read_each_shuffle_once(spark, awkward_dir):
    _, plans = run_report(product_sales, read_orders(spark, awkward_dir))
    records_written = [
        shuffle_row_counts(plan, "shuffleRecordsWritten") for plan in plans
    ]
    assert (
        all(records_written)
        and [shuffle_row_counts(plan, "recordsRead") for plan in plans]
        == records_written
    )


def test_product_sales_ignore_duplicates_and_invalid_orders_but_keep_empty_ids(
    spark, tmp_path
):
    rows = [
        archived(1, items=[item(), item(product_id=""), item()]),
        archived(2, customer_id="C2"),
        archived(
            3,
            order_id="ORD-3",
            customer_id="",
            items=[item(), item(product_id="P0", unit_price=0.004)],
        ),
        archived(4, order_id="ORD-4", customer_id=None),
        archived(5, order_id="ORD-5", items=[item(), item(product_id=None)]),
        archived(6, order_id="ORD-6", items=[]),
        archived(7, order_id=None),
    ]
    assert set(
        map(
            tuple,
            sales_by_product(
                spark, write_tables(tmp_path, order_archive=rows)
            ).collect(),
        )
    ) == {
        ("P1", 2, 2, 6, 63, 0.75, "A"),
        ("", 1, 1, 2, 21, 1, "A"),
        ("P0", 1, 1, 2, 0, 1, "C"),
    }
