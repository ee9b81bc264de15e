"""Test sketches and models against exact results and holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ordermill.models import HOLDOUT_START
from ordermill.models.customers import predict_repeat_purchase, segment_customers
from ordermill.models.forecasts import forecast_daily_revenue, forecast_product_demand
from ordermill.models.log_patterns import learn_log_patterns
from ordermill.models.recommendations import recommend_products
from ordermill.models.unusual_orders import score_unusual_orders
from ordermill.reports.baskets import similar_products
from ordermill.reports.products import approx_heavy_products
from ordermill.reports.service import approx_delivery_latency
from tests.support import (
    NOON,
    archived,
    item,
    log_line,
    to_epoch_millis,
    collect_rows,
    reference_sql_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)

DAY = timedelta(days=1)
HOLDOUT_END = HOLDOUT_START + 28 * DAY


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(reference_sql_rows(query_name, data_dir))


def between(facts_pdf: pd.DataFrame, start_date, end_date) -> pd.DataFrame:
    return facts_pdf[
        (facts_pdf.order_date >= start_date) & (facts_pdf.order_date < end_date)
    ]


def pair_counts(items_pdf: pd.DataFrame, basket_column: str) -> Counter:
    return Counter(
        pair
        for products in items_pdf.groupby(basket_column).product_id.agg(set)
        for pair in combinations(sorted(products), 2)
    )


def test_latency_quantiles_are_within_rank_error_bounds(spark, data_dir):
    timed_logs_pdf = run_reference_sql("parse_trace_logs", data_dir).dropna(
        subset="duration_ms"
    )
    groups = timed_logs_pdf.groupby(
        [
            "instance_id",
            np.where(
                timed_logs_pdf.kind.isin(["sent", "send_failed"]), "send", "request"
            ),
        ]
    )
    rows = collect_rows(approx_delivery_latency(spark, data_dir))
    assert len(rows) == groups.ngroups
    for row in rows:
        durations = groups.get_group(
            (row["instance_id"], row["measure"])
        ).duration_ms.values
        assert (row["line_count"], row["max_ms"]) == (len(durations), durations.max())
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            rank_tolerance = 0.001 * len(durations) + 1
            assert estimate in durations
            assert (
                durations < estimate
            ).sum() - rank_tolerance <= percentile / 100 * len(durations)
            assert (
                durations <= estimate
            ).sum() + rank_tolerance >= percentile / 100 * len(durations)


def assert_heavy_hitter_products(spark, data_dir):
    exact_counts = run_reference_sql(
        "fact_order_items", data_dir
    ).product_id.value_counts()
    total_items = exact_counts.sum()
    heavy_hitters = collect_sorted_values(
        approx_heavy_products(spark, data_dir),
        "product_id",
        "estimated_items",
        "total_items",
    )
    assert set(exact_counts.index[exact_counts >= 0.002 * total_items]) <= {
        product_id for product_id, _, _ in heavy_hitters
    }
    for product_id, estimate, reported_total in heavy_hitters:
        assert (
            reported_total == total_items
            and exact_counts[product_id] >= 0.0015 * total_items
        )
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total_items


def assert_similar_products(spark, data_dir):
    items_pdf = run_reference_sql("fact_order_items", data_dir)
    buyer_counts = items_pdf.groupby("product_id").customer_id.nunique().to_dict()
    expected = {
        (
            product_a,
            product_b,
            overlap,
            overlap / (buyer_counts[product_a] + buyer_counts[product_b] - overlap),
        )
        for (product_a, product_b), overlap in pair_counts(
            items_pdf, "customer_id"
        ).items()
        if min(buyer_counts[product_a], buyer_counts[product_b]) >= 5
        and 5 * overlap >= buyer_counts[product_a] + buyer_counts[product_b]
    }
    actual = [tuple(row) for row in similar_products(spark, data_dir).collect()]
    assert expected and sorted(actual) == sorted(expected)


def test_daily_forecast_trains_on_old_order_history(spark, tmp_path):
    timestamps = [
        to_epoch_millis(NOON - days_ago * DAY)
        for days_ago in range(300, 370)
        for _ in range(3)
    ]
    rows = [
        archived(i, order_id=f"ORD-{i}", timestamp=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    forecast_df = forecast_daily_revenue(
        spark, write_tables(tmp_path, order_archive=rows)
    )
    assert (
        collect_sorted_values(forecast_df, "predicted_orders", "predicted_revenue")
        == [pytest.approx((3, 63))] * 28
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (
        (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (~labels).sum()
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (forecast_daily_revenue, ["order_date", "predicted_revenue"]),
        (forecast_product_demand, ["product_id", "period_start", "predicted_units"]),
        (predict_repeat_purchase, ["customer_id", "probability"]),
        (recommend_products, ["customer_id", "product_rank", "product_id", "score"]),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, columns
):
    cutoff_ms = to_epoch_millis(NOON.replace(month=2, hour=0))
    training_rows = [
        row
        for row in read_stored_rows(awkward_dir, "order_archive")
        if (row["timestamp_ms"] or 0) < cutoff_ms
    ]
    with_holdout = collect_sorted_values(query(spark, awkward_dir), *columns)
    without_holdout = collect_sorted_values(
        query(spark, write_tables(tmp_path, order_archive=training_rows)), *columns
    )
    assert with_holdout and with_holdout == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in without_holdout
    ]
    assert all(0 <= row[-1] < math.inf for row in with_holdout)


def test_segments_are_compact(spark, shop_dir):
    customers_pdf = pd.DataFrame(collect_rows(segment_customers(spark, shop_dir)))
    rfm_columns = ["customer_id", "recency_days", "order_count", "revenue"]
    expected_pdf = run_reference_sql("customer_rfm", shop_dir)
    assert sorted(customers_pdf[rfm_columns].values.tolist()) == sorted(
        expected_pdf[rfm_columns].values.tolist()
    )
    assert_compact_segments(customers_pdf)


def test_revenue_outlier_does_not_collapse_segments_of_similar_customers(
    spark, tmp_path
):
    prices = [100 + cents / 100 for cents in range(60)] + [900_000_000]
    rows = [
        archived(i, order_id=f"ORD-{i}", customer_id=f"C{i}", price=price)
        for i, price in enumerate(prices)
    ]
    assert_compact_segments(
        pd.DataFrame(
            collect_rows(
                segment_customers(spark, write_tables(tmp_path, order_archive=rows))
            )
        )
    )


def assert_compact_segments(customers_pdf: pd.DataFrame) -> None:
    features = np.log1p(
        customers_pdf[["recency_days", "order_count", "revenue"]].values.astype(float)
    )
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-6
    )
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == customers_pdf.segment
    ).mean() >= 0.95
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


@pytest.mark.parametrize("customers", [1, 2])
def test_models_handle_very_few_customers(spark, tmp_path, customers):
    old_timestamp = to_epoch_millis(NOON - 100 * DAY)
    rows = [
        archived(
            i,
            order_id=f"ORD-{i}",
            customer_id=f"C{i}",
            price=i,
            timestamp=old_timestamp,
        )
        for i in range(customers)
    ]
    data_dir = write_tables(tmp_path, order_archive=rows)
    assert collect_sorted_values(segment_customers(spark, data_dir), "segment") == list(
        range(customers)
    )
    assert all(
        0 <= probability <= 0.5
        for probability in collect_sorted_values(
            predict_repeat_purchase(spark, data_dir), "probability"
        )
    )
    assert all(
        map(
            math.isfinite,
            collect_sorted_values(score_unusual_orders(spark, data_dir), "score"),
        )
    )


def collect_recommendations(spark, data_dir) -> dict[str, list[tuple[str, float]]]:
    recommendations = defaultdict(list)
    for customer_id, rank, *recommendation in collect_sorted_values(
        recommend_products(spark, data_dir),
        "customer_id",
        "product_rank",
        "product_id",
        "score",
    ):
        recommendations[customer_id].append(tuple(recommendation))
        assert rank == len(recommendations[customer_id])
    return recommendations


def test_order_anomalies_are_scored_against_customer_baseline(spark, tmp_path):
    def make_order(order_id, customer_id, price, hour, quantity=1):
        purchase_fields = {
            "customer_id": customer_id,
            "price": price,
            "items": [item(quantity=quantity)],
        }
        return {
            "order_id": order_id,
            "timestamp": to_epoch_millis(NOON.replace(hour=hour)),
        } | purchase_fields

    baseline_orders = [
        make_order(f"SMALL-{i}", "small", 10 + i % 3, 12 + i % 2) for i in range(40)
    ]
    baseline_orders += [
        make_order(f"LARGE-{i}", "large", 900 + i, 2 + i % 2) for i in range(40)
    ]
    anomalous_orders = [
        make_order("DEAR", "small", 900, 12),
        make_order("NIGHT", "small", 11, 2),
        make_order("BULK", "large", 900, 2, quantity=50),
    ]
    rows = [
        archived(i, **fields)
        for i, fields in enumerate(baseline_orders + anomalous_orders)
    ]
    ranked_orders = collect_sorted_values(
        score_unusual_orders(spark, write_tables(tmp_path, order_archive=rows)),
        "anomaly_rank",
        "order_id",
        "main_reason",
    )
    assert [rank for rank, _, _ in ranked_orders] == list(range(1, len(rows) + 1))
    assert {row[1:] for row in ranked_orders[:3]} == {
        ("DEAR", "amount"),
        ("NIGHT", "hour"),
        ("BULK", "quantity"),
    }


def test_log_patterns_mask_parameters_and_flag_new_patterns(spark, tmp_path):
    # These log lines are synthetic, including the truncated ones.
    old_messages = [
        f"WARN  Lease of {name} ran out after {len(name)}.5 s"
        for name in ("ash", "birch", "cedar")
    ]
    old_messages += [
        "INFO  Event sent to Kafka - corr",
        "INFO  Event se",
        "INFO  Order request received - correlationId: c, customerId: x",
    ]
    new_messages = [f"ERROR Disk {i} is full" for i in range(3)]
    lines = [
        log_line(i, message, at=NOON + 30 * DAY * (message in new_messages))
        for i, message in enumerate(old_messages + new_messages)
    ]
    patterns_df = learn_log_patterns(
        spark, write_tables(tmp_path, intake_logs=lines + lines[:2])
    )
    assert collect_sorted_values(
        patterns_df, "category", "pattern", "lines", "is_new"
    ) == [
        ("damaged", "INFO Event sent to Kafka <*>", 2, False),
        ("message", "ERROR Disk <*> is full", 3, True),
        ("message", "WARN Lease of <*> ran out after <*> s", 3, False),
    ]


@pytest.mark.parametrize("times", [1, 3, 100])
def test_log_patterns_are_independent_of_line_frequency(spark, tmp_path, times):
    # These log lines are synthetic.
    names = ["ash", "birch", "cedar", "elm", "fir"]
    messages = [f"WARN Lease of {name} ran out" for name in names] + [
        "WARN Cache is nearly full now"
    ]
    messages += [f"INFO User {name}ley signed in from {name}wood" for name in names]
    lines = [log_line(i, message) for i, message in enumerate(messages * times)]
    assert collect_sorted_values(
        learn_log_patterns(spark, write_tables(tmp_path, intake_logs=lines)),
        "pattern",
        "lines",
    ) == [
        ("INFO User <*> signed in from <*>", 5 * times),
        ("WARN Cache is nearly full now", times),
        ("WARN Lease of <*> ran out", 5 * times),
    ]


def test_log_patterns_cover_every_unknown_line(spark, data_dir):
    unknown_line_count = (
        run_reference_sql("parse_trace_logs", data_dir).kind == "other"
    ).sum()
    assert (
        sum(collect_sorted_values(learn_log_patterns(spark, data_dir), "lines"))
        == unknown_line_count
    )
