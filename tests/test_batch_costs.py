"""Test that scans and state in micro-batches and incremental runs do not grow with history or payload size."""

import random
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from ordermill.plans.date_loads import find_earlier_valid_duplicates
from ordermill.plans.incremental import load_unread_records
from ordermill.plans.intake import ingest_requests
from ordermill.plans.quality_gates import find_invalid_or_duplicate_rows
from ordermill.reports.topic import profile_json_keys
from ordermill.sources import catalog
from ordermill.sources.tables import read_table
from ordermill.sources.topic import FolderTopic, open_stored_topic
from ordermill.sources.warehouse import VersionedTable, Warehouse
from ordermill.streaming.revenue import start_daily_revenue
from ordermill.streaming.runner import StreamRunConfig
from tests.faults import SimulatedCrash, crash_on_write
from tests.support import (
    NOON,
    add_rows,
    archived,
    request_row,
    event,
    item,
    log_line,
    to_epoch_millis,
    record,
    collect_sorted_values,
    write_tables,
)
from tests.test_streaming import StreamingHarness, previous_day_event

DAY = timedelta(days=1)


def count_scanned_rows(df) -> int:
    """Count the rows output by the DataFrame's Parquet scans after statistics-based data skipping."""
    leaf_nodes = df._jdf.queryExecution().sparkPlan().collectLeaves()
    parquet_scans = (
        leaf_nodes.apply(i)
        for i in range(leaf_nodes.size())
        if "parquet" in leaf_nodes.apply(i).nodeName()
    )
    return sum(map(_execute_scan, parquet_scans))


def _execute_scan(scan) -> int:
    (scan.executeColumnar() if scan.supportsColumnar() else scan.execute()).count()
    return scan.longMetric("numOutputRows").value()


@contextmanager
def watching(kind: type, method: str):
    """Patch ``method`` on the class ``kind`` and yield a list that records the rows scanned by each call's result."""
    original_method = getattr(kind, method)
    scanned_row_counts = []

    def spy(*args, **kwargs):
        scanned_row_counts.append(count_scanned_rows(original_method(*args, **kwargs)))
        return original_method(*args, **kwargs)

    with patch.object(kind, method, spy):
        yield scanned_row_counts


def orders(start_offset: int, count: int, **overrides) -> list[dict]:
    return [
        record(offset, event(order_id=f"ORD-{offset}"), **overrides)
        for offset in range(start_offset, start_offset + count)
    ]


@pytest.mark.parametrize(
    "command",
    ["stream-deduplicate", "stream-intake", "stream-facts", "stream-trending"],
)
def test_state_store_excludes_payloads(warehouse, tmp_path, command):
    large_event = event(
        items=[item(product_id=random.Random(1).randbytes(100_000).hex())]
    )
    input_tables = (
        ["order_topic", "order_requests"]
        if command == "stream-intake"
        else ["order_topic"]
    )
    harness = StreamingHarness(warehouse, tmp_path, command, input_tables)
    harness.arguments += ["--state-partitions", "2"]
    harness.deliver(
        order_topic=[record(1, large_event), record(2, large_event | {"price": -1})],
        order_requests=[request_row(1, large_event)],
    )
    state_dir = tmp_path / "checkpoint" / "state" / "0"
    assert sorted(path.name for path in state_dir.glob("[0-9]*")) == ["0", "1"]
    assert (
        0 < sum(path.stat().st_size for path in state_dir.rglob("*.changelog")) < 1_000
    )


def test_very_late_duplicate_scans_only_the_affected_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermill.sources.tables.BATCH_BYTES_PER_CORE", 1)
    topic = open_stored_topic(spark, str(tmp_path))
    run_config = StreamRunConfig(str(tmp_path / "checkpoint"))
    for rows in (orders(1, 10), orders(100, 1_000)):
        add_rows(tmp_path, "order_topic", rows)
        start_daily_revenue(topic, warehouse, run_config).awaitTermination()
    add_rows(tmp_path, "order_topic", [record(5_000, previous_day_event())])
    with watching(VersionedTable, "read") as scanned_row_counts:
        start_daily_revenue(topic, warehouse, run_config).awaitTermination()
    assert 10 <= sum(scanned_row_counts) < 20
    assert collect_sorted_values(
        warehouse.read(catalog.LIVE_DAILY_REVENUE), "order_count"
    ) == [1, 1_009]


def test_very_late_log_line_scans_only_records_in_its_time_range(warehouse, tmp_path):
    def make_sent_log_line(offset, at):
        record_details = f"orderId: ORD-{offset}, partition: 0, offset: {offset}"
        return log_line(
            offset,
            f"INFO Event sent to Kafka - correlationId: c, {record_details}, durationMs: 1",
            at=at,
        )

    harness = StreamingHarness(
        warehouse, tmp_path, "stream-delivery-match", ["intake_logs", "order_topic"]
    )
    harness.deliver(order_topic=orders(1, 10))
    harness.deliver(order_topic=orders(100, 1_000, at=NOON + DAY))
    now = NOON + 2 * DAY
    with watching(VersionedTable, "read") as scanned_row_counts:
        harness.deliver(
            order_topic=orders(50, 1, at=now),
            intake_logs=[make_sent_log_line(1, NOON), make_sent_log_line(50, now)],
        )
    assert sum(scanned_row_counts) == 11
    assert collect_sorted_values(
        warehouse.read(catalog.DELIVERY_MATCHES), "matched"
    ) == [True, True]


def test_new_order_updates_customer_without_scanning_history(warehouse, tmp_path):
    history = [archived(i, order_id=f"OLD-{i}") for i in range(1_000)]
    harness = StreamingHarness(
        warehouse,
        tmp_path,
        "stream-customers",
        ["order_archive", "order_topic"],
        order_archive=history,
    )
    harness.deliver()
    with watching(VersionedTable, "read") as scanned_row_counts, watching(
        Warehouse, "read"
    ) as history_row_counts:
        harness.deliver(
            order_topic=[
                record(1, event()),
                record(2, previous_day_event(order_id="OLD-1")),
            ]
        )
    assert sum(scanned_row_counts + history_row_counts) < 5
    assert collect_sorted_values(
        warehouse.read(catalog.LIVE_CUSTOMERS), "order_count"
    ) == [1_001]


def test_stream_compacts_its_table_versions(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("ordermill.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for rows in (
        orders(1, 2),
        [record(9, previous_day_event())],
        [record(10, previous_day_event(order_id="ORD-2"))],
    ):
        add_rows(tmp_path, "order_topic", rows)
    run_config = StreamRunConfig(str(tmp_path / "checkpoint"), merge_every=2)
    start_daily_revenue(
        open_stored_topic(spark, str(tmp_path)), warehouse, run_config
    ).awaitTermination()
    daily_revenue_df = warehouse.read(catalog.LIVE_DAILY_REVENUE)
    assert {
        Path(file_path).parent.name for file_path in daily_revenue_df.inputFiles()
    } == {"snapshot-1-2", "version-3"}
    assert collect_sorted_values(daily_revenue_df, "order_date", "order_count") == [
        ((NOON - DAY).date(), 2)
    ]


def test_intake_crash_recovery_scans_only_topic_tail_and_skips_old_receipts(
    spark, topic, warehouse, tmp_path
):
    def ingest(request_ids):
        data_dir = write_tables(
            tmp_path / str(request_ids),
            order_requests=[request_row(request_id, {}) for request_id in request_ids],
        )
        ingest_requests(read_table(spark, data_dir, "order_requests"), topic, warehouse)

    ingest(range(500))
    with crash_on_write(catalog.RECEIPTS), pytest.raises(SimulatedCrash):
        ingest(range(500, 502))
    with watching(FolderTopic, "read_since") as topic_row_counts, watching(
        VersionedTable, "read"
    ) as receipt_row_counts:
        ingest(range(501, 504))
    assert topic_row_counts == [2] and 1 <= sum(receipt_row_counts) <= 2
    assert topic.read().count() == warehouse.read(catalog.RECEIPTS).count() == 504


def test_offset_filter_skips_consumed_files_with_many_partitions(spark, tmp_path):
    add_rows(
        tmp_path,
        "order_topic",
        [record(partition, "{}", partition) for partition in range(3_000)],
    )
    add_rows(tmp_path, "order_topic", [record(9_000, "{}", 7)])
    unread_df = open_stored_topic(spark, str(tmp_path)).read(
        {partition: 3_000 + partition for partition in range(3_000)}
    )
    assert count_scanned_rows(unread_df) == unread_df.count() == 1


def test_subsequent_topic_loads_skip_partition_discovery_scan(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "in", order_topic=[record(1, event())])
    load_args = (
        open_stored_topic(spark, data_dir),
        read_table(spark, data_dir, "offset_commits"),
        warehouse,
    )
    load_unread_records(*load_args)
    add_rows(data_dir, "order_topic", [record(1, event(), partition=4)])
    with patch.object(FolderTopic, "partition_ids", side_effect=AssertionError):
        assert collect_sorted_values(
            load_unread_records(*load_args), "partition_id", "records_read"
        ) == [(0, 0), (4, 1)]


def test_rebuild_scans_items_only_for_dates_with_earlier_duplicates(spark, tmp_path):
    old_rows = [
        archived(i, order_id=f"OLD-{i}", timestamp=to_epoch_millis(NOON - 9 * DAY))
        for i in range(500)
    ]
    add_rows(tmp_path, "order_archive", old_rows)
    add_rows(
        tmp_path,
        "order_archive",
        [archived(500, timestamp=to_epoch_millis(NOON - 20 * DAY))],
    )
    rebuilt_df = spark.sql("SELECT 'ORD-1' AS order_id")
    duplicates_df = find_earlier_valid_duplicates(
        read_table(spark, str(tmp_path), "order_archive"),
        rebuilt_df,
        to_epoch_millis(NOON),
    )
    assert count_scanned_rows(duplicates_df) == duplicates_df.count() == 1


def test_quality_check_selects_only_invalid_and_duplicate_rows(spark, tmp_path):
    rows = [archived(i, order_id=f"ORD-{min(i, 8)}", price=i - 1) for i in range(10)]
    archive_df = read_table(
        spark, write_tables(tmp_path, order_archive=rows), "order_archive"
    )
    assert collect_sorted_values(
        find_invalid_or_duplicate_rows(archive_df), "record_id"
    ) == [0, 8, 9]


def test_schema_drift_shuffles_keys_and_not_payloads(spark, awkward_dir, capsys):
    profile_json_keys(read_table(spark, awkward_dir, "order_topic")).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(key_level") == 1
    )
