"""Test the side outputs, idempotency and crash recovery of batch jobs."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from ordermill.plans.date_loads import rebuild_dates, run_loads
from ordermill.plans.incremental import load_unread_records
from ordermill.plans.maintenance import compact_tables
from ordermill.plans.quality_gates import check_stored_days, check_topic_rules
from ordermill.plans.quarantine import replay_quarantine, split_topic
from ordermill.sources import catalog
from ordermill.sources.order_files import scan_order_files
from ordermill.sources.tables import read_table, table_path
from ordermill.sources.topic import FolderTopic, KafkaTopic, open_stored_topic
from tests.faults import SimulatedCrash, crash_on_write
from tests.support import (
    NOON,
    add_rows,
    archived,
    event,
    item,
    to_epoch_millis,
    record,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)

DAY = timedelta(days=1)


def create_archive_df(spark, folder, rows):
    return read_table(spark, write_tables(folder, order_archive=rows), "order_archive")


def test_quarantine_preserves_raw_records_across_reruns_and_replay(
    spark, awkward_dir, warehouse
):
    source_rows = read_stored_rows(awkward_dir, "order_topic")
    for _ in range(2):
        valid_df, rejected_df = split_topic(
            open_stored_topic(spark, awkward_dir), warehouse
        )
    recovered_df, remaining_df = replay_quarantine(warehouse)
    assert valid_df.count() + rejected_df.count() == len(source_rows)
    assert 0 < recovered_df.count() == rejected_df.count() - remaining_df.count()
    assert all(
        row in source_rows
        for row in collect_rows(rejected_df.union(remaining_df).drop("reasons"))
    )


def test_json_and_parquet_produce_identical_typed_events(spark, tmp_path):
    items = [item(), None, item(quantity=None)]
    (tmp_path / "lines.jsonl").write_text(
        json.dumps(event(items=[*items, item(unit_price="x")]))
    )
    data_dir = write_tables(
        tmp_path / "in",
        order_archive=[archived(1, items=[*items, item(unit_price=float("nan"))])],
    )
    json_df = scan_order_files(spark, str(tmp_path / "lines.jsonl"), "json").drop(
        "source_format"
    )
    parquet_df = scan_order_files(
        spark, table_path(data_dir, "order_archive"), "parquet"
    ).drop("source_format")
    assert (json_df.dtypes, collect_rows(json_df)) == (
        parquet_df.dtypes,
        collect_rows(parquet_df),
    )
    with pytest.raises(ValueError, match="csv"):
        scan_order_files(spark, data_dir, "csv")


def test_interrupted_topic_load_recovers_after_compaction_without_loss_or_duplicates(
    spark, tmp_path, warehouse
):
    commits = [
        {
            "commit_id": commit_id,
            "group_name": "warehouse-batch",
            "partition_id": 0,
            "next_offset": offset,
            "committed_at": NOON,
        }
        for commit_id, offset in [(1, 9), (2, 2)]
    ]
    records = [
        record(1, event()),
        record(3, event()),
        record(4, None),
        record(7, event(), partition=1),
    ]
    data_dir = write_tables(
        tmp_path / "in", order_topic=records, offset_commits=commits
    )

    def run_load():
        progress_df = load_unread_records(
            open_stored_topic(spark, data_dir),
            read_table(spark, data_dir, "offset_commits"),
            warehouse,
        )
        return collect_sorted_values(
            progress_df, "partition_id", "start_offset", "records_read", "next_offset"
        )

    with crash_on_write(catalog.READER_POSITIONS), pytest.raises(SimulatedCrash):
        run_load()
    compact_tables(warehouse)
    add_rows(data_dir, "order_topic", [record(5, event())])
    assert run_load() == [(0, 2, 3, 6), (1, 7, 1, 8)]
    assert run_load() == [(0, 6, 0, 6), (1, 8, 0, 8)]
    add_rows(data_dir, "order_topic", [record(20, event(), partition=1)])
    assert run_load() == [(0, 6, 0, 6), (1, 8, 1, 21)]
    assert collect_sorted_values(
        warehouse.read(catalog.STAGED_EVENTS), "record_offset"
    ) == [3, 5, 7, 20]
    assert collect_sorted_values(
        warehouse.read(catalog.STAGED_QUARANTINE), "record_offset"
    ) == [4]


def test_previously_empty_partition_is_read_from_earliest_offset(
    spark, tmp_path, warehouse, monkeypatch
):
    # Mimic a Kafka broker, which also lists partitions that are still empty.
    monkeypatch.setattr(FolderTopic, "partition_ids", KafkaTopic.partition_ids)
    data_dir = write_tables(tmp_path / "in", order_topic=[record(1, event())])
    topic = open_stored_topic(spark, data_dir)
    commits_df = read_table(spark, data_dir, "offset_commits")
    load_unread_records(topic, commits_df, warehouse)
    add_rows(data_dir, "order_topic", [record(5, event(), partition=2)])
    progress_df = load_unread_records(topic, commits_df, warehouse)
    assert collect_sorted_values(
        progress_df, "partition_id", "records_read", "next_offset"
    ) == [(0, 0, 2), (1, 0, None), (2, 1, 6)]


def test_rebuild_clears_old_partition_of_moved_order_and_preserves_other_partitions(
    spark, tmp_path, warehouse
):
    days = [NOON - DAY, NOON, NOON + DAY]
    rows = [
        archived(i, order_id=f"ORD-{i}", timestamp=to_epoch_millis(day))
        for i, day in enumerate(days)
    ]
    rebuild_dates(
        create_archive_df(spark, tmp_path / "early", rows),
        [day.date() for day in days],
        warehouse,
    )
    untouched_partition = Path(
        warehouse.path(catalog.FACT_ORDERS), "order_date=2024-03-02"
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in untouched_partition.iterdir()
    }

    rows += [
        archived(8, timestamp=to_epoch_millis(days[0])),
        archived(9, order_id="ORD-9", timestamp=to_epoch_millis(days[2])),
    ]
    archive_df = create_archive_df(spark, tmp_path / "late", rows)
    for _ in range(2):
        rebuild_dates(archive_df, [day.date() for day in days[:2]], warehouse)
        assert collect_sorted_values(
            warehouse.read(catalog.FACT_ORDERS), "order_id", "event_time"
        ) == [
            ("ORD-0", days[0]),
            ("ORD-1", days[0]),
            ("ORD-2", days[2]),
        ]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in untouched_partition.iterdir()
    }


def test_scheduled_loads_keep_latest_run_and_alert_on_stale_and_missed_dates(
    spark, tmp_path, warehouse
):
    rows = [
        archived(1),
        archived(2, NOON + 2 * DAY, order_id="ORD-2"),
        archived(3, NOON + 9 * DAY, order_id="ORD-3"),
        archived(4, order_id="ORD-4", timestamp=to_epoch_millis(NOON - DAY)),
    ]
    runs = [
        {
            "run_id": run_id,
            "order_date": NOON.date(),
            "run_kind": "retry",
            "started_at": NOON + delay_days * DAY,
        }
        for run_id, delay_days in [(1, 1), (2, 2), (3, 2)]
    ]
    data_dir = write_tables(tmp_path, order_archive=rows, load_runs=runs)
    run_log_df = run_loads(
        read_table(spark, data_dir, "order_archive"),
        read_table(spark, data_dir, "load_runs"),
        warehouse,
    )
    assert collect_sorted_values(run_log_df, "run_id", "order_count", "is_stale") == [
        (1, 1, False),
        (2, 2, False),
        (3, 2, True),
    ]
    assert collect_sorted_values(warehouse.read(catalog.FACT_ORDERS), "order_id") == [
        "ORD-1",
        "ORD-2",
    ]
    assert collect_sorted_values(
        warehouse.read(catalog.LOAD_ALERTS), "order_date", "alert", "missing_orders"
    ) == [
        ((NOON - DAY).date(), "never_loaded", 1),
        (NOON.date(), "stale", 1),
    ]


def test_quality_check_reports_each_failing_record_and_alerts_once(
    spark, tmp_path, warehouse
):
    rows = [
        archived(1, NOON - DAY),
        archived(2),
        archived(3, price=None),
        archived(4, price=float("nan")),
    ]
    archive_df = create_archive_df(spark, tmp_path, rows)
    check_stored_days(archive_df, warehouse)
    alerts = collect_rows(warehouse.read(catalog.FAILED_DAY_ALERTS))
    check_stored_days(archive_df, warehouse)
    assert [alert["stored_date"] for alert in alerts] == [NOON.date()]
    assert collect_rows(warehouse.read(catalog.FAILED_DAY_ALERTS)) == alerts
    findings = collect_sorted_values(
        warehouse.read(catalog.QUALITY_FINDINGS), "record_id", "finding"
    )
    assert findings == [(2, "duplicate"), (3, "null"), (4, "invalid")]


def test_each_breached_rule_gets_one_alert(spark, awkward_dir, warehouse):
    thresholds_df = read_table(spark, awkward_dir, "alert_thresholds")
    breached_rules = collect_sorted_values(
        check_topic_rules(
            open_stored_topic(spark, awkward_dir), thresholds_df, warehouse
        ).filter("breached"),
        "rule_code",
    )
    assert breached_rules and Counter(
        collect_sorted_values(warehouse.read(catalog.RULE_ALERTS), "rule_code")
    ) == Counter(set(breached_rules))
