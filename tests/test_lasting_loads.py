"""Tests that jobs keep their tables consistent across retention expiry, crashes and failed quality checks."""

import zlib
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.cli import main
from ordermill.plans.accumulation import add_retained_records
from ordermill.plans.revenue import load_daily_revenue
from ordermill.sources import catalog
from ordermill.sources.tables import read_table
from ordermill.sources.topic import BackupTopic, open_topic, open_stored_topic
from ordermill.streaming.backup import build_manifest, merge_backup_files
from tests.faults import SimulatedCrash, crash_on_write
from tests.support import (
    NOON,
    archived,
    event,
    record,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)
from tests.test_streaming import StreamingHarness, previous_day_event

DAY = timedelta(days=1)
TODAY = NOON.date()
YESTERDAY = (NOON - DAY).date()


def test_revenue_load_retains_expired_orders_and_retries_idempotently(
    spark, tmp_path, warehouse
):
    def run_load(run_name, *records):
        add_retained_records(
            open_stored_topic(
                spark, write_tables(tmp_path / run_name, order_topic=list(records))
            ),
            warehouse,
        )

    def read_daily_revenue():
        return collect_sorted_values(
            warehouse.read(catalog.ACCUMULATED_REVENUE),
            "order_date",
            "order_count",
            "revenue",
        )

    run_load(
        "first",
        record(1, previous_day_event(order_id="EXPIRES")),
        record(2, event()),
        record(3, None),
    )
    later_records = (
        record(2, event()),
        record(3, None),
        record(4, previous_day_event(price=1)),
        record(5, event(order_id="EXPIRES")),
    )
    with crash_on_write(catalog.ACCUMULATED_REVENUE), pytest.raises(SimulatedCrash):
        run_load("failing", *later_records)
    assert read_daily_revenue() == [(YESTERDAY, 1, 21), (TODAY, 1, 21)]
    for run_name in ("retry", "repeat"):
        run_load(run_name, *later_records)
        assert read_daily_revenue() == [(YESTERDAY, 2, 22)]
    assert collect_sorted_values(
        warehouse.read(catalog.ACCUMULATED_QUARANTINE), "record_offset", "reasons"
    ) == [(3, "not_object")]


def test_quality_gate_holds_entire_day_and_fails_command_until_threshold_is_met(
    tmp_path, warehouse
):
    rows = [
        archived(1, NOON - DAY),
        archived(2, order_id="ORD-2"),
        archived(3, price=-1),
    ]
    data_dir = write_tables(tmp_path / "in", order_archive=rows)
    path_args = [
        "--archive",
        f"{data_dir}/order_archive.parquet",
        "--warehouse",
        warehouse.root,
    ]
    for command in ("check-days", "gated-load"):
        with pytest.raises(SystemExit, match="failed the quality check: 1"):
            main([command, *path_args])
    assert collect_sorted_values(warehouse.read(catalog.GATED_ORDERS), "order_id") == [
        "ORD-1"
    ]
    assert collect_sorted_values(
        warehouse.read(catalog.FAILED_DAY_ALERTS), "stored_date"
    ) == [TODAY]
    held_rows = collect_rows(warehouse.read(catalog.HELD_ROWS).drop("stored_date"))
    assert len(held_rows) == 2 and all(
        row in read_stored_rows(data_dir, "order_archive") for row in held_rows
    )

    main(["gated-load", *path_args, "--min-clean-percent", "50"])
    assert collect_sorted_values(warehouse.read(catalog.GATED_ORDERS), "order_id") == [
        "ORD-1",
        "ORD-2",
    ]
    assert collect_sorted_values(
        warehouse.read(catalog.QUARANTINED_ROWS), "record_id", "reasons"
    ) == [(3, "price_min")]


def test_backup_is_exact_and_replayable_after_crash_and_interrupted_compaction(
    spark, warehouse, tmp_path
):
    # The second payload is synthetic corrupt binary data.
    records = [
        record(1, event()),
        record(2, b"\xff\x00"),
        record(5, None),
        record(6, b""),
    ]
    records.append(record(7, "x", at=NOON + DAY))
    harness = StreamingHarness(warehouse, tmp_path, "stream-backup", ["order_topic"])
    harness.arguments[1] = "--backup"
    backup = BackupTopic(warehouse)
    backup_dir = Path(warehouse.path(catalog.TOPIC_BACKUP))

    harness.deliver(order_topic=records[:2])
    with crash_on_write(catalog.BACKUP_MANIFEST), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver(order_topic=records[2:4])
    (backup_dir / "snapshot-1-2" / f"record_date={TODAY}").mkdir(parents=True)
    assert len(backup.read().inputFiles()) == 2
    merge_backup_files(warehouse)
    assert [Path(path).parent.name for path in backup.read().inputFiles()] == [
        f"record_date={TODAY}"
    ]
    harness.deliver(order_topic=records[4:])

    assert collect_rows(backup.read().orderBy("record_offset")) == records
    checksum = sum(map(zlib.crc32, [b"ORD-1", records[0]["record_value"], b"\xff\x00"]))
    for manifest_df in (
        warehouse.read(catalog.BACKUP_MANIFEST),
        build_manifest(backup.read()),
    ):
        assert sorted(map(tuple, manifest_df.collect())) == [
            (TODAY, 0, 4, 1, 6, 3, 1, len(records[0]["record_value"]) + 2, checksum),
            (TODAY + DAY, 0, 1, 7, 7, 1, 0, 1, zlib.crc32(b"x")),
        ]
    assert (
        load_daily_revenue(
            open_topic(spark, f"backup:{warehouse.root}"), warehouse
        ).orders
        == 1
    )
