"""Tests for versioned tables, the relational warehouse and topics."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ordermill.session import configured
from ordermill.sources.catalog import FACT_ORDERS
from ordermill.sources.tables import INPUT_SCHEMAS, empty_dataframe, read_table
from ordermill.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    open_stored_topic,
    to_kafka,
)
from ordermill.sources.warehouse import Table
from tests.support import record, collect_rows, collect_sorted_values, write_tables

STOCK = Table("stock", "sku int, units int", key=("sku",), versioned=True)


def stock(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS stock(sku, units)"
    )


@pytest.fixture(params=["folder", "database"])
def open_table(request, warehouse, database):
    return warehouse.versioned if request.param == "folder" else database.table


def test_failed_replace_preserves_existing_table(spark, warehouse):
    table = Table("counts", "sku int, units int")
    warehouse.replace(table, stock(spark, (1, 10)))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            table,
            spark.range(9).selectExpr(
                "id AS sku", "if(id = 8, raise_error('lost'), 0) AS units"
            ),
        )
    assert collect_sorted_values(warehouse.read(table), "units") == [10]
    assert collect_sorted_values(
        warehouse.replace(table, stock(spark, (2, 20))), "units"
    ) == [20]


def test_merge_versions_preserves_tombstones(spark, warehouse):
    table = warehouse.versioned(STOCK)
    for rows in ([(1, 10), (2, 20)], [(1, 0)], [(3, 30)]):
        table.write(stock(spark, *rows), deleted=F.col("units") == 0)
    table.merge_versions(2, 3)
    assert collect_sorted_values(table.read(), "units") == [20, 30]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "version-1",
        "snapshot-2-3",
    }


def test_versioned_table_supports_overwrite_time_travel_and_compaction(
    spark, warehouse
):
    table = warehouse.versioned(STOCK)
    table.write(stock(spark, (1, 10), (2, 20), (3, 30)), 1)
    table.write(stock(spark, (9, 90)), 2)
    table.swap(stock(spark, (1, 10), (2, 20)), stock(spark, (2, 21)), 2)
    table.write(stock(spark, (8, 80)))
    table.compact()
    table.write(stock(spark, (3, 0), (4, 40)), 3, deleted=F.col("units") == 0)

    assert table.versions() == [1, 2, 3]
    assert collect_sorted_values(table.read(before=2), "units") == [10, 20, 30]
    assert collect_sorted_values(table.read(before=3), "units") == [21, 30]
    assert collect_sorted_values(table.read(), "units") == [21, 40]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "snapshot-0-2",
        "version-3",
    }


def test_versions_are_readable_when_success_markers_are_disabled(spark, warehouse):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        warehouse.versioned(STOCK).write(stock(spark, (1, 10)))
    assert collect_sorted_values(warehouse.read(STOCK), "units") == [10]


def test_read_from_offsets_handles_thousands_of_partitions(spark, tmp_path):
    rows = [
        record(offset, "{}", partition)
        for partition in (0, 2_999, 5_000)
        for offset in (4, 5)
    ]
    unread_df = open_stored_topic(spark, write_tables(tmp_path, order_topic=rows)).read(
        dict.fromkeys(range(3_000), 5)
    )
    assert collect_sorted_values(unread_df, "partition_id", "record_offset") == [
        (0, 5),
        (2_999, 5),
        (5_000, 4),
        (5_000, 5),
    ]


def test_open_topic_selects_implementation_by_uri_scheme(spark):
    assert open_topic(spark, "kafka://a.invalid:1,b.invalid:2") == KafkaTopic(
        spark, "a.invalid:1,b.invalid:2"
    )
    assert open_topic(spark, "hdfs:///topic", "other", 9) == FolderTopic(
        spark, "hdfs:///topic", "other", 9
    )


def test_kafka_options_include_producer_config_and_starting_offsets(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", options={"kafka.security.protocol": "SSL"}
    )
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "order-created",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.enable.idempotence": "true",
        "kafka.retry.backoff.ms": "100",
        "kafka.retry.backoff.max.ms": "32000",
        "kafka.compression.type": "snappy",
        "kafka.delivery.timeout.ms": "120000",
        "kafka.security.protocol": "SSL",
    }
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert json.loads(topic.reader_options({1: 42})["startingOffsets"]) == {
        "order-created": {"0": -2, "1": 42, "2": -2}
    }


def test_kafka_rows_round_trip_through_topic_records(spark):
    kafka_df = spark.sql(
        "SELECT X'4B' AS key, X'56' AS value, 't' AS topic, 2 AS partition, 7L AS offset, "
        "timestamp_seconds(1) AS timestamp, 0 AS timestampType"
    )
    records_df = from_kafka(kafka_df)
    assert (
        records_df.dtypes == empty_dataframe(spark, INPUT_SCHEMAS["order_topic"]).dtypes
    )
    assert collect_sorted_values(records_df, "partition_id", "record_offset") == [
        (2, 7)
    ]
    assert collect_rows(to_kafka(records_df)) == [{"key": b"K", "value": b"V"}]
