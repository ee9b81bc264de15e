"""Test the CLI. Streaming commands are covered by the streaming tests."""

import json

import pytest

from ordermill.cli import JOBS, main
from ordermill.sources import catalog
from tests.support import (
    assert_same_rows,
    collect_rows,
    reference_sql_rows,
    collect_sorted_values,
)


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"ordermill {command}" in capsys.readouterr().out


def test_rebuild_dates_loads_only_requested_dates(awkward_dir, warehouse):
    dates = ["2024-02-11", "2024-02-18"]
    main(
        [
            "rebuild-dates",
            "--archive",
            f"{awkward_dir}/order_archive.parquet",
            "--warehouse",
            warehouse.root,
            "--dates",
            *dates,
        ],
    )
    assert {
        str(day)
        for day in collect_sorted_values(
            warehouse.read(catalog.FACT_ORDERS), "order_date"
        )
    } == set(dates)


def test_sales_report_returns_top_products_from_star_schema(
    spark, awkward_dir, warehouse, tmp_path
):
    main(
        [
            "build-warehouse",
            "--archive",
            f"{awkward_dir}/order_archive.parquet",
            "--warehouse",
            warehouse.root,
        ]
    )
    output_path = str(tmp_path / "top")
    main(
        [
            "sales-report",
            "--warehouse",
            warehouse.root,
            "--by",
            "product_id",
            "--top",
            "3",
            "--output",
            output_path,
        ]
    )
    columns = ["revenue", "product_id", "order_count", "units"]
    expected = sorted(
        tuple(row[column] for column in columns)
        for row in reference_sql_rows("sales_by_product", awkward_dir)
    )
    assert (
        collect_sorted_values(spark.read.parquet(output_path), *columns)
        == expected[-3:]
    )


def test_query_is_listed_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert "null_profile" in capsys.readouterr().out
    main(
        [
            "query",
            "null_profile",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "out"))),
        reference_sql_rows("null_profile", awkward_dir),
    )
