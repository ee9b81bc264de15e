"""Command-line interface: one subcommand per job, with options derived from the job function's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.plans.accumulation import add_retained_records
from ordermill.plans.date_loads import rebuild_dates, run_loads
from ordermill.plans.files import curate_files
from ordermill.plans.gated_load import load_passed_batches
from ordermill.plans.incremental import (
    load_history,
    load_unread_records,
    merge_topic_orders,
)
from ordermill.plans.intake import ingest_requests, publish_archive, run_order_chain
from ordermill.plans.maintenance import compact_tables, write_warehouse
from ordermill.plans.quality_gates import check_stored_days, check_topic_rules
from ordermill.plans.quarantine import replay_quarantine, split_topic
from ordermill.plans.relational_sync import sync_star_schema
from ordermill.plans.revenue import load_daily_revenue
from ordermill.plans.star_schema import build_star_schema
from ordermill.plans.steps import LoadCounts
from ordermill.plans.tracing import load_request_traces
from ordermill.queries import all_queries
from ordermill.reports.cube import ATTRIBUTES, warehouse_sales
from ordermill.session import build_session
from ordermill.sources.catalog import MERGED_ORDERS, TABLES
from ordermill.sources.relational import Database
from ordermill.sources.tables import read_input, stream_input
from ordermill.sources.topic import DEFAULT_NAME, DEFAULT_PARTITIONS, open_topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import monitoring
from ordermill.streaming.backup import merge_backup_files, start_topic_backup
from ordermill.streaming.customers import start_customer_totals
from ordermill.streaming.intake import start_intake
from ordermill.streaming.orders import start_deduplication, start_fact_upserts
from ordermill.streaming.relational import start_relational_feed
from ordermill.streaming.resubmissions import start_resubmission_flags
from ordermill.streaming.revenue import start_daily_revenue, start_day_closing
from ordermill.streaming.runner import StreamRunConfig
from ordermill.streaming.trending import start_trending_products

JOBS = {
    "ingest": ingest_requests,
    "publish": publish_archive,
    "order-chain": run_order_chain,
    "curate": curate_files,
    "daily-revenue": load_daily_revenue,
    "accumulate-revenue": add_retained_records,
    "quarantine": split_topic,
    "replay-quarantine": replay_quarantine,
    "resume-load": load_unread_records,
    "load-history": load_history,
    "merge": merge_topic_orders,
    "build-warehouse": build_star_schema,
    "sync-warehouse": sync_star_schema,
    "rebuild-dates": rebuild_dates,
    "run-loads": run_loads,
    "check-days": check_stored_days,
    "gated-load": load_passed_batches,
    "check-rules": check_topic_rules,
    "trace": load_request_traces,
    "sales-report": warehouse_sales,
    "export": write_warehouse,
    "compact": compact_tables,
    "merge-backup": merge_backup_files,
    "stream-backup": start_topic_backup,
    "stream-intake": start_intake,
    "stream-deduplicate": start_deduplication,
    "stream-facts": start_fact_upserts,
    "stream-database": start_relational_feed,
    "stream-revenue": start_daily_revenue,
    "stream-day-closing": start_day_closing,
    "stream-customers": start_customer_totals,
    "stream-trending": start_trending_products,
    "stream-resubmissions": start_resubmission_flags,
    "stream-rule-alerts": monitoring.start_rule_alerts,
    "stream-unconfirmed": monitoring.start_unconfirmed_alerts,
    "stream-delivery-match": monitoring.start_delivery_matching,
    "stream-send-health": monitoring.start_send_health,
}

# These commands exit with a non-zero status if any result row matches the condition, so that a scheduler stops.
_FAILED_DAY_CONDITIONS = {"check-days": "NOT passed", "gated-load": "status = 'held'"}

# Job parameters that take an input table; streaming jobs read the streamable inputs as streams.
_BATCH_INPUTS = {
    "archive": "order_archive",
    "commits": "offset_commits",
    "runs": "load_runs",
    "thresholds": "alert_thresholds",
}
_STREAMABLE_INPUTS = {"requests": "order_requests", "lines": "intake_logs"}
_INPUTS = _BATCH_INPUTS | _STREAMABLE_INPUTS


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job parameters exposed as CLI options; keyword-only parameters are for Python callers."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is not param.KEYWORD_ONLY
    ]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_options(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add the CLI options that ``_resolve_argument`` uses to build one job argument."""
    flag = f"--{param.name.replace('_', '-')}"
    match param.name:
        case name if name in _INPUTS:
            parser.add_argument(
                flag, required=True, help=f"Parquet with the columns of {_INPUTS[name]}"
            )
        case "topic":
            parser.add_argument(
                flag,
                required=True,
                help="kafka://host:port, backup:FOLDER or a topic folder",
            )
            parser.add_argument("--topic-name", default=DEFAULT_NAME)
            parser.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
        case "warehouse" | "backup" | "input_folder":
            parser.add_argument(flag, required=True, metavar="FOLDER")
        case "database" | "target":
            help_suffix = ", or a warehouse folder" if param.name == "target" else ""
            parser.add_argument(flag, required=True, help=f"a JDBC URL{help_suffix}")
            parser.add_argument(
                "--jdbc-properties",
                type=Path,
                help="JSON file with the user, password and so on",
            )
        case "table":
            parser.add_argument(
                flag,
                required=True,
                choices=[name for name, table in TABLES.items() if table.key],
            )
        case "dates":
            parser.add_argument(
                flag,
                required=True,
                nargs="+",
                type=date.fromisoformat,
                metavar="YYYY-MM-DD",
            )
        case "stored_before":
            parser.add_argument(
                flag,
                type=_parse_timestamp,
                metavar="TIME",
                help="ISO 8601, by default in UTC",
            )
        case "by":
            parser.add_argument(flag, required=True, nargs="+", choices=ATTRIBUTES)
        case "top":
            parser.add_argument(
                flag, type=int, default=param.default, help="default: %(default)s"
            )
        case "run":
            parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
            parser.add_argument(
                "--interval",
                help="such as '1 minute'; without it the job stops when it has caught up",
            )
            parser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed at the first start from a checkpoint",
            )
        case _:
            default = param.default
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; else its start is shown",
    )


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    if name == "run":
        return StreamRunConfig(args.checkpoint, args.interval, args.state_partitions)
    value = getattr(args, name)
    match name:
        case _ if name in _INPUTS:
            read = (
                stream_input
                if name in _STREAMABLE_INPUTS and "checkpoint" in args
                else read_input
            )
            return read(spark, value, _INPUTS[name])
        case "topic":
            return open_topic(spark, value, args.topic_name, args.partitions)
        case "warehouse" | "backup":
            return Warehouse(spark, value)
        case "table":
            return TABLES[value]
        case "database":
            return _create_database(spark, value, args.jdbc_properties)
        case "target" if value.startswith("jdbc:"):
            return _create_database(spark, value, args.jdbc_properties).table(
                MERGED_ORDERS
            )
        case "target":
            return Warehouse(spark, value).versioned(MERGED_ORDERS)
        case _:
            return value


def _create_database(
    spark: SparkSession, url: str, properties_file: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(properties_file.read_text()) if properties_file else {}
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order-event jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for param in _get_cli_parameters(job):
            _add_options(job_parser, param)
        if inspect.signature(job).return_annotation is DataFrame:
            _add_output_option(job_parser)
    subparsers.add_parser("queries", help="List the queries.")
    query_parser = subparsers.add_parser("query", help="Run a query on a data folder.")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each input table as <name>.parquet",
    )
    _add_output_option(query_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {_get_docstring_summary(query)}")
        return

    spark = SparkSession.getActiveSession() or build_session(
        f"ordermill {args.command}"
    )
    if args.command == "query":
        result = all_queries()[args.name](spark, args.data)
    else:
        job = JOBS[args.command]
        result = job(
            **{
                param.name: _resolve_argument(spark, param.name, args)
                for param in _get_cli_parameters(job)
            }
        )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, LoadCounts):
        print(json.dumps(asdict(result)))

    if args.command in _FAILED_DAY_CONDITIONS and (
        failed_count := result.filter(_FAILED_DAY_CONDITIONS[args.command]).count()
    ):
        raise SystemExit(f"days that failed the quality check: {failed_count}")
