"""Definitions of all output tables written by the jobs."""

from ordermill.functions.event_rules import ITEMS_TYPE
from ordermill.operators.orders import ROUNDED_ITEMS_TYPE
from ordermill.sources.tables import INPUT_SCHEMAS
from ordermill.sources.warehouse import Table

_POSITION = "partition_id bigint, record_offset bigint"
_ORDER = (
    "order_id string, correlation_id string, customer_id string, event_time timestamp, order_date date, "
    "price decimal(18,2), item_count int, units bigint"
)
_ITEMS = f"items {ROUNDED_ITEMS_TYPE}"
_ORDER_LINE = (
    "order_id string, line_no int, order_date date, customer_id string, product_id string, quantity bigint, "
    "unit_price decimal(18,2), line_total decimal(38,2)"
)
_DAILY_REVENUE = "order_date date, order_count bigint, revenue decimal(38,2)"
_FIRST_LAST_SEEN = "first_seen timestamp, last_seen timestamp"

# Intake
RECEIPTS = Table(
    "receipts",
    "request_id bigint, received_at timestamp, status int, message string, order_id string, "
    "correlation_id string, error string",
    versioned=True,
)
INTAKE_OUTBOX = Table(
    "intake_outbox",
    f"{RECEIPTS.schema}, payload string, topic_mark bigint",
    versioned=True,
)
REQUEST_TRACES = Table(
    "request_traces",
    "correlation_id string, outcome string, accepted boolean, started_at timestamp, order_id string, "
    f"customer_id string, {_POSITION}, request_ms bigint, send_ms bigint",
    key=("correlation_id",),
)

# Validation
VALID_EVENTS = Table(
    "valid_events", f"{_POSITION}, record_time timestamp, {_ORDER}, {_ITEMS}"
)
QUARANTINED_RECORDS = Table(
    "quarantined_records", f"{INPUT_SCHEMAS['order_topic']}, reasons string"
)
RECOVERED_EVENTS = Table("recovered_events", f"{VALID_EVENTS.schema}, is_new boolean")
UNRECOVERED_RECORDS = Table("unrecovered_records", QUARANTINED_RECORDS.schema)
QUARANTINED_LINES = Table(
    "quarantined_lines", "source_file string, line_text string, reasons string"
)
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    "record_id bigint, stored_at timestamp, order_id string, correlation_id string, customer_id string, "
    f"items {ITEMS_TYPE}, price double, timestamp_ms bigint, reasons string",
)

# Incremental topic loads
STAGED_EVENTS = Table("staged_events", VALID_EVENTS.schema, versioned=True)
STAGED_QUARANTINE = Table(
    "staged_quarantine", QUARANTINED_RECORDS.schema, versioned=True
)
READER_POSITIONS = Table(
    "reader_positions",
    "partition_id bigint, start_offset bigint, records_read bigint, valid_records bigint, "
    "rejected_records bigint, next_offset bigint",
    key=("partition_id",),
    versioned=True,
)
KNOWN_ORDERS = Table(
    "known_orders",
    f"order_id string, timestamp_ms bigint, {_POSITION}, order_date date, price decimal(18,2)",
    key=("order_id",),
    versioned=True,
)
ACCUMULATED_REVENUE = Table(
    "accumulated_revenue", _DAILY_REVENUE, key=("order_date",), versioned=True
)
ACCUMULATED_QUARANTINE = Table(
    "accumulated_quarantine",
    QUARANTINED_RECORDS.schema,
    key=("partition_id", "record_offset"),
    versioned=True,
)

# Topic backup
TOPIC_BACKUP = Table(
    "topic_backup",
    f"{INPUT_SCHEMAS['order_topic']}, record_date date",
    date_column="record_date",
    versioned=True,
)
BACKUP_MANIFEST = Table(
    "backup_manifest",
    "record_date date, partition_id bigint, records bigint, min_offset bigint, max_offset bigint, null_keys bigint, "
    "null_values bigint, value_bytes bigint, checksum bigint",
    key=("record_date", "partition_id"),
    versioned=True,
)

# Orders and the star schema
CURATED_ORDERS = Table(
    "curated_orders", f"{_ORDER}, {_ITEMS}", date_column="order_date"
)
MERGED_ORDERS = Table(
    "merged_orders",
    "order_id string, customer_id string, event_time timestamp, price decimal(18,2), item_count int",
    key=("order_id",),
    versioned=True,
)
FACT_ORDERS = Table("fact_orders", _ORDER, key=("order_id",), date_column="order_date")
FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    _ORDER_LINE,
    key=("order_id", "line_no"),
    date_column="order_date",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    f"customer_id string, {_FIRST_LAST_SEEN}, first_order_id string, order_count bigint",
    key=("customer_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    f"product_id string, {_FIRST_LAST_SEEN}, order_count bigint, last_unit_price decimal(18,2)",
    key=("product_id",),
)
DIM_DATE = Table(
    "dim_date",
    "calendar_date date, calendar_year int, calendar_quarter int, calendar_month int, day_of_month int, "
    "iso_year int, iso_week int, iso_weekday int, is_weekend boolean, has_orders boolean",
    key=("calendar_date",),
)
DAILY_REVENUE = Table("daily_revenue", _DAILY_REVENUE, key=("order_date",))
CUSTOMER_SKETCHES = Table(
    "customer_sketches", "order_date date, order_count bigint, customers binary"
)

# Run logs, data quality checks and alerts
RUN_LOG = Table(
    "run_log",
    f"run_id bigint, {_DAILY_REVENUE}, is_current boolean, is_stale boolean",
    key=("run_id",),
)
LOAD_ALERTS = Table(
    "load_alerts",
    "order_date date, alert string, run_id bigint, missing_orders bigint, missing_revenue decimal(38,2)",
    key=("order_date",),
)
QUALITY_REPORT = Table(
    "quality_report",
    "stored_date date, records bigint, null_records bigint, other_invalid bigint, duplicate_records bigint, "
    "clean_records bigint, passed boolean",
    key=("stored_date",),
)
QUALITY_FINDINGS = Table(
    "quality_findings",
    "record_id bigint, stored_date date, finding string, reasons string",
    key=("record_id",),
)
FAILED_DAY_ALERTS = Table(
    "failed_day_alerts",
    "stored_date date, records bigint, clean_records bigint, raised_at timestamp",
    key=("stored_date",),
    versioned=True,
)
HELD_ROWS = Table(
    "held_rows",
    f"{INPUT_SCHEMAS['order_archive']}, stored_date date",
    date_column="stored_date",
)
GATED_ORDERS = Table(
    "gated_orders", f"{_ORDER}, record_id bigint, stored_date date", key=("order_id",)
)
RULE_REPORT = Table(
    "rule_report",
    "rule_code string, violating_records bigint, share double, max_share double, breached boolean",
    key=("rule_code",),
)
RULE_ALERTS = Table(
    "rule_alerts",
    "rule_code string, violating_records bigint, share double, max_share double",
    key=("rule_code",),
)


def _streaming_table(name: str, schema: str, *key: str) -> Table:
    return Table(name, schema, key, versioned=True)


def _ledger_table(name: str, schema: str) -> Table:
    """Define a table of deduplicated orders with the columns a stream needs to retract them."""
    return _streaming_table(name, f"{schema}, arrived_ms bigint", "order_id")


# Tables maintained by streaming jobs
LIVE_RECEIPTS = _streaming_table("live_receipts", RECEIPTS.schema)
LIVE_QUARANTINE = _streaming_table("live_quarantine", QUARANTINED_RECORDS.schema)
DISTINCT_ORDERS = _streaming_table("distinct_orders", VALID_EVENTS.schema)
LIVE_ORDERS = _ledger_table("live_orders", f"{_ORDER}, {_ITEMS}")
LIVE_ORDER_ITEMS = _streaming_table(
    "live_order_items", _ORDER_LINE, "order_id", "line_no"
)

REVENUE_LEDGER = _ledger_table(
    "revenue_ledger", "order_id string, order_date date, price decimal(18,2)"
)
LIVE_DAILY_REVENUE = _streaming_table(
    "live_daily_revenue", _DAILY_REVENUE, "order_date"
)

FEED_LEDGER = _streaming_table("feed_ledger", LIVE_ORDERS.schema, "order_id")
FEED_DAILY_REVENUE = _streaming_table(
    "feed_daily_revenue", _DAILY_REVENUE, "order_date"
)
FEED_QUARANTINE = _streaming_table("feed_quarantine", QUARANTINED_RECORDS.schema)

LATE_ORDERS = _streaming_table(
    "late_orders",
    f"order_id string, order_date date, price decimal(18,2), record_time timestamp, {_POSITION}",
    "order_id",
)
CLOSING_LEDGER = _ledger_table(
    "closing_ledger", f"{LATE_ORDERS.schema}, is_late boolean"
)
CLOSED_DAYS = _streaming_table(
    "closed_days",
    "order_date date, on_time_orders bigint, on_time_revenue decimal(38,2), late_orders bigint, "
    "late_revenue decimal(38,2)",
    "order_date",
)

HISTORY_ORDERS = Table(
    "history_orders",
    "order_id string, customer_id string, event_time timestamp, price decimal(18,2)",
)
CUSTOMER_LEDGER = _ledger_table("customer_ledger", HISTORY_ORDERS.schema)
LIVE_CUSTOMERS = _streaming_table(
    "live_customers",
    f"customer_id string, {_FIRST_LAST_SEEN}, order_count bigint, revenue decimal(38,2)",
    "customer_id",
)

TRENDING_LEDGER = _ledger_table(
    "trending_ledger",
    "order_id string, event_time timestamp, quantities array<struct<product_id: string, quantity: bigint>>",
)
WINDOW_UNITS = _streaming_table(
    "window_units",
    "window_ms bigint, product_id string, units bigint",
    "window_ms",
    "product_id",
)
TRENDING_PRODUCTS = _streaming_table(
    "trending_products",
    "window_start timestamp, product_rank int, product_id string, units bigint",
    "window_start",
    "product_rank",
)

_RESUBMISSION_SLOT = "customer_id string, order_date date, content binary, slot bigint"
RESUBMISSION_LEDGER = _ledger_table(
    "resubmission_ledger", f"order_id string, timestamp_ms bigint, {_RESUBMISSION_SLOT}"
)
RESUBMISSION_FLAGS = _streaming_table(
    "resubmission_flags",
    f"order_id string, previous_order_id string, gap_ms bigint, {_RESUBMISSION_SLOT}",
    "order_id",
)

DAILY_RULE_ALERTS = _streaming_table(
    "daily_rule_alerts",
    "record_date date, rule_code string, violating_records bigint, records bigint, share double, max_share double",
    "record_date",
    "rule_code",
)
UNCONFIRMED_ORDERS = _streaming_table(
    "unconfirmed_orders",
    "correlation_id string, order_id string, accepted_at timestamp, final_state string",
    "correlation_id",
)
SEEN_RECORDS = _streaming_table(
    "seen_records", f"{_POSITION}, record_key binary, sent_us bigint, slot bigint"
)
PENDING_SENDS = _streaming_table(
    "waiting_sends",
    f"instance_id bigint, line_no bigint, order_id string, {_POSITION}, record_key binary, logged_us bigint, "
    "slot bigint",
    "instance_id",
    "line_no",
)
DELIVERY_MATCHES = _streaming_table(
    "delivery_matches",
    "instance_id bigint, line_no bigint, order_id string, matched boolean, ack_delay_ms bigint",
    "instance_id",
    "line_no",
)
SEND_HEALTH = _streaming_table(
    "send_health",
    "instance_id bigint, window_start timestamp, sends bigint, failures bigint, failure_share double, "
    "mean_sent_ms double, max_sent_ms bigint, alert boolean, total_sent_ms double",
    "instance_id",
    "window_start",
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
