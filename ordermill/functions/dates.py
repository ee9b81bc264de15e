"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
DAY_MILLIS = 1_000 * DAY_SECONDS


def midnight_millis(day: date) -> int:
    """Return the start of the UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MILLIS


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / {DAY_SECONDS}) AS INT))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.expr(
        f"CAST(pmod(unix_seconds({timestamp_col}), {DAY_SECONDS}) DIV {HOUR_SECONDS} AS INT)"
    )


def floor_timestamp(timestamp_col: str, seconds: int) -> Column:
    """Round a timestamp down to the start of its ``seconds``-long window, aligned to the epoch (UTC midnight)."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / {seconds}) * {seconds})"
    )


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1
