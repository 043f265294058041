"""Date and time helpers. Timestamps are UTC TIMESTAMP_NTZ, unaffected by the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    date_sub,
    lit,
    make_dt_interval,
    raise_error,
    weekday,
    when,
)

from adrank.policy import RUN_HOUR

# Full-string match for year-month-day; zero padding of the month and day is optional.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def try_parse_date(text: Column) -> Column:
    """Parse a date formatted as ``2024-06-01`` or ``2024-6-1``; return null for anything else."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column, *error_context: Column) -> Column:
    """Parse like ``try_parse_date``, but fail the job on an invalid date. Nulls pass through."""
    error_message = concat(lit("not a year-month-day date: "), text, *error_context)
    return when(
        text.isNotNull(), coalesce(try_parse_date(text), raise_error(error_message))
    )


def format_date(date_col: Column) -> Column:
    """Format a date as an ISO 8601 string."""
    return date_format(date_col, "yyyy-MM-dd")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before ``date_col``."""
    return date_sub(date_col, weekday(date_col))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def scheduled_load_time(date_col: Column) -> Column:
    """Return the scheduled time of the daily run that loads ``date_col``.

    This is both the arrival cutoff for that date's events and the time its lists become available.
    """
    return date_col.cast("timestamp_ntz") + make_dt_interval(lit(1), lit(RUN_HOUR))


def is_late_arrival() -> Column:
    """Check whether an event landed after the scheduled load time for its date."""
    return col("landed_at") > scheduled_load_time(col("date"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to a later ``end``."""
    return (end - start).cast("interval minute").cast("long")
