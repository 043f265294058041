"""Filters and windows on ``date``. Filters are pushed down and prune date partitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
)

from adrank.policy import HISTORY_DAYS, LOAD_FLOOR, RETENTION_DAYS


def distinct_dates(df: DataFrame, date_col: str = "date") -> list[date]:
    """Collect the distinct non-null dates, sorted. One value per day keeps the result small."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def newest_date(df: DataFrame) -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def get_load_watermark(
    serving_df: DataFrame, default_date: date = LOAD_FLOOR
) -> DataFrame:
    """Return one row with a serving table's latest date, or ``default_date`` if it is empty."""
    return serving_df.agg(
        coalesce(F.max("date"), lit(default_date)).alias("loaded_through")
    )


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Keep rows from the latest date overall, which may not be every advertiser's latest."""
    return df.filter(col("date") == newest_date(df))


def filter_completed_days(df: DataFrame, as_of: date) -> DataFrame:
    """Keep rows dated strictly before ``as_of``."""
    return df.filter(col("date") < as_of)


def in_lookback_window(as_of: Column, days: int = HISTORY_DAYS) -> Column:
    """Return whether ``date`` falls within the ``days`` days before ``as_of``."""
    return col("date").between(date_sub(as_of, days), date_sub(as_of, 1))


def retention_start_date(as_of: date, days: int = RETENTION_DAYS) -> date:
    """Return the earliest date that a serving table retains after the run on ``as_of``."""
    return as_of - timedelta(days=days)


def preceding_days_window(key: Sequence[str], days: int) -> WindowSpec:
    """Return a window over the preceding ``days`` calendar days. Expects one row per key and day."""
    return Window.partitionBy(*key).orderBy(unix_date("date")).rangeBetween(-days, -1)


def explode_trailing_windows(daily_df: DataFrame, days: int) -> DataFrame:
    """Replicate each row for every ``date`` whose trailing window of ``days`` days contains it.

    ``age`` is the number of days from the row's original date to that date.
    """
    exploded = daily_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return exploded.withColumn("date", date_add("date", "age"))
