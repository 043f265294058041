"""Runs of consecutive calendar days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from adrank.operators.counts import sum_measures


def to_single_day_runs(df: DataFrame) -> DataFrame:
    """Convert each row's ``date`` to a one-day run from ``first_date`` to ``last_date``."""
    return df.withColumns({"first_date": col("date"), "last_date": col("date")}).drop(
        "date"
    )


def merge_runs(
    runs: DataFrame, key: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent runs (``first_date`` to ``last_date``) for each key.

    Measures are summed, and ``days`` is the length of the merged run. Aggregate events to one row
    per key and day first, so that each window partition is bounded by the number of days.
    """
    window = Window.partitionBy(*key).orderBy("first_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = datediff("first_date", prev_max_end) <= 1
    return (
        runs.withColumn("opens", when(continues_run, None).otherwise(col("first_date")))
        .withColumn("first_date", F.max("opens").over(window))
        .groupBy(*key, "first_date")
        .agg(F.max("last_date").alias("last_date"), *sum_measures(*measures))
        .withColumn("days", datediff("last_date", "first_date") + 1)
    )
