"""Persistent history of when each product entered and left each recommendation list.

The serving tables retain only one week of data. A spell is an interval of consecutive days on
which a model recommended a product. Spells are partitioned by end date, so a merge rewrites only
the open intervals and never the closed ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from adrank.models import MODELS, ModelFrames, union_with_label
from adrank.operators.runs import merge_runs, to_single_day_runs
from adrank.schemas import (
    DATE,
    INT,
    PRODUCT_SCHEMA,
    PRODUCT_DAY_KEY,
    PRODUCT_KEY,
    schema_of,
)
from adrank.session import run_concurrently
from adrank.sources.dated_table import DatedTable

SPELLS_SCHEMA = schema_of(PRODUCT_SCHEMA, first_date=DATE, last_date=DATE, days=INT)


class SpellHistory:
    """List membership history stored at ``path``, with one table per model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: DatedTable(spark, f"{path}/{name}", SPELLS_SCHEMA, by="last_date")
            for name in MODELS
        }

    def merge(self, lists: ModelFrames) -> None:
        """Incrementally merge rows dated after the history's latest date, ignoring all others."""

        def merge_model(name: str) -> None:
            version = self.tables[name].latest()
            incoming_df = lists[name].select(*PRODUCT_DAY_KEY).distinct()
            if version.newest_date:
                incoming_df = incoming_df.filter(col("date") > version.newest_date)
            open_dates = version.dates[-1:]
            intervals_df = (
                version.read(open_dates)
                .drop("days")
                .unionByName(to_single_day_runs(incoming_df))
            )
            version.commit(merge_runs(intervals_df, PRODUCT_KEY), drop=open_dates)
            version.table.purge(spare=1)

        run_concurrently(self.spark, merge_model, lists)

    def read(self) -> DataFrame:
        """Return all intervals. ``valid_to`` is null for those open on the model's latest date."""

        def read_intervals(table: DatedTable) -> DataFrame:
            version = table.latest()
            valid_to = nullif(col("last_date"), lit(version.newest_date))
            valid_from = col("first_date").alias("valid_from")
            return version.read().select(
                *PRODUCT_KEY, valid_from, valid_to.alias("valid_to"), "days"
            )

        return union_with_label(
            {name: read_intervals(table) for name, table in self.tables.items()}
        )
