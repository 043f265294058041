"""Dry runs of the write jobs against a data directory.

Each runs the real job in a scratch directory and returns its output, so the results can be
inspected before the job modifies production tables.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adrank.functions.dates import is_late_arrival
from adrank.models import (
    MODELS,
    TOP_CTR,
    TOP_PRODUCT,
    Model,
    ModelFrames,
    union_with_label,
)
from adrank.operators import rankings
from adrank.operators.active import get_active_ids
from adrank.operators.periods import in_lookback_window
from adrank.plans import archive, ingest, maintenance
from adrank.plans.spells import SpellHistory
from adrank.policy import RETENTION_DAYS, RUN_HOUR
from adrank.serving.answers import get_recommendations
from adrank.session import run_concurrently
from adrank.sources.dated_table import DatedTable
from adrank.sources.deliveries import parse_deliveries
from adrank.sources.scratch import scratch_folder
from adrank.sources.serving_store import ServingStore
from adrank.sources.tables import Tables

# A schedule in which two daily runs were missed.
RUNS_WITH_A_GAP = tuple(datetime(2024, 5, day, RUN_HOUR) for day in (24, 25, 28, 29))

RUNS_WEEKS_APART = (date(2024, 5, 2), date(2024, 5, 30), date(2024, 5, 31))


def create_scratch_store(
    spark: SparkSession, dump: ModelFrames | None = None
) -> ServingStore:
    """Create a serving store in a scratch directory, optionally seeded from a table dump."""
    store = ServingStore(spark, scratch_folder(spark, "serving"))
    store.import_rows(dump or {})
    return store


def raw_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file by validation outcome."""
    return ingest.validate(Tables(spark, data_dir).deliveries)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that duplicate an earlier delivery."""
    return ingest.find_duplicate_files(Tables(spark, data_dir).deliveries)


def event_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both event logs partitioned by date and return the partition manifest."""
    path = scratch_folder(spark, "archive")
    archive.archive_logs(spark, Tables(spark, data_dir).logs, path)
    return archive.build_manifest(archive.read_archive(spark, path))


def serving_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both serving tables after repairing duplicate inserts and manual reloads."""
    store = create_scratch_store(spark, Tables(spark, data_dir).serving)
    maintenance.repair_store(store)
    return union_with_label(store.read())


def late_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the CTR lists from backfilling late-arriving events."""
    tables = Tables(spark, data_dir)
    ctr_table = DatedTable(spark, scratch_folder(spark, "backfill"), TOP_CTR.schema)
    ctr_table.append(
        rankings.top_ctr(tables.ads.filter(~is_late_arrival()), tables.active)
    )
    return maintenance.backfill_late_events(ctr_table, tables.ads, tables.active)


def active_list_sync(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 31)
) -> DataFrame:
    """Build a week of view lists for previously served advertisers, then sync to the active list."""
    tables = Tables(spark, data_dir)
    recent_views_df = tables.views.filter(
        in_lookback_window(lit(as_of), RETENTION_DAYS)
    )
    table = DatedTable(spark, scratch_folder(spark, "sync"), TOP_PRODUCT.schema)
    table.append(
        rankings.top_product(
            recent_views_df, get_active_ids(tables.read("serving_product"))
        )
    )
    return maintenance.sync_active_list(
        table, TOP_PRODUCT, recent_views_df, get_active_ids(tables.active)
    )


def recommendation_spells(
    spark: SparkSession, data_dir: str, first_through: date = date(2024, 4, 25)
) -> DataFrame:
    """Build list membership intervals through ``first_through``, then merge in later dates."""
    lists = Tables(spark, data_dir).serving
    history = SpellHistory(spark, scratch_folder(spark, "spells"))
    in_initial_load = col("date") <= first_through
    history.merge({name: df.filter(in_initial_load) for name, df in lists.items()})
    history.merge(lists)
    return history.read()
