"""A table of daily product counts, updated incrementally instead of recomputed from history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adrank.operators.counts import union_traffic
from adrank.operators.periods import distinct_dates
from adrank.operators.subtotals import aggregate_by_key_range
from adrank.schemas import (
    INT,
    LONG,
    PRODUCT_DAY_SCHEMA,
    PRODUCT_DAY_KEY,
    PRODUCT_KEY,
    schema_of,
)
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import scratch_scope

DAILY_COUNTS_SCHEMA = schema_of(
    PRODUCT_DAY_SCHEMA,
    click=LONG,
    impression=LONG,
    views=LONG,
    first_batch=INT,
    last_batch=INT,
)


def open_daily_counts(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(
        spark, path, DAILY_COUNTS_SCHEMA, sorted_by=PRODUCT_KEY, rebalance=False
    )


def merge_batch(
    table: DatedTable, batch_id: int, ads: DataFrame, views: DataFrame
) -> None:
    """Merge a batch of events into the table, unless ``batch_id`` was already applied.

    Only the date partitions present in the batch are rewritten. The rows and the batch ID are
    committed atomically, so a batch is counted exactly once even if it is replayed.
    """
    version = table.latest()
    applied_batches = version.notes.get("batches", [])
    if batch_id in applied_batches:
        return
    affected_dates = distinct_dates(ads.select("date").union(views.select("date")))
    batch_cols = {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
    incoming = union_traffic(ads, views).withColumns(batch_cols)
    combined = version.read(affected_dates).unionByName(
        incoming.select(*DAILY_COUNTS_SCHEMA.names)
    )
    aggregations = dict(
        click="sum", impression="sum", views="sum", first_batch="min", last_batch="max"
    )
    with scratch_scope():
        merged = aggregate_by_key_range(combined, PRODUCT_DAY_KEY, aggregations)
        version.commit(
            merged, drop=affected_dates, batches=[*applied_batches, batch_id]
        )
    table.purge(spare=1)
