"""Shared streaming utilities: file sources, triggers and exactly-once table updates."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adrank.operators.counts import sum_measures
from adrank.operators.subtotals import aggregate_by_key_range
from adrank.schemas import (
    FLAG,
    INT,
    LIST_KEY,
    LONG,
    PRODUCT_DAY_SCHEMA,
    PRODUCT_DAY_KEY,
    PRODUCT_KEY,
    schema_of,
)
from adrank.sources.dated_table import DatedTable, Version
from adrank.sources.scratch import scratch_scope

# A date partition is compacted once it has accumulated this many writes.
MAX_WRITES_PER_PARTITION = 16

ADVERTISER_BUCKETS = 1024

REVISION_SCHEMA = schema_of(revision=LONG, marker=FLAG)


@dataclass(frozen=True)
class Batch:
    """A micro-batch and the table version it will be applied to."""

    id: int
    rows: DataFrame
    stored: Version
    cleanup: ExitStack

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until this batch completes."""
        self.cleanup.callback(df.unpersist)
        return df.persist()


class Change(NamedTuple):
    """The rows a batch writes to a table, and the date partitions they overwrite."""

    rows: DataFrame
    replaces: Sequence[date] = ()


Update = Callable[[Batch], Change]


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir``, oldest first."""
    reader = file_stream(spark).schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start(writer: DataStreamWriter, path: str, interval: str | None) -> StreamingQuery:
    """Start a query with its checkpoint under ``path``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def has_applied(version: Version, batch_id: int) -> bool:
    """Return whether a batch is already committed, as when Spark replays it after a failure.

    Spark only ever replays its latest batch. An older id means the checkpoint was lost or
    replaced, so this raises rather than silently skipping new events.
    """
    last_batch_id = version.notes.get("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(f"{version.table.path} is ahead of the stream's checkpoint")
    return last_batch_id == batch_id


def start_updating(
    stream: DataFrame,
    table: DatedTable,
    update: Update,
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a table exactly once.

    The batch id is committed atomically with the change that ``update`` returns.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.latest()
        if has_applied(version, batch_id):
            # Force evaluation: Spark only saves streaming state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ExitStack() as cleanup:
            change = update(Batch(batch_id, batch_df, version, cleanup))
            version.commit(change.rows, drop=change.replaces, batch=batch_id)
        table.purge(spare=1)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(apply_batch),
        path,
        interval,
    )


def _days_to_compact(version: Version) -> list[date]:
    return [
        day
        for day in version.dates
        if len(version.writes[day]) >= MAX_WRITES_PER_PARTITION
    ]


def reopened_days(version: Version) -> list[date]:
    """Return the dates of the existing partitions that a version appended to."""
    return [
        day for day in version.added_dates if version.writes[day] != [version.added]
    ]


class RunningCounts:
    """Incrementally updated counts per day and product.

    Each batch appends partial counts that are summed on read, so a late event does not rewrite
    its whole date partition. Partitions with many writes are compacted. Files are sorted by
    advertiser hash bucket, so looking up a few lists skips nearly all Parquet pages.
    """

    def __init__(self, spark: SparkSession, path: str, measures: Sequence[str]):
        self.measures = measures
        schema = schema_of(
            PRODUCT_DAY_SCHEMA, **dict.fromkeys(measures, LONG), bucket=INT
        )
        sort_cols = ["bucket", *PRODUCT_KEY]
        self.table = DatedTable(
            spark, path, schema, sorted_by=sort_cols, rebalance=False
        )

    def add(self, counts: DataFrame, batch_id: int, **notes: Any) -> Version:
        """Idempotently sum and append a batch's counts. Return the version that added them."""
        version = self.table.latest()
        if has_applied(version, batch_id):
            return version
        if compaction_days := _days_to_compact(version):
            version = self._commit(
                version, version.read(compaction_days), drop=compaction_days
            )
            self.table.purge()
        return self._commit(version, counts, batch=batch_id, **notes)

    def _commit(self, version: Version, counts: DataFrame, **kwargs: Any) -> Version:
        keys = ["date", *self.table.sorted_by]
        aggs = dict.fromkeys(self.measures, "sum")
        with scratch_scope():
            return version.commit(
                aggregate_by_key_range(_add_bucket_column(counts), keys, aggs), **kwargs
            )

    def added_to_reopened(self, version: Version) -> DataFrame:
        """Read the counts that a version appended to its ``reopened_days``."""
        return self.table.scan((version.added, day) for day in reopened_days(version))

    def around_added(self, version: Version) -> DataFrame:
        """Read the partial counts in the date partitions and buckets that a version wrote to."""
        days = version.added_dates
        if not reopened_days(version):
            return version.read(days)
        appended_df = self.added_to_reopened(version)
        day_buckets = appended_df.groupBy("date").agg(collect_set("bucket")).collect()
        # Page skipping only pays off on days with few updated buckets, as with late events.
        sparse = {
            day: buckets
            for day, buckets in day_buckets
            if 2 * len(buckets) < ADVERTISER_BUCKETS
        }
        partial_counts = version.read(set(days) - sparse.keys())
        if sparse:
            bucket_filter = col("bucket").isin(set().union(*sparse.values()))
            partial_counts = partial_counts.union(
                version.read(sparse).filter(bucket_filter)
            )
        return partial_counts

    def summed(self, counts: DataFrame, *extra_keys: str) -> DataFrame:
        return counts.groupBy(*PRODUCT_DAY_KEY, *extra_keys).agg(
            *sum_measures(*self.measures)
        )


def _add_bucket_column(counts: DataFrame) -> DataFrame:
    bucket = pmod(xxhash64("advertiser_id"), lit(ADVERTISER_BUCKETS))
    return counts.withColumn("bucket", bucket.cast(INT))


class VersionedLists(DatedTable):
    """A merge-on-read table of lists keyed by date and advertiser.

    Each batch appends only the lists it replaces, under a new ``revision``, and readers take the
    latest revision of each list. A ``marker`` row is the tombstone for a list that has become
    empty. Partitions with many writes are compacted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema_of(schema, REVISION_SCHEMA))

    def read(self) -> DataFrame:
        return current_lists(super().read())

    def revise(
        self, batch: Batch, updated_keys: DataFrame, lists_df: DataFrame
    ) -> Change:
        """Build the change that replaces the lists for ``updated_keys`` with ``lists_df``."""
        tombstones = updated_keys.filter(col("date").isin(batch.stored.dates))
        df = lists_df.withColumn("marker", lit(False))
        df = df.unionByName(
            tombstones.withColumn("marker", lit(True)), allowMissingColumns=True
        )
        df = df.withColumn("revision", lit(batch.id).cast(LONG))
        if compaction_days := _days_to_compact(batch.stored):
            df = df.unionByName(
                _filter_latest_revisions(batch.stored.read(compaction_days))
            )
        return Change(df, compaction_days)


def current_lists(df: DataFrame) -> DataFrame:
    """Resolve ``VersionedLists`` rows to their latest revisions. Return other tables unchanged."""
    is_versioned = set(REVISION_SCHEMA.names) <= set(df.columns)
    return (
        _filter_latest_revisions(df).drop(*REVISION_SCHEMA.names)
        if is_versioned
        else df
    )


def _filter_latest_revisions(df: DataFrame) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy(*LIST_KEY))
    is_current = (col("revision") == col("newest")) & ~col("marker")
    return df.withColumn("newest", latest_revision).filter(is_current).drop("newest")
