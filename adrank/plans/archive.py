"""Event log archive, partitioned by date so that a daily run reads only the days it needs.

Each feed is one table at ``<path>/<feed>``. New events are detected by landing time or, for logs
redelivered as full snapshots, by comparing row counts.
"""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from adrank.functions.dates import timestamp_ntz_literal
from adrank.models import union_with_label
from adrank.operators.periods import distinct_dates
from adrank.operators.subtotals import aggregate_by_key_range, repartition_by_key_range
from adrank.schemas import (
    EVENT_SCHEMAS,
    FLAG,
    LANDED_EVENT_SCHEMAS,
    LONG,
    PRODUCT_KEY,
    schema_of,
)
from adrank.session import run_concurrently
from adrank.sources.csv_tables import read_csv
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import scratch_folder, scratch_scope

# Events with a null date are flagged and stored under this sentinel, so one commit covers them too.
QUARANTINE_DAY = date.min

# Copies of a heavily duplicated event are written in chunks of this size, by different tasks.
COPIES_PER_LOT = 100_000


def _open(
    spark: SparkSession, path: str, feed: str, schema: StructType, **layout: Any
) -> DatedTable:
    return DatedTable(
        spark, f"{path}/{feed}", schema_of(schema, undated=FLAG), **layout
    )


def _to_archive_rows(events: DataFrame) -> DataFrame:
    partition_date = coalesce("date", lit(str(QUARANTINE_DAY)).cast("date"))
    return events.withColumns({"date": partition_date, "undated": col("date").isNull()})


def _from_archive_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("date", when(~col("undated"), col("date"))).drop("undated")


def archive_logs(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    path: str,
    until: datetime | None = None,
) -> None:
    """Append, unchanged, the events that landed by ``until`` and are not yet archived.

    Each log may be complete, or any extract with all events between its first and last landing
    time. These intervals are committed with the rows, so extracts may overlap, repeat and arrive
    out of order. A late-arriving event is appended to its date partition without rewriting it.
    """

    def archive_feed(feed: str) -> None:
        version = _open(spark, path, feed, LANDED_EVENT_SCHEMAS[feed]).latest()
        landed_at = col("landed_at")
        incoming = (
            logs[feed].filter(landed_at <= timestamp_ntz_literal(until))
            if until
            else logs[feed]
        )
        min_ts, max_ts = incoming.agg(F.min(landed_at), F.max(landed_at)).first()
        if min_ts is None:
            return
        spans = [
            tuple(map(datetime.fromisoformat, s))
            for s in version.notes.get("spans", [])
        ]
        new_events = incoming.filter(
            landed_at.between(
                timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
            )
        )
        for start, end in [
            span for span in spans if span[0] <= max_ts and min_ts <= span[1]
        ]:
            if start <= min_ts and max_ts <= end:
                return
            new_events = new_events.filter(
                ~landed_at.between(
                    timestamp_ntz_literal(start), timestamp_ntz_literal(end)
                )
            )
            spans.remove((start, end))
            min_ts, max_ts = min(min_ts, start), max(max_ts, end)
        spans = [
            list(map(datetime.isoformat, span))
            for span in sorted([*spans, (min_ts, max_ts)])
        ]
        version.commit(_to_archive_rows(new_events), spans=spans)

    run_concurrently(spark, archive_feed, logs)


def replace_dates(
    spark: SparkSession, logs: Mapping[str, DataFrame], path: str
) -> None:
    """Correct an archive by overwriting the date partitions present in ``logs``."""

    def overwrite_partitions(feed: str) -> None:
        table = _open(spark, path, feed, LANDED_EVENT_SCHEMAS[feed])
        archive_rows = _to_archive_rows(logs[feed])
        table.latest().commit(archive_rows, drop=distinct_dates(archive_rows))

    run_concurrently(spark, overwrite_partitions, logs)


def read_archive(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the archived events that have a date, keyed by feed."""
    return {
        feed: _open(spark, path, feed, schema)
        .read()
        .filter(~col("undated"))
        .drop("undated")
        for feed, schema in LANDED_EVENT_SCHEMAS.items()
    }


def read_quarantine(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the archived events with a null date, keyed by feed."""

    def read_feed(feed: str) -> DataFrame:
        version = _open(spark, path, feed, LANDED_EVENT_SCHEMAS[feed]).latest()
        return _from_archive_rows(version.read([QUARANTINE_DAY]).filter("undated"))

    return {feed: read_feed(feed) for feed in LANDED_EVENT_SCHEMAS}


def sync_whole_logs(spark: SparkSession, raw_dir: str, path: str) -> DataFrame:
    """Append the events in the full snapshot ``<raw_dir>/<feed>.csv`` that are not yet archived.

    These events have no IDs or landing times, so identical rows are compared by count: an event
    stored twice and delivered five times is appended three times. Nothing is ever deleted. Returns
    each event that had copies appended, with ``stored_before`` and ``added``.
    """

    def sync_feed(feed: str) -> DataFrame:
        table = _open(
            spark,
            path,
            feed,
            EVENT_SCHEMAS[feed],
            sorted_by=PRODUCT_KEY,
            rebalance=False,
        )
        version = table.latest()
        staging_path = f"{scratch_folder(spark, 'new-events')}/rows"
        delivered = _to_archive_rows(
            read_csv(spark, f"{raw_dir}/{feed}.csv", EVENT_SCHEMAS[feed])
        )
        key = ["date", *delivered.drop("date").columns]
        with scratch_scope():
            new_events = _find_new_events(version.read(), delivered, key)
            new_events.write.parquet(staging_path, compression="zstd")
        new_events = spark.read.schema(new_events.schema).parquet(staging_path)
        version.commit(_replicate_events(new_events, key))
        return _from_archive_rows(new_events)

    return union_with_label(
        dict(zip(EVENT_SCHEMAS, run_concurrently(spark, sync_feed, EVENT_SCHEMAS))),
        "feed",
    )


def _find_new_events(
    stored: DataFrame, delivered: DataFrame, key: list[str]
) -> DataFrame:
    """Return the events that occur more often in ``delivered`` than in ``stored``."""
    is_stored = (col("side") == "stored").cast(LONG)
    count_exprs = {"stored_before": is_stored, "added": 1 - 2 * is_stored}
    combined = union_with_label(
        {"stored": stored, "delivered": delivered}, "side"
    ).withColumns(count_exprs)
    events = aggregate_by_key_range(combined, key, dict.fromkeys(count_exprs, "sum"))
    return events.filter(col("added") > 0).select(*delivered.columns, *count_exprs)


def _replicate_events(new_events: DataFrame, key: list[str]) -> DataFrame:
    """Replicate each event ``added`` times, range-partitioned by ``key``."""
    chunk_offsets = sequence(lit(0), col("added") - 1, lit(COPIES_PER_LOT))
    chunk_size = least(col("added") - col("lot"), lit(COPIES_PER_LOT))
    is_frequent = col("added") > COPIES_PER_LOT
    row_counts = dict(new_events.groupBy(is_frequent).agg(F.sum("added")).collect())
    chunks = new_events.withColumn("lot", explode(chunk_offsets))
    # Range partitioning balances chunk counts, not sizes, so partition frequent events separately.
    rare_chunks, frequent_chunks = (
        repartition_by_key_range(
            chunks.filter(is_frequent == flag), [*key, "lot"], row_counts.get(flag, 0)
        )
        for flag in (False, True)
    )
    return rare_chunks.union(frequent_chunks).withColumn(
        "copy", explode(sequence(lit(1), chunk_size))
    )[key]


def build_manifest(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each feed and date: row count, distinct advertisers, first and last landing time."""
    return (
        union_with_label(logs, "feed")
        .groupBy("feed", "date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("advertiser_id").alias("advertisers"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
