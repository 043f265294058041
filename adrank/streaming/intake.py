"""Streaming ingestion: delivered files to event tables, and event streams to filtered logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_date,
)
from pyspark.sql.streaming import StreamingQuery

from adrank.models import union_with_label
from adrank.operators.active import repeat_per_listing
from adrank.plans.ingest import route_lines, routed_folder
from adrank.schemas import DATE, LANDED_EVENT_SCHEMAS, TEXT, schema_of
from adrank.sources.dated_table import DatedTable
from adrank.sources.deliveries import Inbox, open_inbox
from adrank.sources.location import Location, OwnedFolder
from adrank.sources.scratch import scratch_scope
from adrank.streaming.runtime import file_stream, has_applied, start

TAKEN_FILES = schema_of(file_name=TEXT, feed=TEXT, digest=TEXT, date=DATE)

FILES_PER_BATCH = 10_000

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def start_ingest(
    spark: SparkSession, inbox: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV files as they land in an inbox, deduplicating them by content.

    Use the readers in ``adrank.plans.ingest`` to load the events and rejected lines under ``path``.
    The stream carries only file paths. Duplicates are detected by digest, so no content is shuffled
    and files can be any size. A file that is rejected entirely is reported once.

    Each batch opens only its own files. A run without a trigger interval scans the inbox for hidden
    files once, regardless of the number of batches.
    """
    spark, find_hidden = _session_for_small_files(spark), True
    processed_files, output_dir = DatedTable(
        spark, f"{path}/files", TAKEN_FILES
    ), routed_folder(path)
    Location(spark, output_dir).make_folder()

    def process_batch(file_paths: DataFrame, batch_id: int) -> None:
        nonlocal find_hidden
        version, target = processed_files.latest(), Location(
            spark, f"{output_dir}/batch={batch_id}"
        )
        if has_applied(version, batch_id) and target.exists():
            return
        with scratch_scope():
            incoming = open_inbox(
                spark, inbox, [row[0] for row in file_paths.collect()], find_hidden
            )
            if not has_applied(version, batch_id):
                version = version.commit(
                    _deduplicate_files(incoming, version.read()), batch=batch_id
                )
                find_hidden = bool(every)
            staging_dir = OwnedFolder(Location(spark, path), "draft-")
            try:
                routed = route_lines(incoming.only(version.read_added()).lines())
                routed.write.partitionBy("table").parquet(str(staging_dir))
                staging_dir.move_to(target)
            finally:
                staging_dir.delete()

    reader = file_stream(spark).format("binaryFile").schema(BINARY_FILE)
    files = reader.load(
        inbox, recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return start(
        files.select("_metadata.file_path").writeStream.foreachBatch(process_batch),
        path,
        every,
    )


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Clone and tune the session. By default, Spark runs a task per file just to get its size."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    session.conf.set("spark.sql.files.openCostInBytes", "128k")
    return session


def _deduplicate_files(incoming: Inbox, processed_files: DataFrame) -> DataFrame:
    """Return one unprocessed file per feed and digest. Rejected files use problem and file name."""
    rejected = incoming.files.dropna(subset="problem")
    rejected = rejected.withColumn("digest", concat_ws(" ", "problem", "file_name"))
    return (
        incoming.digests()
        .unionByName(rejected.drop("problem"))
        .groupBy("feed", "digest")
        .agg(F.min("file_name").alias("file_name"))
        .join(processed_files, ["feed", "digest"], "left_anti")
        .withColumn("date", current_date())
    )


def ingest_summary(events: DataFrame) -> DataFrame:
    """Count ingested events and distinct products per feed, date and advertiser."""
    return events.groupBy("feed", "date", "advertiser_id").agg(
        count("*").alias("events"), count_distinct("product_id").alias("products")
    )


def start_active_filter(
    logs: Mapping[str, DataFrame],
    active: DataFrame,
    path: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each feed's events to its filtered log, once per matching row in ``active``."""

    def start_feed(feed: str) -> StreamingQuery:
        writer = repeat_per_listing(logs[feed], active).writeStream.format("parquet")
        return start(
            writer.option("path", f"{path}/{feed}/events"), f"{path}/{feed}", every
        )

    return [start_feed(feed) for feed in logs]


def read_filtered_logs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {
        feed: spark.read.schema(schema).parquet(f"{path}/{feed}/events")
        for feed, schema in LANDED_EVENT_SCHEMAS.items()
    }


def arrival_summary(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count all events and those with a null date per feed, advertiser and arrival date."""
    return (
        union_with_label(logs, "feed")
        .groupBy(
            "feed", "advertiser_id", col("landed_at").cast("date").alias("landed_date")
        )
        .agg(
            count("*").alias("events"), count_if(col("date").isNull()).alias("undated")
        )
    )
