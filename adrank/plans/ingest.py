"""Ingestion of delivered CSV files into event tables, and pre-ingestion validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, sha2, struct, when

from adrank.operators.joins import join_lookup
from adrank.schemas import ADS_FEED, EVENT_SCHEMAS, TEXT, schema_of
from adrank.sources.deliveries import EVENT_COLUMNS, FILE, OUTCOMES, parse_deliveries
from adrank.sources.editions import current_edition, new_edition

QUARANTINE = "quarantine"

# Output schema of ``route_lines``. ``table`` is the target partition: a feed or the quarantine.
ROUTED_SCHEMA = schema_of(
    schema_of(file_name=TEXT, feed=TEXT),
    EVENT_SCHEMAS[ADS_FEED],
    reason=TEXT,
    line=TEXT,
    table=TEXT,
)


def route_lines(lines: DataFrame) -> DataFrame:
    """Map validated lines to ``ROUTED_SCHEMA``: the event if accepted, else raw line and reason."""
    is_accepted = col("outcome") == "accepted"
    return lines.select(
        "file_name",
        "feed",
        *[when(is_accepted, col(name)).alias(name) for name in EVENT_COLUMNS],
        when(~is_accepted, col("outcome")).alias("reason"),
        when(~is_accepted, col("line")).alias("line"),
        when(is_accepted, col("feed")).otherwise(QUARANTINE).alias("table"),
    )


def routed_folder(out_dir: str) -> str:
    """Return the root path for ingest editions or streaming batches, partitioned by ``table``."""
    return f"{out_dir}/ingested"


def ingest(lines: DataFrame, out_dir: str) -> None:
    """Write validated lines to one table per feed and a quarantine, replacing any previous ingest.

    The three tables are partitions of a single write, so every line is parsed once.
    """
    with new_edition(lines.sparkSession, routed_folder(out_dir)) as edition_dir:
        route_lines(lines).write.partitionBy("table").parquet(edition_dir)


def _read_tables(spark: SparkSession, out_dir: str, *table_names: str) -> DataFrame:
    root_dir = routed_folder(out_dir)
    routed = spark.read.schema(ROUTED_SCHEMA).parquet(
        current_edition(spark, root_dir) or root_dir
    )
    return routed.filter(col("table").isin(*table_names))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the accepted events of both feeds, each with its ``file_name`` and ``feed``."""
    return _read_tables(spark, out_dir, *EVENT_SCHEMAS).select(
        "file_name", "feed", *EVENT_COLUMNS
    )


def read_ingested_logs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read the accepted events as one DataFrame per feed."""
    return {
        feed: _read_tables(spark, out_dir, feed).select(*EVENT_SCHEMAS[feed].names)
        for feed in EVENT_SCHEMAS
    }


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rejected lines as (file_name, feed, reason, line)."""
    return _read_tables(spark, out_dir, QUARANTINE).select(
        "file_name", "feed", "reason", "line"
    )


def count_outcomes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and by validation outcome."""
    counts = lines.groupBy(FILE).agg(
        count("line").alias("data_lines"),
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES],
    )
    return files.join(counts, FILE, "left").fillna(0)


def validate(deliveries: DataFrame) -> DataFrame:
    """Run ``count_outcomes`` for every delivery of a known feed."""
    files = deliveries.filter(col("feed").isin(*EVENT_SCHEMAS)).select(FILE)
    return count_outcomes(files, parse_deliveries(deliveries))


def find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Return files with the same feed and body as an earlier file, along with the original's name.

    Events have no ID, so double counting can only be detected at the file level. Digests are
    shuffled instead of file bodies.
    """
    files = deliveries.select(
        "file_name",
        "feed",
        "landed_at",
        sha2("body", 256).alias("digest"),
        octet_length("body").cast("long").alias("body_bytes"),
    )
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    duplicate_groups = (
        files.groupBy("feed", "digest")
        .agg(earliest_file.alias("original_file"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(files, duplicate_groups, ["feed", "digest"])
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "feed", "original_file", "copies", "body_bytes")
    )
