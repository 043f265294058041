"""Read and write CSV tables with headers, preserving values on a round trip."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    input_file_name,
    lit,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import StructField, StructType

from adrank.functions.dates import parse_date
from adrank.schemas import DATE, TEXT
from adrank.sources.editions import current_edition, new_edition

# RFC 4180 quoting without trimming. By default Spark treats a backslash as an escape character
# and trims whitespace on write, either of which would corrupt IDs.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# About 100 MB of events per file, a reasonable input size for one task.
ROWS_PER_FILE = 2_000_000

# Even the fastest level compresses events to well under half their size.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, matching ``schema`` by name.

    Only empty fields are null: ``NA``, ``null`` and ``007301`` are preserved as IDs. Doubles accept
    ``inf`` and ``Infinity``. A missing column raises ``ValueError`` immediately; a malformed line
    or an unparseable value fails the job, even if the row would be filtered out downstream.

    Splitting a file across tasks is only safe if each line is one record, so a pre-scan detects
    unsplittable files, which are read by one task each. ``multiline`` skips the pre-scan and
    treats every file as unsplittable. The result is the same either way.
    """

    def read_files(whole_files: bool, file_filter: Column) -> DataFrame:
        raw_df = _reader(spark, whole_files).csv(path)
        missing = [name for name in schema.names if name not in raw_df.columns]
        if missing:
            raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
        return raw_df.filter(file_filter).select(
            *[_cast_field(field).alias(field.name) for field in schema]
        )

    unsplittable = [] if multiline else _unsplittable_files(spark, path)
    if not unsplittable:
        return read_files(multiline, lit(True))
    is_unsplittable = col("_metadata.file_path").isin(unsplittable)
    return read_files(False, ~is_unsplittable).union(read_files(True, is_unsplittable))


def _reader(spark: SparkSession, whole_files: bool) -> DataFrameReader:
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**CSV_OPTIONS, **strict_options, multiLine=whole_files)


def _unsplittable_files(spark: SparkSession, path: str) -> list[str]:
    """Find files containing a quoted line break or a whitespace-only line."""
    line = col("value")
    has_unbalanced_quote = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    files_df = (
        spark.read.text(path)
        .filter(has_unbalanced_quote | is_blank)
        .select("_metadata.file_path")
    )
    return [row[0] for row in files_df.distinct().collect()]


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType == TEXT:
        return raw_value
    # input_file_name() also stops the optimizer from pushing filters or joins below validation.
    error_context = lit(" in "), input_file_name()
    if field.dataType == DATE:
        return parse_date(raw_value, *error_context)
    error = raise_error(
        concat(lit(f"unreadable {field.name}: "), raw_value, *error_context)
    )
    return when(
        raw_value.isNotNull(), coalesce(raw_value.try_cast(field.dataType), error)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new CSV directory. Fails if the path already exists."""
    df.write.options(**CSV_OPTIONS).csv(path)


def csv_writer(
    df: DataFrame, rows_per_file: int = ROWS_PER_FILE, gzip: bool = False
) -> DataFrameWriter:
    """Return a CSV writer that caps rows per file so that files do not need splitting."""
    return df.write.options(
        **CSV_OPTIONS, **(GZIP_OPTIONS if gzip else {}), maxRecordsPerFile=rows_per_file
    )


def replace_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, gzip: bool = False
) -> None:
    """Write a DataFrame as the next edition of a CSV output, capping rows per file."""
    with new_edition(df.sparkSession, path) as edition_dir:
        csv_writer(df, rows_per_file, gzip).csv(edition_dir)


def read_current_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest edition written by ``replace_csv``, falling back to plain CSV at ``path``.

    Editions skip the pre-scan because their files are small and their header is known.
    """
    edition = current_edition(spark, path)
    if edition is None:
        return read_csv(spark, path, schema)
    string_schema = StructType([StructField(name, TEXT) for name in schema.names])
    raw_df = _reader(spark, whole_files=True).schema(string_schema).csv(edition)
    return raw_df.select(*[_cast_field(field).alias(field.name) for field in schema])
