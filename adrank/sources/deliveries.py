"""Parse and validate delivered CSV files, which may have differing headers or corrupt content.

An inbox has one directory per feed, ``<inbox>/<feed>/``, with files nested at any depth. A file's
name is its path relative to that directory.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from adrank.functions.dates import try_parse_date
from adrank.functions.text import parse_csv_line
from adrank.operators.joins import join_lookup
from adrank.schemas import ADS_FEED, EVENT_SCHEMAS
from adrank.sources.location import Location, fetch_paths
from adrank.sources.scratch import materialize

FILE = ["file_name", "feed"]

# Validation outcomes for a data line, in evaluation order.
OUTCOMES = ("bad_header", "malformed", "missing_value", "bad_date", "accepted")

# Reasons for rejecting an entire file.
HIDDEN_NAME = "hidden_name"
UNREADABLE = "unreadable"

# Hadoop reserves these names for in-progress uploads and metadata, and Spark never reads them.
HIDDEN = r"(^|/)[_.]|\._COPYING_(/|$)"

COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

EVENT_COLUMNS = EVENT_SCHEMAS[ADS_FEED].names

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Inbox:
    """An inbox snapshot. ``files`` lists each file_name and feed, with its ``problem`` if any.

    Files are read line by line, with large files split across tasks. The lines are materialized
    once so that header detection, file comparison and parsing all see the same data.
    """

    files: DataFrame
    _text: DataFrame
    _splits: DataFrame

    def lines(self) -> DataFrame:
        """Validate lines like ``parse_deliveries``, adding a null-line row per rejected file."""
        data_df = self._numbered().filter(col("number") > col("header_number"))
        lines_df = data_df.withColumn("line", _strip_trailing_cr(col("value"))).filter(
            col("line") != ""
        )
        rejected_df = self.files.dropna(subset="problem").withColumnRenamed(
            "problem", "outcome"
        )
        return _validate_lines(lines_df).unionByName(
            rejected_df, allowMissingColumns=True
        )

    def digests(self) -> DataFrame:
        """Compute a content ``digest`` per non-empty file, shuffling only partial aggregates."""
        hashes = [xxhash64(lit(seed), "number", "value") for seed in range(2)]
        # A byte order mark or missing trailing newline affects the file size but not the lines.
        size_delta = F.max("plain_size") - F.sum(octet_length("value") + 1)
        digest = concat_ws(" ", *map(bit_xor, hashes), zeroifnull(size_delta))
        return self._numbered().groupBy(FILE).agg(digest.alias("digest"))

    def only(self, files: DataFrame) -> Inbox:
        selected_df, splits_df = (
            df.join(files, FILE, "left_semi") for df in (self.files, self._splits)
        )
        return replace(self, files=selected_df, _splits=splits_df)

    def _numbered(self) -> DataFrame:
        lines_df = join_lookup(self._text, self._splits, ["uri", "split_start"])
        return lines_df.withColumn("number", col("place") + col("shift"))


def open_inbox(
    spark: SparkSession,
    inbox: str,
    uris: Collection[str] | None = None,
    find_hidden: bool = True,
) -> Inbox:
    """Read all files in an inbox, or only those whose ``_metadata.file_path`` is in ``uris``.

    ``find_hidden`` requires listing the entire inbox, which is otherwise avoided with ``uris``.
    """
    root = Location(spark, inbox)
    depth = urlsplit(str(root), allow_fragments=False).path.rstrip("/").count("/") + 1

    def load_text(paths: list[str]) -> tuple[DataFrame, set[str]]:
        text = (
            spark.read.options(lineSep="\n", recursiveFileLookup=True)
            .format("text")
            .load(paths)
        )
        input_paths = {
            _relative_path(uri, depth)
            for uri in fetch_paths(spark, text._jdf.inputFiles())
        }
        return text, {path for path in input_paths if not re.search(HIDDEN, path)}

    text, visible = load_text(
        [inbox] if uris is None else [_escape_glob_path(uri) for uri in uris]
    )
    problems = {}
    if find_hidden:
        all_visible = visible if uris is None else load_text([inbox])[1]
        problems = dict.fromkeys(_hidden_paths(root, "", all_visible), HIDDEN_NAME)
    if any(re.search(COMPRESSED, path) for path in visible):
        text, unreadable_paths = _skip_unreadable_files(text, depth)
        problems |= dict.fromkeys(unreadable_paths, UNREADABLE)

    lines_df = text.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    lines_df = materialize(lines_df, "inbox")
    return Inbox(
        _file_list(spark, dict.fromkeys(visible) | problems),
        lines_df,
        _splits(lines_df, depth),
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _relative_path(uri: str, depth: int) -> str:
    """Return a file's path relative to the inbox, whose prefix contains ``depth`` slashes."""
    return unquote(urlsplit(uri).path).split("/", depth)[-1]


def _relative_path_column(uri: Column, depth: int) -> Column:
    # A plus sign is literal in a URI path, but url_decode would turn it into a space.
    path = F.replace(regexp_replace(uri, r"\A\w+:(//[^/]*)?", ""), lit("+"), lit("%2B"))
    return get(split(url_decode(path), "/", depth + 1), depth)


def _hidden_paths(
    folder: Location, prefix: str, visible: Collection[str]
) -> Iterator[str]:
    for name in folder.names():
        if re.search(HIDDEN, name):
            yield prefix + name
        elif prefix + name not in visible:
            yield from _hidden_paths(folder / name, f"{prefix}{name}/", visible)


def _skip_unreadable_files(text: DataFrame, depth: int) -> tuple[DataFrame, list[str]]:
    """Scan compressed files in full, excluding one failed file per retry until the scan passes."""
    unreadable_paths = []
    while True:
        try:
            text.filter(col("_metadata.file_name").rlike(COMPRESSED)).count()
            return text, unreadable_paths
        except Py4JJavaError as error:
            file_match = re.search(
                r"FAILED_READ_FILE.* reading file (\S+)\.\s", str(error)
            )
            if (
                not file_match
                or (path := _relative_path(file_match[1], depth)) in unreadable_paths
            ):
                raise
        unreadable_paths.append(path)
        text = text.filter(
            _relative_path_column(col("_metadata.file_path"), depth) != path
        )


def _file_list(spark: SparkSession, problems: dict[str, str | None]) -> DataFrame:
    entries = ((*path.partition("/"), problem) for path, problem in problems.items())
    files = [
        {"file_name": name, "feed": feed, "problem": problem}
        for feed, _, name, problem in entries
        if feed in EVENT_SCHEMAS and name
    ]
    schema = pa.schema(dict.fromkeys([*FILE, "problem"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(files, schema))


def _splits(lines_df: DataFrame, depth: int) -> DataFrame:
    """Return each input split's file, header and ``shift`` (offset from row ID to line number)."""
    non_empty_line = when(~col("value").isin("", "\r"), struct("place", "value"))
    file_window = Window.partitionBy("uri")
    path = _relative_path_column(col("uri"), depth)
    lines_before = F.sum("lines").over(file_window.orderBy("split_start")) - col(
        "lines"
    )
    first_line = struct(
        (col("filled.place") + col("shift")).alias("number"), "filled.value"
    )
    path_parts = split(path, "/", 2)
    splits_df = (
        lines_df.groupBy("uri", "file_size", "split_start")
        .agg(
            count("*").alias("lines"),
            F.min("place").alias("first"),
            F.min(non_empty_line).alias("filled"),
        )
        .withColumn("shift", lines_before - col("first"))
        .withColumn(
            "header",
            F.min(when(col("filled").isNotNull(), first_line)).over(file_window),
        )
        .filter(get(path_parts, 0).isin(*EVENT_SCHEMAS) & ~path.rlike(HIDDEN))
        .select(
            "uri",
            "split_start",
            "shift",
            get(path_parts, 1).alias("file_name"),
            get(path_parts, 0).alias("feed"),
            when(~path.rlike(COMPRESSED), col("file_size")).alias("plain_size"),
            col("header.number").alias("header_number"),
            _layout(_strip_trailing_cr(col("header.value"))).alias("layout"),
        )
    )
    return materialize(splits_df, "inbox-splits")


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse and validate (file_name, feed, body) rows, returning one row per data line.

    Lines end in LF or CRLF, or in a trailing CR if the file was truncated. Empty lines and a
    leading byte order mark are skipped. The first line is the header. The result has file_name,
    feed, line, an outcome from ``OUTCOMES`` and the event columns, which are valid only for
    accepted lines. No shuffle is required.
    """
    body = col("body")
    text = when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    terminated_text = concat(text, lit("\n"))
    lines = array_remove(
        split(F.replace(terminated_text, lit("\r\n"), lit("\n")), "\n"), ""
    )
    # A non-outer explode makes Spark infer a non-empty filter, which splits every body again.
    exploded_lines = posexplode_outer("lines").alias("place", "line")
    return _validate_lines(
        deliveries_df.filter(col("feed").isin(*EVENT_SCHEMAS))
        .select(*FILE, lines.alias("lines"))
        .withColumn("layout", _layout(get("lines", 0)))
        .select(*FILE, "layout", exploded_lines)
        .filter(col("place") > 0)
    )


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _layout(header: Column) -> Column:
    """Return the header's field count and each event column's 1-based position (0 if absent)."""
    names = coalesce(parse_csv_line(header), array())
    positions = [
        array_position(names, name).cast("int").alias(name) for name in EVENT_COLUMNS
    ]
    return struct(size(names).alias("width"), *positions)


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    def null_unless_required(name: str, value: Column) -> Column:
        return when(col("feed") == ADS_FEED, value) if name == "type" else value

    positions = {
        name: null_unless_required(name, col("layout")[name]) for name in EVENT_COLUMNS
    }
    parsed_df = (
        lines_df.withColumn("fields", parse_csv_line(col("line")))
        .withColumns(
            {name: get("fields", position - 1) for name, position in positions.items()}
        )
        .withColumn("day", try_parse_date(col("date")))
    )
    outcome = (
        when(least(*positions.values()) == 0, "bad_header")
        .when(~array_size("fields").eqNullSafe(col("layout.width")), "malformed")
        .when(least(*EVENT_COLUMNS) == "", "missing_value")
        .when(col("day").isNull(), "bad_date")
        .otherwise("accepted")
    )
    validated_df = parsed_df.withColumn("outcome", outcome).withColumn(
        "date", col("day")
    )
    return validated_df.select("file_name", "feed", "line", "outcome", *EVENT_COLUMNS)
