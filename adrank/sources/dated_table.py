"""A date-partitioned Parquet table with atomic commits.

A plain partitioned append becomes visible file by file. If it fails midway, readers see a partial
partition and the next load treats that date as complete. Here each write goes to its own
directory, and a small manifest lists the directories that make up the table::

    <path>/data/write=<id>/date=2024-05-01/part-*.parquet
    <path>/versions/00000007.json

Readers use the latest manifest, so they never see uncommitted writes. Concurrency is optimistic:
a commit fails if another writer has committed since the table was read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from adrank.schemas import TEXT, schema_of
from adrank.sources.location import Location, OwnedFolder

log = logging.getLogger(__name__)

WRITE_PREFIX = "write="


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The failed write is not published."""


@dataclass(frozen=True)
class Version:
    """An immutable table snapshot, unaffected by later commits."""

    table: DatedTable
    number: int = 0
    # Write directories for each date partition, oldest first.
    writes: Mapping[date, list[str]] = field(default_factory=dict)
    # Job metadata committed with the data, such as applied batches.
    notes: Mapping[str, Any] = field(default_factory=dict)
    # The write directory added by this version, if any.
    added: str | None = None

    @property
    def dates(self) -> list[date]:
        return sorted(self.writes)

    @property
    def newest_date(self) -> date | None:
        return max(self.writes, default=None)

    @property
    def added_dates(self) -> list[date]:
        return [day for day in self.dates if self.added in self.writes[day]]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions, or all partitions by default."""
        selected_dates = self.dates if dates is None else set(dates)
        return self.table.scan(
            (write, day) for day in selected_dates for write in self.writes.get(day, [])
        )

    def read_added(self) -> DataFrame:
        """Read the rows added by this version."""
        return self.table.scan((self.added, day) for day in self.added_dates)

    def commit(
        self, df: DataFrame | None = None, drop: Iterable[date] = (), **notes: Any
    ) -> Version:
        """Commit a new version that removes the partitions in ``drop`` and appends ``df``."""
        drop_dates = set(drop)
        writes = {
            day: names for day, names in self.writes.items() if day not in drop_dates
        }
        new_write, written_dates = (
            self.table.write(df) if df is not None else (None, [])
        )
        for day in written_dates:
            writes[day] = [*writes.get(day, []), new_write]
        if writes == self.writes and not notes:
            return self
        next_version = Version(
            self.table, self.number + 1, writes, {**self.notes, **notes}, new_write
        )
        self.table.publish(next_version)
        removed_dates = self.writes.keys() - writes.keys()
        log.info(
            "%s: wrote %s, dropped %s",
            self.table.path,
            _format_date_range(written_dates),
            _format_date_range(removed_dates),
        )
        return next_version


class DatedTable:
    """A versioned table at ``path``, partitioned by the date column ``by``, which must not be null.

    Files are sorted by ``sorted_by`` so that filters on those columns skip most row groups. A
    missing or empty table reads as an empty DataFrame with the table's schema. Pass
    ``rebalance=False`` to avoid a shuffle when each input partition already holds few dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: str = "date",
        sorted_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by
        self.sorted_by = sorted_by
        self.rebalance = rebalance
        self._root = Location(spark, path)
        self._data = self._root / "data"
        self._seen = Version(self)
        self._own: dict[OwnedFolder, set[date]] = {}

    def latest(self) -> Version:
        """Return the latest committed version."""
        # Version numbers are contiguous, so an exponential search avoids listing every manifest.
        number, stride = self._seen.number, 1
        while stride:
            if _manifest_location(self._root, number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._seen = self.version(number)
        return self._seen

    def version(self, number: int) -> Version:
        """Load a version, which stays readable until its data is purged. Version 0 is empty."""
        cached_version = self._seen
        if number == cached_version.number:
            return cached_version
        if number == 0:
            return Version(self)
        manifest = json.loads(_manifest_location(self._root, number).read_text())
        writes = {
            date.fromisoformat(day): names for day, names in manifest["writes"].items()
        }
        return Version(self, number, writes, manifest["notes"], manifest["added"])

    def read(self) -> DataFrame:
        return self.latest().read()

    def newest_date(self) -> date | None:
        return self.latest().newest_date

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. Does not upsert or deduplicate."""
        self.latest().commit(df)

    def extend(self, df: DataFrame, initial_watermark: date) -> None:
        """Append rows after the latest stored date, or after ``initial_watermark`` if empty."""
        version = self.latest()
        version.commit(
            df.filter(col(self.by) > (version.newest_date or initial_watermark))
        )

    def drop_before(self, cutoff_date: date) -> None:
        version = self.latest()
        version.commit(drop=[day for day in version.dates if day < cutoff_date])

    def purge(self, spare: int = 0) -> None:
        """Delete unreferenced directories written by this instance.

        Data for the ``spare`` versions before the latest is retained for in-flight readers.
        Directories written by other runs are never deleted; ``unused_folders`` lists them.
        """
        referenced = self._used(spare)
        for write_dir, dates in list(self._own.items()):
            live_dates = referenced.get(write_dir.name)
            if live_dates:
                for day in dates - live_dates:
                    write_dir.delete(f"{self.by}={day}")
                self._own[write_dir] = live_dates
            else:
                write_dir.delete()
                del self._own[write_dir]

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by expired or overwritten partitions and failed writes.

        The table's owner may delete them. Call this only while no job is writing to the table.
        """
        referenced = self._used(spare=0)
        orphaned_paths = []
        for write in self._data.names():
            if write in referenced:
                orphaned_dates = (
                    set(self._days_in(self._data / write)) - referenced[write]
                )
                orphaned_paths += [
                    self._folder(write, day) for day in sorted(orphaned_dates)
                ]
            elif write.startswith(WRITE_PREFIX):
                orphaned_paths.append(f"{self._data}/{write}")
        return orphaned_paths

    def scan(self, partitions: Iterable[tuple[str, date]]) -> DataFrame:
        """Read the partitions identified by (write directory, date) pairs."""
        paths = sorted(self._folder(write, day) for write, day in partitions)
        if not paths:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.schema(schema_of(self.schema, write=TEXT))
        return reader.option("basePath", str(self._data)).parquet(*paths)[
            self.schema.names
        ]

    def write(self, df: DataFrame) -> tuple[str, list[date]]:
        """Write rows to a new, uncommitted directory and return its name and partition dates."""
        write_dir = OwnedFolder(self._data, WRITE_PREFIX)
        dates: list[date] = []
        try:
            typed_df = df.to(self.schema)
            # Rebalancing avoids small files and splits large date partitions across tasks.
            balanced_df = (
                typed_df.hint("rebalance", self.by) if self.rebalance else typed_df
            )
            sorted_df = balanced_df.sortWithinPartitions(self.by, *self.sorted_by)
            sorted_df.write.partitionBy(self.by).parquet(
                str(write_dir), compression="zstd"
            )
            dates = self._days_in(write_dir)
        finally:
            self._own[write_dir] = set(dates)
        return write_dir.name, dates

    def publish(self, version: Version) -> None:
        """Make a version visible by writing its manifest."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "by": self.by,
            "writes": {day.isoformat(): version.writes[day] for day in version.dates},
            "added": version.added,
            "notes": version.notes,
        }
        try:
            _manifest_location(self._root, version.number).publish_text(
                json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was published by another writer"
            ) from None
        self._seen = version

    def _used(self, spare: int) -> dict[str, set[date]]:
        """Map write directories to dates referenced by the latest or ``spare`` prior versions."""
        latest_number = self.latest().number
        referenced = {}
        for number in range(max(latest_number - spare, 0), latest_number + 1):
            for day, writes in self.version(number).writes.items():
                for write in writes:
                    referenced.setdefault(write, set()).add(day)
        return referenced

    def _days_in(self, write_dir: Location) -> list[date]:
        partition_specs = (name.partition("=") for name in write_dir.names())
        return [
            date.fromisoformat(day)
            for column, _, day in partition_specs
            if column == self.by
        ]

    def _folder(self, write: str, day: date) -> str:
        return f"{self._data}/{write}/{self.by}={day}"


def open_table(spark: SparkSession, path: str) -> DatedTable:
    """Open an existing table using the schema and partition column from its first manifest."""
    first_manifest_path = _manifest_location(Location(spark, path), 1)
    if not first_manifest_path.exists():
        raise LookupError(f"no table has been published at {path}")
    manifest = json.loads(first_manifest_path.read_text())
    return DatedTable(
        spark, path, StructType.fromJson(manifest["schema"]), manifest["by"]
    )


def _manifest_location(table_root: Location, number: int) -> Location:
    return table_root / f"versions/{number:08d}.json"


def _format_date_range(dates: Collection[date]) -> str:
    return (
        f"{len(dates)} day(s) from {min(dates)} to {max(dates)}" if dates else "no days"
    )
