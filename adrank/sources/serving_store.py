"""Serving store for recommendation lists: one table per model, backed by files or a database."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from adrank.models import MODELS, Model, ModelFrames
from adrank.session import run_concurrently
from adrank.sources.database import Database, DatabaseTable
from adrank.sources.dated_table import DatedTable
from adrank.sources.lease import lease
from adrank.sources.location import Location

ServingTable = DatedTable | DatabaseTable


class ServingStore:
    """Serving tables stored under ``path`` or in ``database``. The lease is always in ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, database: Database | None = None
    ):
        self.spark = spark
        self.path = path
        self.database = database
        self.tables = {name: self._open(model) for name, model in MODELS.items()}

    def _open(self, model: Model) -> ServingTable:
        if self.database is None:
            path = f"{self.path}/{model.name}"
            return DatedTable(
                self.spark, path, model.schema, sorted_by=["advertiser_id"]
            )
        table = DatabaseTable(self.spark, self.database, model.name, model.schema)
        table.create_if_missing()
        return table

    def file_table(self, model: Model) -> DatedTable:
        """Return a model's file-backed table, as required by jobs that rewrite date partitions."""
        table = self.tables[model.name]
        if not isinstance(table, DatedTable):
            raise ValueError(
                "this job needs serving tables in files, not in a database"
            )
        return table

    def read(self) -> dict[str, DataFrame]:
        """Read all serving tables, keyed by model name."""
        return {name: table.read() for name, table in self.tables.items()}

    def snapshot(self) -> tuple[str | None, dict[str, DataFrame]]:
        """Return a snapshot ID that changes with the data (None for a database) and the tables."""
        if self.database is not None:
            return None, self.read()
        versions = {name: table.latest() for name, table in self.tables.items()}
        snapshot_id = "-".join(str(version.number) for version in versions.values())
        return snapshot_id, {name: version.read() for name, version in versions.items()}

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by earlier runs, for the store's owner to delete."""
        file_tables = [
            table for table in self.tables.values() if isinstance(table, DatedTable)
        ]
        return [folder for table in file_tables for folder in table.unused_folders()]

    def import_rows(self, dump: ModelFrames) -> None:
        """Load a dump's rows, unchanged, into the tables that are still empty."""
        empty_tables = [
            name for name in dump if self.tables[name].newest_date() is None
        ]
        run_concurrently(
            self.spark, lambda name: self.tables[name].append(dump[name]), empty_tables
        )

    def exclusive(self) -> AbstractContextManager[None]:
        """Hold the store's lease during a ``with`` block to prevent concurrent writes."""
        return lease(Location(self.spark, f"{self.path}/leases"))
