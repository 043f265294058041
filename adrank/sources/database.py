"""A serving table stored in a relational database and accessed over JDBC.

The SQL is compatible with PostgreSQL and with Derby, which ships with Spark. Only PostgreSQL can
store every double. In other databases, each double column ``x`` has a companion column ``x_text``
that stores unsupported values as strings, such as the infinite CTR of a product with clicks only.
"""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from adrank.schemas import DOUBLE, TEXT, schema_of
from adrank.sources.dated_table import ConcurrentWriteError
from adrank.sources.scratch import materialize

# Maps Spark type names to SQL column types. The VARCHAR length is Derby's maximum.
SQL_TYPES = {
    "string": "VARCHAR(32672)",
    "date": "DATE",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
}

STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` holds JDBC properties such as user and password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Maximum number of connections per read or write.
    connections: int = 8

    @property
    def is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")


class DatabaseTable:
    """A JDBC table called ``name`` with the columns of ``schema``, in any order."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self._table = _quote_identifier(name)
        double_cols = [column.name for column in schema if column.dataType == DOUBLE]
        self._companions = (
            {} if database.is_postgresql else {c: f"{c}_text" for c in double_cols}
        )
        self._layout = schema_of(
            schema, **dict.fromkeys(self._companions.values(), TEXT)
        )

    def create_if_missing(self) -> None:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            if not metadata.getTables(
                None, connection.getSchema(), self.name, None
            ).next():
                statement.execute(_create_table_sql(self._table, self._layout))

    def read(self) -> DataFrame:
        """Read all rows over parallel connections, partitioned by date range."""
        with self._transaction() as statement:
            min_date, max_date = self._date_range(statement)
        reader = self.spark.read.format("jdbc").options(**self._options(self._table))
        if min_date is not None:
            reader = reader.options(
                partitionColumn="date",
                lowerBound=str(min_date),
                upperBound=str(max_date + timedelta(days=1)),
                numPartitions=min(
                    self.database.connections, (max_date - min_date).days + 1
                ),
            )
        # Other databases may ignore trailing spaces or case when comparing IDs.
        is_pushdown_safe = self.database.is_postgresql
        df = reader.options(pushDownPredicate=is_pushdown_safe, fetchsize=10_000).load()
        for name, text_col in self._companions.items():
            df = df.withColumn(name, coalesce(name, col(text_col).try_cast(DOUBLE)))
        return df.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )

    def newest_date(self) -> date | None:
        with self._transaction() as statement:
            return self._date_range(statement)[1]

    def append(self, df: DataFrame) -> None:
        """Insert rows atomically, matching columns by name. Does not upsert or deduplicate."""
        with self._staged(df) as insert_sql:
            self._execute(insert_sql)

    def extend(self, df: DataFrame, initial_watermark: date) -> None:
        """Append rows after the latest stored date, or after ``initial_watermark`` if empty."""
        watermark = self.newest_date()
        incremental_df = df.filter(col("date") > (watermark or initial_watermark))
        with self._staged(
            incremental_df
        ) as insert_sql, self._transaction() as statement:
            statement.execute(f"LOCK TABLE {self._table} IN EXCLUSIVE MODE")
            if self._date_range(statement)[1] != watermark:
                raise ConcurrentWriteError(f"{self.name} was loaded by another writer")
            statement.execute(insert_sql)

    def drop_before(self, cutoff_date: date) -> None:
        cutoff_sql = f"CAST('{cutoff_date.isoformat()}' AS DATE)"
        self._execute(f'DELETE FROM {self._table} WHERE "date" < {cutoff_sql}')

    def purge(self, spare: int = 0) -> None:
        """No-op: the database reclaims space from deleted rows automatically."""

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load a new staging table in parallel and yield the INSERT that copies it to the target.

        Spark commits each task separately. A task that fails just after committing is retried and
        writes duplicates, so the staging table is cleared and reloaded on a row count mismatch.
        """
        df = df.to(self.schema)
        for name, text_col in self._companions.items():
            value = col(name)
            is_portable = _is_portable_double(col(name))
            # Spark cannot write null strings to Derby.
            text_value = when(~is_portable, value.cast(TEXT)).otherwise("")
            df = df.withColumns({name: when(is_portable, value), text_col: text_value})
        df = materialize(df, "staging")
        expected_count = df.count()
        staging_table = _quote_identifier(f"staging_{uuid4().hex}")
        self._execute(_create_table_sql(staging_table, self._layout))
        try:
            if not any(
                self._fill(staging_table, df) == expected_count
                for _ in range(STAGING_ATTEMPTS)
            ):
                raise RuntimeError(
                    f"could not stage exactly {expected_count} rows for {self.name}"
                )
            columns = ", ".join(map(_quote_identifier, self._layout.names))
            yield f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging_table}"
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> int:
        """Overwrite the staging table and return its row count."""
        self._execute(f"DELETE FROM {staging_table}")
        writer = df.write.format("jdbc").options(
            **self._options(staging_table), batchsize=10_000
        )
        writer.mode("append").save()
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
            result.next()
            return result.getLong(1)

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    def _date_range(self, statement: Any) -> tuple[date | None, date | None]:
        result = statement.executeQuery(
            f'SELECT MIN("date"), MAX("date") FROM {self._table}'
        )
        result.next()
        if result.getString(1) is None:
            return None, None
        return date.fromisoformat(result.getString(1)), date.fromisoformat(
            result.getString(2)
        )

    def _options(self, table: str) -> dict[str, Any]:
        database = self.database
        options = {
            "url": database.url,
            "dbtable": table,
            "numPartitions": database.connections,
        }
        return {**database.properties, **options}

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        finally:
            connection.close()

    def _connect(self) -> Any:
        java = self.spark._jvm.java
        if "driver" in self.database.properties:
            # A driver loaded via --jars is not visible to java.sql until Spark registers it.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.database.properties["driver"])
        properties = java.util.Properties()
        for key, value in self.database.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.database.url, properties)


def _is_portable_double(value: Column) -> Column:
    """Return a predicate that is false for infinities, NaN, negative zero and subnormal numbers."""
    is_normal = F.abs(value).between(sys.float_info.min, sys.float_info.max)
    return is_normal | (value.cast(TEXT) == "0.0")


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _create_table_sql(table: str, schema: StructType) -> str:
    columns = (
        f"{_quote_identifier(c.name)} {SQL_TYPES[c.dataType.simpleString()]}"
        for c in schema
    )
    return f"CREATE TABLE {table} ({', '.join(columns)})"
