"""Helpers for building small test DataFrames and comparing DataFrames with SQL results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adrank.schemas import (
    ADS_FEED,
    ADVERTISER_IDS_SCHEMA,
    LANDED_EVENT_SCHEMAS,
    VIEWS_FEED,
)

INF = float("inf")


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def may_date(day: int) -> date:
    return date(2024, 5, day)


def may_datetime(
    day: int, hour: int = 12, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2024, 5, day, hour, minute, second)


def ad(
    product, kind="impression", day=may_date(1), advertiser="A", landed=None, times=1
) -> list[tuple]:
    landed = landed or datetime.combine(day or may_date(1), time(12))
    return [(advertiser, product, kind, day, landed)] * times


def view(product, day=may_date(1), advertiser="A", landed=None, times=1) -> list[tuple]:
    landed = landed or datetime.combine(day or may_date(1), time(12))
    return [(advertiser, product, day, landed)] * times


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_ads_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, LANDED_EVENT_SCHEMAS[ADS_FEED])


def make_views_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, LANDED_EVENT_SCHEMAS[VIEWS_FEED])


def make_logs(
    spark: SparkSession, ads: Iterable[tuple], views: Iterable[tuple]
) -> dict:
    return {ADS_FEED: make_ads_df(spark, ads), VIEWS_FEED: make_views_df(spark, views)}


def make_active_df(spark: SparkSession, *advertiser_ids: str | None) -> DataFrame:
    return make_df(
        spark, [(advertiser,) for advertiser in advertiser_ids], ADVERTISER_IDS_SCHEMA
    )


def write_parquet(path: Path, rows: Iterable[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_sql(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``input_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def index_by_key(rows: Iterable[tuple], width: int) -> dict[tuple, tuple]:
    """Map each row's key (its first ``width`` values) to its remaining values. Keys must be unique."""
    rows = list(rows)
    rows_by_key = {tuple(row[:width]): tuple(row[width:]) for row in rows}
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def sql_by_key(input_dir: str, sql: str, width: int) -> dict[tuple, tuple]:
    return index_by_key(run_sql(input_dir, sql)[1], width)


def assert_matches_sql(result: DataFrame, input_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(input_dir, sql)
    assert result.columns == expected_columns
    assert_same_rows(zip(*result.toArrow().to_pydict().values()), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple[str, str]:
        floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), repr(
            floats
        )

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                a != a and b != b
            )
        return type(a) is type(b) and a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
