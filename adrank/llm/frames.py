"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    split,
    struct,
    when,
)

from adrank.sources.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast join limit. With a few numeric columns per row, this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns but ``excluded`` into a ``row`` struct to avoid column name collisions."""
    excluded_names = {name.lower() for name in excluded}
    passthrough_columns = [
        named(name) for name in df.columns if name.lower() not in excluded_names
    ]
    return struct(*passthrough_columns).alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``join_key`` so that adaptive execution can split hot keys.

    Skew join handling does not apply while the join shares a stage with the aggregation. Also
    joining on the key's hash forces a separate shuffle of the aggregate.
    """
    left, right = (
        side.withColumn("key_hash", F.hash(join_key)) for side in (df, aggregate_df)
    )
    return left.join(right, ["key_hash", join_key], how).drop("key_hash")


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array of any length from a single literal. ``values`` must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the index of the last one at or below ``value``."""
    bounds = long_array_literal(starts)
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(starts).bit_length()))
    )
    return aggregate(
        steps.cast("array<int>"),
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= value, index + step
        ).otherwise(index),
    )
