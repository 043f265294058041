"""Salted repartitioning by key that keeps task size bounded as the logs grow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from adrank.operators.joins import find_hot_keys
from adrank.operators.ordering import top_k

# Events and counts take a few bytes each on disk, so this is a few hundred thousand rows.
BYTES_PER_TASK = 4 * 2**20

ROWS_PER_SLICE = 50_000


def estimate_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count from the size of the DataFrames' sources, at least one per core.

    If any source has an unknown size, the result is at least the session's shuffle partition count.
    """
    spark = dfs[0].sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    min_partitions = spark.sparkContext.defaultParallelism
    total_bytes = 0
    for df in dfs:
        sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for index in range(sources.size()):
            size_bytes = int(str(sources.apply(index).stats().sizeInBytes()))
            if size_bytes < conf.defaultSizeInBytes():
                total_bytes += size_bytes
            else:
                min_partitions = max(min_partitions, conf.numShufflePartitions())
    return max(min_partitions, total_bytes // BYTES_PER_TASK)


def frequent_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find hot keys and their slice counts, proportional to row count. Only ``key`` is read."""
    return find_hot_keys(df, key, ROWS_PER_SLICE, 8 * estimate_partitions(df))


def repartition_with_salt(
    df: DataFrame,
    key: Sequence[str],
    num_partitions: int,
    hot_keys: DataFrame,
    only: DataFrame | None = None,
    besides: Column | None = None,
) -> DataFrame:
    """Repartition by ``key`` and a new salt column, ``slice``, keeping a product's rows together.

    Most keys have one slice; those in ``hot_keys`` (from ``frequent_keys``) get more. Any grouping
    that includes the key and the slice then needs no shuffle. If ``only`` is given, the same
    shuffle is reused to keep just the rows that match its keys or satisfy ``besides``. ``only``
    should list each key once.
    """
    num_slices = coalesce("buckets", lit(1))

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        hashed = side.withColumn("key_hash", xxhash64(*key))
        salted = hashed.join(broadcast(hot_keys), "key_hash", "left").withColumn(
            "slice", salt
        )
        return salted.select(*side.columns, "slice").repartition(
            num_partitions, *key, "slice"
        )

    partitioned = salt_and_repartition(df, pmod(F.hash("product_id"), num_slices))
    if only is None:
        return partitioned
    allowed_keys = salt_and_repartition(only, explode(sequence(lit(0), num_slices - 1)))
    if besides is None:
        return partitioned.join(
            allowed_keys.hint("shuffle_hash"), [*key, "slice"], "left_semi"
        )
    key_flags = allowed_keys.withColumn("wanted", lit(True)).hint("shuffle_hash")
    flagged = partitioned.join(key_flags, [*key, "slice"], "left")
    return flagged.filter(col("wanted") | besides).drop("wanted")


def top_k_per_slice(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return each group's top-k candidates: ``k`` rows per slice from ``repartition_with_salt``."""
    return top_k(df, [*group_cols, "slice"], order, k).drop("rank", "slice")
