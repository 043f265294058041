"""Skew-resistant joins for when a few hot keys account for much of the left side.

Both functions broadcast the right side if it is known to be small, and otherwise salt the join key.
Salting forces a dedicated shuffle on each side, so adaptive query execution (AQE) can split a
bucket further and no downstream stage inherits a partitioning by the hot key. Inner, left, semi and
anti joins are supported; the left side's columns come first.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT_BUCKETS = 16

# Target rows per salt bucket in ``join_skewed``. A key gets at most one bucket per partition.
ROWS_PER_BUCKET = 10_000

# Maximum number of keys to salt. Any key beyond this limit has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or a stream to a much smaller lookup table, reading ``facts`` only once.

    If the lookup is too large to broadcast, facts are salted into ``SALT_BUCKETS`` buckets and the
    lookup is replicated to each. When AQE cannot split those further, there is one bucket per
    shuffle partition.
    """
    if fits_broadcast(lookup):
        return _select_left_columns_first(
            facts, facts.join(broadcast(lookup), list(on), how)
        )
    aqe_enabled = facts.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    num_buckets = lit(
        SALT_BUCKETS
        if aqe_enabled and not facts.isStreaming
        else _max_salt_buckets(facts)
    )
    joined = _with_salt(facts, num_buckets).join(
        _replicate_per_salt(lookup, num_buckets), [*on, "salt"], how
    )
    return _select_left_columns_first(facts, joined.drop("salt"))


def join_skewed(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Join to a table too large to replicate, at the cost of scanning the keys of ``facts`` twice.

    Only hot keys are salted, each in proportion to its row count. Their hashes and bucket counts
    are broadcast, which is at most ``MAX_HOT_KEYS`` pairs of numbers.
    """
    if fits_broadcast(other):
        return join_lookup(facts, other, on, how)
    key_hash = xxhash64(*on).alias("key_hash")
    hot_keys = find_hot_keys(facts, on, rows_per_bucket, _max_salt_buckets(facts))

    def with_bucket_counts(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(broadcast(hot_keys), "key_hash", "left")

    num_buckets = coalesce("buckets", lit(1))
    joined = _with_salt(with_bucket_counts(facts), num_buckets).join(
        _replicate_per_salt(with_bucket_counts(other), num_buckets), [*on, "salt"], how
    )
    return _select_left_columns_first(facts, joined.drop("salt", "key_hash", "buckets"))


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_bucket: int, max_buckets: int
) -> DataFrame:
    """Return ``key_hash`` and ``buckets`` (at most ``max_buckets``) for keys that need salting."""
    num_buckets = least(ceil(count("*") / rows_per_bucket), lit(max_buckets))
    return (
        df.groupBy(xxhash64(*key).alias("key_hash"))
        .agg(num_buckets.cast("int").alias("buckets"))
        .filter(col("buckets") > 1)
        .orderBy(desc("buckets"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )


def deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a per-row salt that is stable across task retries.

    A nondeterministic salt could drop or duplicate rows after an executor failure. The salt is
    therefore a hash of the row, excluding floating-point, array and map columns, whose rounding
    or element order can vary between attempts.
    """
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search("double|float|array<|map<", dtype)
    ]
    return pmod(F.hash(*stable_cols), num_buckets)


def _max_salt_buckets(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), SALT_BUCKETS
    )


def _with_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn("salt", deterministic_salt(df, num_buckets))


def _replicate_per_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn("salt", explode(sequence(lit(0), num_buckets - 1)))


def _select_left_columns_first(left: DataFrame, joined: DataFrame) -> DataFrame:
    left_cols = left.columns
    return joined.select(
        *left_cols, *[name for name in joined.columns if name not in left_cols]
    )
