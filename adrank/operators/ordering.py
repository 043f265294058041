"""Ranks, running totals and row numbers that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log1p,
    monotonically_increasing_id,
    rint,
    row_number,
    signum,
    spark_partition_id,
    split,
)

from adrank.operators.joins import deterministic_salt
from adrank.sources.scratch import checkpoint_preserving_layout

# Salt buckets for the partial top-k used when Spark does not apply the limit before the shuffle.
PRESELECTION_SLICES = 256

# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
ROW_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order`` must break all ties.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles at
    most ``k`` rows per task. If ``k`` exceeds the threshold for that optimization, a salted partial
    top-k has the same effect.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        # Spark's sort checks the first column before it compares whole rows, so a leading hash
        # distinguishes most groups without string comparisons.
        window = Window.partitionBy(
            F.hash(*group_cols), *group_cols, *salt_cols
        ).orderBy(*order)
        return candidates.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, deterministic_salt(df, lit(PRESELECTION_SLICES))).drop(
            "rank"
        )
    return rank_and_limit(df)


def magnitude_band(value: Column) -> Column:
    """Map any number to a log-scale band for ``with_running_totals``: ~1,000 per factor of e."""
    return rint(signum(value) * log1p(F.abs(value)) * 1024)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    band: Column,
    measures: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running total by ``order_col`` for each ``name: measure`` in ``measures``.

    Rows that tie on ``order_col`` share a total that includes them all. ``band`` must be a
    non-null, non-decreasing bucketing of ``order_col``, and is kept as a column. Rows are summed
    within their band, and only one subtotal per band goes through a window over the whole group.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    banded = df.withColumn("band", band)
    preceding_bands = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(order_col)
    offsets = (
        banded.groupBy(*group_cols, "band")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_bands), lit(0))
                for name in measures
            }
        )
    )
    # The window needs the rows partitioned by band anyway, so a sort-merge join adds no shuffle.
    return banded.join(offsets.hint("merge"), [*group_cols, "band"]).withColumns(
        {
            name: col(name) + F.sum(measure).over(band_window)
            for name, measure in measures.items()
        }
    )


def with_position(
    df: DataFrame, order: Sequence[Column], num_partitions: int
) -> DataFrame:
    """Sort into ``num_partitions`` range partitions and add a global, 1-based ``position``.

    Each task numbers its own partition from an offset; only partition row counts are collected.
    Range boundaries come from sampling, so the sorted rows are checkpointed before being counted.
    """
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    checkpointed = checkpoint_preserving_layout(sorted_df)
    row_counts = dict(checkpointed.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)), initial=1
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    row_index = monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
    return checkpointed.select(
        (offset_array[spark_partition_id()] + row_index).alias("position"), "*"
    )
