"""Aggregation by high-cardinality keys, with nearly as many distinct values as rows.

A plain ``groupBy`` hash-partitions such keys, so their long IDs compress poorly in the shuffle, and
a date-partitioned table needs a second shuffle. Here the rows are shuffled once, in key order.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.sources.scratch import materialize

# A task aggregates and sorts this many rows at a time, using 100 to 200 MB of memory.
ROWS_PER_TASK = 500_000

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def aggregate_by_key_range(
    df: DataFrame, key: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Compute the sum, min or max of each column in ``aggregations`` per key, including null keys.

    The result is range-partitioned by key. Partial aggregates are materialized to scratch storage,
    so ``df`` is read only once, and each task emits only a few rows for a hot key.
    """
    subtotals = materialize(
        _partial_aggregate(df, key, aggregations), "subtotals", compression="zstd"
    )
    agg_exprs = [
        AGGREGATES[func_name](name).alias(name)
        for name, func_name in aggregations.items()
    ]
    return (
        repartition_by_key_range(subtotals, key, subtotals.count())
        .groupBy(*key)
        .agg(*agg_exprs)
    )


def repartition_by_key_range(
    df: DataFrame, key: Sequence[str], num_rows: int
) -> DataFrame:
    """Range-partition by ``key`` into enough partitions to process ``num_rows`` rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_rows // ROWS_PER_TASK + 1, min(num_cores, 10 * num_rows // ROWS_PER_TASK)
    )
    return df.repartitionByRange(num_partitions, *key)


def _partial_aggregate(
    df: DataFrame, key: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    key, agg_specs, flush_threshold = (
        list(key),
        list(aggregations.items()),
        ROWS_PER_TASK,
    )
    columns = [*key, *aggregations]

    def aggregate_and_sort(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = (
            pa.Table.from_batches(buffer)
            .group_by(key, use_threads=False)
            .aggregate(agg_specs)
        )
        groups = groups.select([*key, *map("_".join, agg_specs)]).rename_columns(
            columns
        )
        return (
            groups.combine_chunks()
            .sort_by([(c, "ascending") for c in key])
            .to_batches(10_000)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= flush_threshold:
                yield from aggregate_and_sort(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from aggregate_and_sort(buffer)

    projected = df.select(*columns)
    return projected.mapInArrow(aggregate_partition, projected.schema)
