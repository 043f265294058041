"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adrank.sources.location import Location, OwnedFolder
from adrank.sources.scratch import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Kernels use about 20x their input size in memory, so batches are far smaller than Spark's default.
BATCH_BYTES = 1 << 20

_initialized_contexts = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already shipped with the job.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any scratch scope.
    staging_dir = OwnedFolder(
        Location(spark, get_checkpoint_dir(spark)), f"{package_dir.name}-"
    )
    staging_dir.delete_on_exit()
    archive_path = staging_dir / f"{staging_dir.name}.zip"
    archive_path.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))
    _initialized_contexts.add(spark.sparkContext)


def make_column_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
):
    """Wrap ``func`` in a one-column Arrow UDF, marked nondeterministic to prevent re-evaluation."""
    prepare_executors(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield tuples of equal-length columns."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments. It may yield zero or more rows."""

    def apply(batches: Batches) -> Iterator[Sequence]:
        return batch_rows(
            output_row for row in iter_rows(batches) for output_row in func(*row)
        )

    return map_batches(df, apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's non-key columns, sorted by ``order``, to ``func``, which yields rows.

    Unlike Spark's grouped maps, the overhead is microseconds per group, so groups may be tiny. Keys
    must not be null.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            key_changed = np.any(
                [array[1:] != array[:-1] for array in key_arrays], axis=0
            )
            payload = batch.drop_columns(list(keys))
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]
            ):
                yield tuple(array[start] for array in key_arrays), payload.slice(
                    start, end - start
                )

    def apply(batches: Batches) -> Iterator[Sequence]:
        groups = (
            map(itemgetter(1), group)
            for _, group in groupby(split_by_key(batches), itemgetter(0))
        )
        return batch_rows(row for group in groups for row in func(group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), apply, schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_rows(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Group rows into batches of about ``BATCH_BYTES``, yielding each as a tuple of columns."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes, list)) else 8 for value in row
        )
        if size >= BATCH_BYTES:
            yield tuple(zip(*buffer))
            buffer, size = [], 0
    if buffer:
        yield tuple(zip(*buffer))
