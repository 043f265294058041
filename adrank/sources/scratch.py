"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adrank.sources.location import Location, OwnedFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="adrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = OwnedFolder(
        Location(spark, get_checkpoint_dir(spark)), f"adrank-{label}-"
    )
    if scope := _scope.get():
        scratch_dir.make_folder()
        scope.callback(scratch_dir.delete)
    else:
        scratch_dir.delete_on_exit()
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the ``with`` block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame,
    label: str,
    compression: str | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in its own session or in ``spark``.

    This truncates lineage, and the result survives executor loss. It also gives downstream steps
    column pruning and the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_preserving_layout(df: DataFrame) -> DataFrame:
    """Reliably checkpoint a DataFrame, preserving its partitioning and per-partition row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
