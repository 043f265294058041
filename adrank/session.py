"""Spark session defaults and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Logs compress to a few bytes per event, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Aggregating by product and date overflows the first-level hash map, making it pure overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Prefer a shuffled hash join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains request IDs and file digests indefinitely and would exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "adrank", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` and cluster settings override ``SQL_DEFAULTS``."""
    settings = {**APPLICATION_SETTINGS, "spark.app.name": app_name, **(conf or {})}
    context = SparkContext.getOrCreate(SparkConf().setAll(list(settings.items())))
    spark_conf = context.getConf()
    defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not spark_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Waits for all calls to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
