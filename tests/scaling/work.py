"""Helpers for collecting Spark stage metrics in scaling tests."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, floor, lit

from adrank.functions.dates import timestamp_ntz_literal
from tests.support import may_datetime, may_date


def make_impressions(
    spark: SparkSession, num_advertisers: int, num_products: int, days: int = 1
) -> DataFrame:
    """Build a synthetic ad log with one impression per advertiser, product and day."""
    row_id = col("id")
    return spark.range(num_advertisers * num_products * days).select(
        concat(lit("A"), row_id % num_advertisers).alias("advertiser_id"),
        concat(lit("p"), floor(row_id / num_advertisers) % num_products).alias(
            "product_id"
        ),
        lit("impression").alias("type"),
        date_add(
            lit(may_date(1)), (row_id / (num_advertisers * num_products)).cast("int")
        ).alias("date"),
        timestamp_ntz_literal(may_datetime(1)).alias("landed_at"),
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter whose ``shuffled`` entry holds the block's shuffle write record count on exit.

    A long-running session evicts stages from the status store: skipped stages first, regardless of
    age, then the oldest. So as long as a stage that ran before the block is still retained, any
    stage of the block that is missing from the store must have been skipped.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    spark.range(1).collect()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        try:
            metrics["shuffled"] += (
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    previous_stage = spark.sparkContext.statusTracker().getStageInfo(first_stage_id - 1)
    assert previous_stage is not None, "stages that ran may be missing from the count"
