"""Tests that approximate reports stay within their documented error bounds."""

import math

from pyspark.sql.functions import coalesce, col, lit, when

from adrank.analytics import sampling, sketches
from adrank.schemas import ADS_FEED, LANDED_EVENT_SCHEMAS
from adrank.sources.dated_table import open_table
from tests.support import (
    make_active_df,
    ad,
    row_multiset,
    index_by_key,
    may_date,
    settings,
    write_parquet,
)


def assert_mostly_close(errors_and_sizes):
    assert all(error <= max(0.15 * size, 5) for error, size in errors_and_sizes)
    num_within_tolerance = sum(
        error <= max(0.05 * size, 2) for error, size in errors_and_sizes
    )
    assert num_within_tolerance >= 0.99 * len(errors_and_sizes)


def numbered_events(spark, start, end):
    """Return one event per product ID in [start, end) for a single advertiser."""
    return spark.range(start, end, numPartitions=7).select(
        lit("A").alias("advertiser_id"),
        col("id").cast("string").alias("product_id"),
        lit(may_date(1)).alias("date"),
    )


def test_weekly_distinct_products_at_high_cardinality(spark, tmp_path):
    corrected = numbered_events(spark, 200_000, 500_000).withColumn(
        "date", lit(may_date(7))
    )
    sketches.write_product_sketches(numbered_events(spark, 0, 300_000), str(tmp_path))
    superseded = numbered_events(spark, 600_000, 700_000).withColumn(
        "date", lit(may_date(7))
    )
    sketches.write_product_sketches(superseded, str(tmp_path))
    sketches.write_product_sketches(corrected, str(tmp_path))
    estimates = index_by_key(
        sketches.estimate_weekly_distinct_products(spark, str(tmp_path)).collect(), 2
    )
    assert math.isclose(estimates[may_date(1), "A"][0], 300_000, rel_tol=0.05)
    assert math.isclose(estimates[may_date(7), "A"][0], 500_000, rel_tol=0.05)
    assert all(
        len(row.sketch) < 10_000 for row in open_table(spark, tmp_path).read().collect()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("product_id").cast("long") % 1000
    product = coalesce(
        when(bucket < 20, "just in").when(bucket < 29, "just out"), "product_id"
    )
    views = numbered_events(spark, 0, 500_000).withColumn("product_id", product)
    (row,) = sketches.find_heavy_hitters(views, make_active_df(spark, "A")).collect()
    assert (row.product_id, row.total_views) == ("just in", 500_000)
    assert abs(row.estimated_views - 10_000) <= 2_500


def test_catalog_overlap_at_high_cardinality(spark):
    ads = numbered_events(spark, 0, 300_000)
    views = numbered_events(spark, 200_000, 400_000)
    (row,) = sketches.estimate_catalog_overlap(ads, views).collect()
    for estimate, exact in zip(row[1:], (300_000, 200_000, 100_000)):
        assert abs(estimate - exact) <= 0.05 * 400_000


def test_duplicate_impressions_are_sampled_independently_and_deterministically(
    spark, tmp_path
):
    events = (
        ad("p", times=5000)
        + ad("p", "click", times=30)
        + ad("p", "hover")
        + ad("", "click")
    )
    write_parquet(tmp_path / "log.parquet", events, LANDED_EVENT_SCHEMAS[ADS_FEED])

    def sample(seed):
        ads = spark.read.parquet(str(tmp_path / "log.parquet"))
        return row_multiset(
            sampling.downsample(ads, sampling.file_row_id(), seed=seed),
            "type",
            "weight",
        )

    sample_counts = sample(seed=1)
    assert set(sample_counts) == {("click", 1), ("impression", 10)}
    assert (
        sample_counts["click", 1] == 30 and 420 < sample_counts["impression", 10] < 580
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert sample(seed=1) == sample_counts
    assert sample(seed=2) != sample_counts
