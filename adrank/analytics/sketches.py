"""Approximate reports built on mergeable, bounded-size sketches.

Each task aggregates its own rows, and only the sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from adrank.operators.active import filter_active
from adrank.operators.counts import click_rates, drop_incomplete_events
from adrank.operators.periods import distinct_dates, explode_trailing_windows
from adrank.schemas import DATE, LIST_KEY, TEXT, schema_of
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import materialize, scratch_scope

# Sketches have 2**13 entries, for a relative standard error of about 1.1%.
SKETCH_LG_K = 13

DAILY_SKETCH_SCHEMA = schema_of(date=DATE, advertiser_id=TEXT, sketch=BinaryType())

PERCENTILES = (50, 90, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A large advertiser appears in every input partition. Its sketches are first merged into this
# many buckets, so that no single task has to merge them all.
MERGE_BUCKETS = 256


def _merge_bucket_id() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def write_product_sketches(ads: DataFrame, path: str) -> None:
    """Write a HyperLogLog sketch of products per advertiser-day, overwriting only those dates."""
    sketch = hll_sketch_agg("product_id", SKETCH_LG_K).alias("sketch")
    snapshot = DatedTable(ads.sparkSession, path, DAILY_SKETCH_SCHEMA).latest()
    with scratch_scope():
        sketches = materialize(
            drop_incomplete_events(ads).groupBy(*LIST_KEY).agg(sketch), "sketches"
        )
        snapshot.commit(sketches, drop=distinct_dates(sketches))


def estimate_weekly_distinct_products(spark: SparkSession, path: str) -> DataFrame:
    """Estimate trailing-week distinct products per advertiser-day using only stored sketches."""
    return (
        explode_trailing_windows(DatedTable(spark, path, DAILY_SKETCH_SCHEMA).read(), 7)
        .groupBy(*LIST_KEY)
        .agg(hll_union_agg("sketch").alias("sketch"), F.min("age").alias("youngest"))
        .filter(col("youngest") == 0)
        .select(*LIST_KEY, hll_sketch_estimate("sketch").alias("products_7d"))
    )


def find_heavy_hitters(
    views: DataFrame, active: DataFrame, share: float = 0.02
) -> DataFrame:
    """Find all products with at least ``share`` of their advertiser's views.

    No product below half of ``share`` is returned. A frequent-items sketch that tracks n items
    overcounts by at most 2.625/n of the total and never undercounts. It is sized to keep the error
    under ``share / 4``, and the reporting threshold is ``0.75 * share``.
    """
    max_tracked = int(12 / share) + 1
    max_reported = int(2 / share) + 1
    sketch = call_function("approx_top_k_accumulate", "product_id", lit(max_tracked))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(max_tracked))
    sketches = (
        drop_incomplete_events(views)
        .select("*", _merge_bucket_id())
        .groupBy("advertiser_id", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("views"))
        .groupBy("advertiser_id")
        .agg(merged_sketch.alias("sketch"), F.sum("views").alias("total_views"))
    )
    frequent_items = call_function("approx_top_k_estimate", "sketch", lit(max_reported))
    exploded_items = inline(frequent_items).alias("product_id", "estimated_views")
    return (
        filter_active(sketches, active)
        .select("advertiser_id", exploded_items, "total_views")
        .filter(col("estimated_views") >= 0.75 * share * col("total_views"))
    )


def estimate_daily_quantiles(ads: DataFrame) -> DataFrame:
    """Estimate daily percentiles of impressions and CTR across products with impressions."""
    metrics = ["impression", "ctr"]
    fractions = [percentile / 100 for percentile in PERCENTILES]

    def approx_quantiles(metric: str) -> Column:
        values = col(metric).cast("double")
        return percentile_approx(values, fractions, QUANTILE_ACCURACY).alias(metric)

    pairs = arrays_zip(lit(list(PERCENTILES)), "values")
    return (
        click_rates(ads)
        .filter(col("impression") > 0)
        .groupBy("date")
        .agg(count("*").alias("n"), *map(approx_quantiles, metrics))
        .unpivot(["date", "n"], metrics, "metric", "values")
        .select("date", "metric", "n", inline(pairs).alias("percentile", "value"))
        .select("date", "metric", "percentile", "n", "value")
    )


def estimate_catalog_overlap(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Estimate how many of each advertiser's products are advertised, viewed, and both.

    Theta sketches support intersection, which is more accurate than subtracting distinct counts.
    """

    def build_sketches(events: DataFrame, output_col: str) -> DataFrame:
        return (
            drop_incomplete_events(events)
            .select("*", _merge_bucket_id())
            .groupBy("advertiser_id", "lane")
            .agg(theta_sketch_agg("product_id", SKETCH_LG_K).alias("sketch"))
            .groupBy("advertiser_id")
            .agg(theta_union_agg("sketch", SKETCH_LG_K).alias(output_col))
        )

    def estimate_distinct(sketch: Column) -> Column:
        return zeroifnull(theta_sketch_estimate(sketch))

    advertised = estimate_distinct(col("in_ads"))
    viewed = estimate_distinct(col("in_views"))
    in_both = least(
        estimate_distinct(theta_intersection("in_ads", "in_views")), advertised, viewed
    )
    estimates = {"advertised": advertised, "viewed": viewed, "in_both": in_both}
    sketches = build_sketches(ads, "in_ads").join(
        build_sketches(views, "in_views"), "advertiser_id", "full"
    )
    return sketches.withColumns(estimates).select("advertiser_id", *estimates)
