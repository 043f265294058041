"""Entry points that run each report on the logs in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import comparison, quality, rankers, sampling, sketches, traffic
from adrank.operators.active import scale_per_listing
from adrank.operators.counts import click_rates, count_events_by_type
from adrank.sources.scratch import scratch_folder
from adrank.sources.tables import Tables


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad events per day, product and type, once per entry in the active advertiser list."""
    tables = Tables(spark, data_dir)
    return scale_per_listing(count_events_by_type(tables.ads), tables.active, ["count"])


def product_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR ranking's metrics for every product and day, without the top-k cutoff."""
    tables = Tables(spark, data_dir)
    return scale_per_listing(
        click_rates(tables.ads), tables.active, ["click", "impression"]
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events the rankings would silently drop or misattribute, per arrival date."""
    return quality.summarize_event_quality(Tables(spark, data_dir).logs)


def inactive_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic dropped by the active advertiser filter, with near-matching active ids."""
    tables = Tables(spark, data_dir)
    return quality.summarize_inactive_traffic(tables.logs, tables.active)


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's traffic arrives after its scheduled load."""
    tables = Tables(spark, data_dir)
    return quality.summarize_late_events(tables.logs, tables.active)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and page views per product."""
    tables = Tables(spark, data_dir)
    return traffic.build_product_funnel(tables.ads, tables.views, tables.active)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by advertiser and week, with all subtotals."""
    tables = Tables(spark, data_dir)
    return traffic.build_traffic_rollup(tables.ads, tables.views, tables.active)


def click_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag advertiser-days with anomalous clicks relative to the previous week's baseline."""
    tables = Tables(spark, data_dir)
    return traffic.detect_click_anomalies(tables.ads, tables.active)


def trailing_week_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products daily by CTR over a trailing seven-day window."""
    tables = Tables(spark, data_dir)
    return rankers.rank_by_trailing_ctr(tables.ads, tables.active)


def decayed_top_product(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 31)
) -> DataFrame:
    """Rank products by time-decayed views over the previous four weeks."""
    tables = Tables(spark, data_dir)
    return rankers.rank_by_decayed_views(tables.views, tables.active, as_of)


def confident_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the Wilson lower bound of their CTR."""
    tables = Tables(spark, data_dir)
    return rankers.rank_by_ctr_lower_bound(tables.ads, tables.active)


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products daily by lift in views over their previous week."""
    tables = Tables(spark, data_dir)
    return rankers.rank_trending_products(tables.views, tables.active)


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both models' lists into one per advertiser and day."""
    tables = Tables(spark, data_dir)
    return rankers.blend_rankings(tables.logs, tables.active)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's next-day click and view recall."""
    tables = Tables(spark, data_dir)
    return comparison.backtest_models(tables.logs, tables.active)


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day churn in each model's lists."""
    tables = Tables(spark, data_dir)
    return comparison.compute_list_churn(tables.logs, tables.active)


def overlap_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the models' lists at each depth."""
    tables = Tables(spark, data_dir)
    return comparison.compute_overlap_by_depth(tables.logs, tables.active)


def model_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between product CTR and views per advertiser."""
    tables = Tables(spark, data_dir)
    return comparison.compute_rank_correlation(tables.logs, tables.active)


def cut_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots in each list decided by the tie-breaker rather than the score."""
    tables = Tables(spark, data_dir)
    return comparison.count_cutoff_ties(tables.logs, tables.active)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of exposure per model and advertiser."""
    tables = Tables(spark, data_dir)
    return comparison.compute_catalog_coverage(tables.logs, tables.active)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per advertiser and trailing week from stored daily sketches."""
    path = scratch_folder(spark, "sketches")
    sketches.write_product_sketches(Tables(spark, data_dir).ads, path)
    return sketches.estimate_weekly_distinct_products(spark, path)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a large share of their advertiser's views using a bounded-size sketch."""
    tables = Tables(spark, data_dir)
    return sketches.find_heavy_hitters(tables.views, tables.active)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of product impressions and CTR."""
    return sketches.estimate_daily_quantiles(Tables(spark, data_dir).ads)


def approx_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of products per advertiser that are both advertised and viewed."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_catalog_overlap(tables.ads, tables.views)


def impression_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all clicks and 10% of impressions, and compare the sample with the full log."""
    return sampling.write_sample(
        Tables(spark, data_dir).ads, scratch_folder(spark, "sample")
    )
