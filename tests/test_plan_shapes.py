"""Tests for the physical plan properties that jobs need to scale to very large logs."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from adrank.analytics import queries as analytics
from adrank.commands import QUERIES
from adrank.operators.active import repeat_per_listing
from adrank.operators.joins import MAX_HOT_KEYS
from adrank.operators.rankings import top_ctr, top_product
from adrank.plans import archive, maintenance
from adrank.schemas import PRODUCT_KEY, VIEWS_FEED
from adrank.serving import queries as serving
from adrank.serving.answers import (
    get_advertiser_history,
    get_advertiser_recommendations,
)
from adrank.sources.tables import Tables
from tests.support import (
    make_active_df,
    column,
    data_dir,
    may_date,
    get_physical_plan,
    settings,
)

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (analytics.__name__, serving.__name__)
]


@pytest.fixture
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_partial_aggregation_and_limit_run_before_shuffles(tables):
    partial_agg = r"partial_sum\(click"
    partial_limit = r"Limit .*Partial"
    shuffle = r"Exchange hashpart.*date"
    top_down_pattern = r"(?:.*\n)+?.*".join(
        [shuffle, partial_limit, shuffle, partial_agg]
    )
    plan = get_physical_plan(top_ctr(tables.ads, tables.active))
    assert re.search(top_down_pattern, plan) and len(re.findall(shuffle, plan)) == 2


def test_aqe_splits_salt_bucket_skewed_by_identical_events(spark, without_broadcast):
    advertiser = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).cast("string")
    product = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 7).cast("string"))
    events = (
        spark.range(300_000, numPartitions=8)
        .select(advertiser, product)
        .toDF(*PRODUCT_KEY)
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_threshold_conf):
        active_events = repeat_per_listing(events, make_active_df(spark, "0"))
        lists = top_product(active_events.withColumn("date", lit(may_date(1))))
        assert max(column(lists, "count")) == 100_000
        assert "skew=true" in get_physical_plan(lists)


def test_small_active_list_filters_events_before_aggregation(tables):
    _, _, plan_below_agg = get_physical_plan(
        top_ctr(tables.ads, tables.active)
    ).partition("partial_sum")
    assert "LeftSemi" in plan_below_agg.partition("FileScan")[0]


def test_backtest_scans_view_log_once(spark):
    result = analytics.model_backtest(spark, data_dir("sf0.001"))
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("product_views.parquet") == 1


def test_ranking_prunes_landed_at_column(tables):
    assert "landed_at" not in get_physical_plan(top_ctr(tables.ads, tables.active))


def test_ranking_date_filter_prunes_archive_partitions(spark, tables, tmp_path):
    archive.archive_logs(spark, tables.logs, str(tmp_path))
    views = archive.read_archive(spark, str(tmp_path))[VIEWS_FEED]
    plan = get_physical_plan(
        top_product(views, tables.active).where(col("date") > may_date(29))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ > 2024-05-29", plan)


def test_backfill_aggregates_only_events_for_affected_lists(
    spark, tables, without_broadcast
):
    affected = make_active_df(spark, "A").withColumn("date", lit(may_date(3)))
    stored = tables.read("serving_ctr")
    changes = maintenance.compute_list_changes(
        stored, tables.ads, tables.active, affected
    )
    _, _, plan_below_agg = get_physical_plan(changes).partition("partial_sum(click")
    plan_above_scan, _, scan = plan_below_agg.partition("FileScan")
    assert (
        "LeftSemi" in plan_above_scan
        and "EqualTo(date,2024-05-03)" in scan.splitlines()[0]
    )
    assert get_physical_plan(changes).count("ads_views.parquet") == 1


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unbounded_broadcasts(
    spark, without_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert all(
        f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}," in node
        for node in broadcast_inputs
    )
