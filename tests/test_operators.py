"""Tests for aggregation, ranking and join operators against hand-computed cases."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from adrank.operators import ordering
from adrank.operators.active import repeat_per_listing
from adrank.operators.joins import (
    SALT_BUCKETS,
    join_lookup,
    join_skewed,
    deterministic_salt,
)
from adrank.operators.rankings import top_ctr, top_product
from adrank.operators.runs import merge_runs
from tests.support import (
    INF,
    make_active_df,
    ad,
    make_ads_df,
    row_multiset,
    column,
    may_date,
    get_physical_plan,
    settings,
    view,
    make_views_df,
)

EXAMPLE_ADS = [
    *ad("p1", "click"),
    *ad("p2", "click", times=2) + ad("p2"),
    *ad("p3", "click") + ad("p3", times=2),
    *ad("p4", "click", times=2) + ad("p4", times=4),
    *ad("p5", times=3),
    *ad("p0", "hover"),
]
EXPECTED_RANKING = [
    ("p1", INF),
    ("p2", 2.0),
    ("p3", 0.5),
    ("p4", 0.5),
    ("p5", 0.0),
    ("p0", None),
]


@pytest.mark.parametrize("k", [1, 3, 5, 20])
def test_top_ctr_ranks_infinity_first_and_nulls_last(spark, k):
    lists = top_ctr(make_ads_df(spark, EXAMPLE_ADS), make_active_df(spark, "A"), k)
    assert row_multiset(lists, "product_id", "ctr") == Counter(EXPECTED_RANKING[:k])


def test_top_ctr_returns_all_columns_without_clicks(spark):
    assert row_multiset(top_ctr(make_ads_df(spark, ad("p")))) == {
        (may_date(1), "A", "p", 0, 1, 0.0): 1
    }


def test_ties_are_broken_by_ascending_code_point(spark):
    products = ["\U0001f6d2", "ｚ", "a", "B", " b"]
    views = make_views_df(spark, [row for product in products for row in view(product)])
    assert set(column(top_product(views, k=4), "product_id")) == set(products[1:])


def test_incomplete_events_are_not_counted(spark):
    incomplete = ad(None) + ad("") + ad("p", None) + ad("p", "") + ad("p", day=None)
    incomplete += ad("p", advertiser=None) + ad("p", advertiser="")
    assert top_ctr(
        make_ads_df(spark, incomplete), make_active_df(spark, "A", "", None)
    ).isEmpty()


def test_duplicate_active_advertiser_doubles_counts(spark):
    views = make_views_df(spark, view("p", times=3) + view("p", advertiser="a"))
    active = make_active_df(spark, "A", "A", " a")
    expected = {(may_date(1), "A", "p", 6): 1}
    assert row_multiset(top_product(views, active)) == expected
    assert row_multiset(top_product(repeat_per_listing(views, active))) == expected


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(30_000, numPartitions=6).select(key.alias("key"), "id")


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_full_sort(spark, skewed, k):
    order_by = [(col("id") % 7).desc(), col("id")]
    rank = row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected = [
        row for row in skewed.withColumn("rank", rank).collect() if row.rank <= k
    ]
    assert sorted(ordering.top_k(skewed, ["key"], order_by, k).collect()) == sorted(
        expected
    )


def test_top_k_rejects_zero_k(skewed):
    with pytest.raises(ValueError):
        ordering.top_k(skewed, ["key"], [col("id")], 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_strategies_match_plain_join(spark, skewed, how):
    lookup = spark.range(300).select(
        (col("id") % 200).alias("key"), col("id").alias("found")
    )
    expected = row_multiset(skewed.join(lookup, "key", how))
    broadcast = join_lookup(skewed, lookup, ["key"], how)
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast)
        and row_multiset(broadcast) == expected
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        salted = join_lookup(skewed, lookup, ["key"], how)
        assert (
            "Broadcast" not in get_physical_plan(salted)
            and row_multiset(salted) == expected
        )
        assert (
            row_multiset(join_skewed(skewed, lookup, ["key"], how, rows_per_bucket=500))
            == expected
        )


@pytest.mark.parametrize(
    "join", [join_lookup, partial(join_skewed, rows_per_bucket=500)]
)
def test_hot_key_is_spread_across_partitions(spark, skewed, without_broadcast, join):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    with settings(spark, conf):
        joined = join(skewed, spark.range(500).toDF("key"), ["key"])
        partition_counts = row_multiset(
            joined.withColumn("task", spark_partition_id()), "key", "task"
        )
    assert sum(key == 0 for key, _ in partition_counts) > SALT_BUCKETS / 2


def test_salt_ignores_columns_that_may_differ_on_retry(spark):
    rows = [("A", 0.1 + 0.2, [1, 2]), ("A", 0.3, [2, 1])]
    df = spark.createDataFrame(rows, "key string, total double, seen array<int>")
    assert df.select(deterministic_salt(df, lit(10**6))).distinct().count() == 1


def test_running_totals_match_single_window_sum(spark, skewed):
    df = skewed.withColumn("value", (F.hash("id") % 4000) / 7)
    band = ordering.magnitude_band(col("value"))
    result = ordering.with_running_totals(df, ["key"], "value", band, {"total": "id"})
    total = F.sum("id").over(Window.partitionBy("key").orderBy("value"))
    assert row_multiset(result, "id", "total") == row_multiset(
        df.withColumn("total", total), "id", "total"
    )


@pytest.mark.parametrize(("rows", "partitions"), [(5000, 7), (3, 9), (0, 2), (10, 1)])
def test_positions_have_no_gaps(spark, rows, partitions):
    numbered = ordering.with_position(spark.range(rows), [desc("id")], partitions)
    assert numbered.collect() == [
        (position, rows - position) for position in range(1, rows + 1)
    ]


def test_merge_runs_combines_adjacent_and_overlapping_intervals(spark):
    intervals = [(1, 6), (2, 2), (7, 7), (9, 9), (9, 10), (12, 12)]
    rows = [("k", may_date(start), may_date(end), 1) for start, end in intervals]
    runs = spark.createDataFrame(
        rows, "key string, first_date date, last_date date, n long"
    )
    assert sorted(merge_runs(runs, ["key"], ["n"]).collect()) == [
        ("k", may_date(1), may_date(7), 3, 7),
        ("k", may_date(9), may_date(10), 2, 2),
        ("k", may_date(12), may_date(12), 1, 1),
    ]
