"""Event count aggregations. Events have no id, so identical rows count as separate events."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adrank.functions.scores import ctr
from adrank.schemas import PRODUCT_DAY_KEY

Grouping = Sequence[str | Column]

# The two ad event types used for ranking. Their count columns have the same names.
AD_MEASURES = ("click", "impression")

# The measures in ``union_traffic``: clicks, impressions, ad events of any type, and page views.
TRAFFIC = (*AD_MEASURES, "ad_events", "views")


def drop_incomplete_events(events_df: DataFrame) -> DataFrame:
    """Drop a log's events that have a null or empty field. These are excluded from all counts."""
    string_columns = [
        name
        for name in ("advertiser_id", "product_id", "type")
        if name in events_df.columns
    ]
    non_empty_checks = [col(name) != "" for name in string_columns]
    return events_df.filter(reduce(and_, non_empty_checks, col("date").isNotNull()))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]


def _type_indicators() -> list[Column]:
    return [
        (col("type") == event_type).cast("long").alias(event_type)
        for event_type in AD_MEASURES
    ]


def count_events_by_type(ads: DataFrame) -> DataFrame:
    """Return the ``count`` of ad events per day, product and type, for every type present."""
    return drop_incomplete_events(ads).groupBy(*PRODUCT_DAY_KEY, "type").count()


def with_ad_indicators(ads: DataFrame) -> DataFrame:
    """Return complete ad events with 0/1 ``click`` and ``impression`` indicator columns."""
    return drop_incomplete_events(ads).select("*", *_type_indicators())


def count_ad_events(ads: DataFrame, by: Grouping = PRODUCT_DAY_KEY) -> DataFrame:
    """Count ``click`` and ``impression`` per group. Groups with only other types get 0 for both."""
    return with_ad_indicators(ads).groupBy(*by).agg(*sum_measures(*AD_MEASURES))


def click_rates(ads: DataFrame, by: Grouping = PRODUCT_DAY_KEY) -> DataFrame:
    """Return the result of ``count_ad_events`` with each group's ``ctr`` added."""
    return count_ad_events(ads, by).withColumn("ctr", ctr())


def count_trials(ads: DataFrame, by: Grouping = PRODUCT_DAY_KEY) -> DataFrame:
    """Count ``click`` and ``trials`` (clicks + impressions) per group with at least one trial."""
    counts_df = count_ad_events(ads.filter(col("type").isin(*AD_MEASURES)), by)
    return counts_df.withColumn("trials", col("click") + col("impression")).drop(
        "impression"
    )


def view_counts(
    views: DataFrame, by: Grouping = PRODUCT_DAY_KEY, name: str = "count"
) -> DataFrame:
    """Count views per group, using ``name`` as the output column name."""
    return drop_incomplete_events(views).groupBy(*by).agg(count("*").alias(name))


def union_traffic(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Union the ad and view logs, with a 0/1 indicator column for each measure in ``TRAFFIC``.

    Summing the indicators combines both logs' counts with one shuffle and no join.
    """
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    ad_events_df = drop_incomplete_events(ads).select(
        *PRODUCT_DAY_KEY, *_type_indicators(), one, zero
    )
    view_events_df = drop_incomplete_events(views).select(
        *PRODUCT_DAY_KEY, zero, zero, zero, one
    )
    return ad_events_df.union(view_events_df).toDF(*PRODUCT_DAY_KEY, *TRAFFIC)


def count_traffic(
    ads: DataFrame, views: DataFrame, by: Grouping = PRODUCT_DAY_KEY
) -> DataFrame:
    """Sum the ``TRAFFIC`` measures for each group with an event in either log."""
    return union_traffic(ads, views).groupBy(*by).agg(*sum_measures(*TRAFFIC))
