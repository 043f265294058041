"""Traffic metrics for active advertisers and their products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    grouping,
    grouping_id,
    lit,
    sqrt,
    when,
)

from adrank.functions.dates import week_start
from adrank.functions.scores import ctr
from adrank.operators.active import get_active_ids, filter_active
from adrank.operators.counts import (
    TRAFFIC,
    count_ad_events,
    sum_measures,
    union_traffic,
    count_traffic,
    view_counts,
)
from adrank.operators.joins import join_lookup
from adrank.operators.periods import preceding_days_window
from adrank.schemas import LIST_KEY, PRODUCT_KEY

# Rollup level names, indexed by Spark's grouping id for (advertiser_id, week_start).
ROLLUP_LEVELS = ["advertiser_week", "advertiser", "week", "total"]

# Standard normal quantile for a one-sided tail probability of 0.001.
ANOMALY_Z_THRESHOLD = 3.09


def build_product_funnel(
    ads: DataFrame, views: DataFrame, active: DataFrame
) -> DataFrame:
    """Aggregate impressions, clicks and page views per product across all dates.

    ``seen_in`` identifies products that are viewed but never advertised, or vice versa.
    """
    product_totals = (
        union_traffic(ads, views)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *sum_measures(*TRAFFIC),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    advertiser_views = view_counts(views, ["advertiser_id"], "all_views")
    advertisers = get_active_ids(active).join(advertiser_views, "advertiser_id", "left")
    seen_in = (
        when(col("views") == 0, "ads")
        .when(col("ad_events") == 0, "views")
        .otherwise("both")
    )
    return join_lookup(product_totals, advertisers, ["advertiser_id"]).select(
        *PRODUCT_KEY,
        "impression",
        "click",
        "views",
        ctr().alias("ctr"),
        (col("views") / col("all_views")).alias("view_share"),
        seen_in.alias("seen_in"),
        "first_date",
        "last_date",
    )


def build_traffic_rollup(
    ads: DataFrame, views: DataFrame, active: DataFrame
) -> DataFrame:
    """Aggregate traffic, CTR and distinct products by advertiser and week, with subtotals.

    Flagging each product's first week turns the distinct count into a sum at every level, so the
    cube expands one row per advertiser and week rather than one per product.
    """
    measures = ("impression", "click", "views")
    week = week_start(col("date")).alias("week_start")
    first_week = F.min("week_start").over(Window.partitionBy(*PRODUCT_KEY))
    weekly_traffic = (
        count_traffic(ads, views, [*PRODUCT_KEY, week])
        .withColumn("is_first", col("week_start") == first_week)
        .groupBy("advertiser_id", "week_start")
        .agg(
            *sum_measures(*measures),
            count("*").alias("seen"),
            count_if("is_first").alias("new"),
        )
    )
    product_count = when(grouping("week_start") == 0, F.sum("seen")).otherwise(
        F.sum("new")
    )
    level = get(lit(ROLLUP_LEVELS), grouping_id().cast("int"))
    return (
        filter_active(weekly_traffic, active)
        .cube("advertiser_id", "week_start")
        .agg(
            level.alias("level"),
            *sum_measures(*measures),
            product_count.alias("products"),
        )
        .select(
            "level",
            "advertiser_id",
            "week_start",
            *measures,
            "products",
            ctr().alias("ctr"),
        )
    )


def detect_click_anomalies(
    ads: DataFrame, active: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compare each advertiser-day's clicks with those expected from its trailing CTR.

    The baseline covers the preceding ``lookback_days``. Days flagged high or low distort the
    rankings. Days with no impressions in the lookback window are excluded.
    """
    lookback_window = preceding_days_window(["advertiser_id"], lookback_days)
    expected_numerator = col("impression").cast("double") * (col("clicks_before") + 1)
    z = (col("click") - col("expected")) / sqrt(col("expected") + 1)
    flag = (
        when(z > ANOMALY_Z_THRESHOLD, "high")
        .when(z < -ANOMALY_Z_THRESHOLD, "low")
        .otherwise("normal")
    )
    return (
        filter_active(count_ad_events(ads, LIST_KEY), active)
        .withColumn("clicks_before", F.sum("click").over(lookback_window))
        .withColumn("impressions_before", F.sum("impression").over(lookback_window))
        .filter(col("impressions_before") > 0)
        .withColumn("expected", expected_numerator / col("impressions_before"))
        .select(
            *LIST_KEY,
            "click",
            "impression",
            "expected",
            z.alias("z"),
            flag.alias("flag"),
        )
    )
