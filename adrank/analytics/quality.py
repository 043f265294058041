"""Data quality reports on events excluded from the rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from adrank.functions.dates import is_late_arrival, scheduled_load_time, minutes_between
from adrank.functions.text import normalize_id, is_non_empty, is_padded
from adrank.models import union_with_label
from adrank.operators.active import get_active_ids, filter_active
from adrank.operators.counts import drop_incomplete_events
from adrank.operators.joins import join_lookup
from adrank.policy import LOAD_FLOOR
from adrank.schemas import ADS_FEED, VIEWS_FEED


def summarize_event_quality(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count total events and violations of each quality check per feed and arrival date."""
    is_ad = col("feed") == ADS_FEED
    advertiser, product, event_type, event_date = map(
        col, ("advertiser_id", "product_id", "type", "date")
    )
    violations = {
        "no_advertiser": ~is_non_empty(advertiser),
        "no_product": ~is_non_empty(product),
        "no_type": is_ad & ~is_non_empty(event_type),
        "no_date": event_date.isNull(),
        "other_type": ~event_type.isin("", "click", "impression"),
        "padded_id": is_padded(advertiser) | is_padded(product),
        "future_date": event_date > col("landed_date"),
        "before_floor": event_date <= LOAD_FLOOR,
    }
    return (
        union_with_label(logs, "feed")
        .withColumn("landed_date", col("landed_at").cast("date"))
        .groupBy("feed", "landed_date")
        .agg(
            count("*").alias("events"),
            *[count_if(cond).alias(name) for name, cond in violations.items()]
        )
    )


def summarize_inactive_traffic(
    logs: Mapping[str, DataFrame], active: DataFrame
) -> DataFrame:
    """Return event counts and date range per inactive advertiser, including invalid events.

    ``near_match`` is the lowest active id that differs only in case or leading/trailing spaces.
    """
    inactive = (
        union_with_label(logs, "feed")
        .filter(is_non_empty(col("advertiser_id")))
        .groupBy("advertiser_id")
        .agg(
            count_if(col("feed") == ADS_FEED).alias("ad_events"),
            count_if(col("feed") == VIEWS_FEED).alias("views"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .join(get_active_ids(active), "advertiser_id", "left_anti")
    )
    normalized_id = normalize_id(col("advertiser_id")).alias("folded")
    matches = active.groupBy(normalized_id).agg(
        F.min("advertiser_id").alias("near_match")
    )
    return join_lookup(
        inactive.select("*", normalized_id), matches, ["folded"], "left"
    ).drop("folded")


def summarize_late_events(
    logs: Mapping[str, DataFrame], active: DataFrame
) -> DataFrame:
    """Summarize active advertisers' events that arrived after their daily load, per feed and date.

    The median delay is exact (the lower median) and is computed from a histogram of whole
    minutes, so no task has to sort a full day of events.
    """
    group_cols = ["feed", "date"]
    delay = when(
        is_late_arrival(),
        minutes_between(scheduled_load_time(col("date")), col("landed_at")),
    )
    events = union_with_label(
        {feed: drop_incomplete_events(log) for feed, log in logs.items()}, "feed"
    )
    histogram = events.groupBy(
        *group_cols, "advertiser_id", delay.alias("minutes")
    ).count()
    histogram = filter_active(histogram, active)
    is_late = col("minutes").isNotNull()

    late_count = F.sum(when(is_late, col("count")).otherwise(0))
    summary = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("events"),
        late_count.alias("late_events"),
        (late_count / F.sum("count")).alias("late_share"),
        count_distinct(when(is_late, col("advertiser_id"))).alias("late_advertisers"),
    )
    day_window = Window.partitionBy(*group_cols)
    running_total = F.sum("late").over(day_window.orderBy("minutes"))
    delay_stats = (
        histogram.groupBy(*group_cols, "minutes")
        .agg(late_count.alias("late"))
        .withColumn("past_middle", 2 * running_total >= F.sum("late").over(day_window))
        .groupBy(*group_cols)
        .agg(
            F.min(when(col("past_middle"), col("minutes"))).alias(
                "median_late_minutes"
            ),
            F.max("minutes").alias("max_late_minutes"),
        )
    )
    return summary.join(delay_stats, group_cols)
