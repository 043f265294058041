"""Forecast each advertiser's daily product views."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from adrank.operators.active import filter_active
from adrank.operators.counts import view_counts
from adrank.schemas import LIST_KEY

# Half-life of the exponential decay used to estimate the level.
HALF_LIFE_DAYS = 10

# Pseudo-count of views that shrinks each weekday factor towards 1.
WEEKDAY_PRIOR_VIEWS = 5

# Assumed fraction of days on which an advertiser is paused.
PAUSE_RATE = 0.05


def forecast_views(
    views: DataFrame,
    active: DataFrame,
    cutoff: date,
    horizon: int = 7,
    lookback: int = 21,
) -> DataFrame:
    """Forecast ``horizon`` days starting at ``cutoff``, for active advertisers with an earlier view.

    ``forecast`` is the advertiser's recent level times its weekday factor, both estimated from
    the ``lookback`` days before the cutoff. Zero-view days are weighted by the probability that
    they occurred by chance, so pauses do not bias the forecast downwards. ``baseline`` is the
    unweighted lookback mean, and ``actual_views`` is the logged count for the forecast date.
    """
    start_date = cutoff - timedelta(days=lookback)
    end_date = cutoff + timedelta(days=horizon - 1)
    entry_in_range = when(
        col("date").between(start_date, end_date), struct("date", "count")
    )
    daily_views = (
        filter_active(view_counts(views, LIST_KEY), active)
        .groupBy("advertiser_id")
        .agg(
            F.min("date").alias("since"),
            map_from_entries(collect_list(entry_in_range)).alias("on"),
        )
        .filter(col("since") < cutoff)
        .withColumn("date", explode(sequence(lit(start_date), lit(end_date))))
        .select(*LIST_KEY, zeroifnull(try_element_at("on", "date")).alias("views"))
    )

    advertiser_window = Window.partitionBy("advertiser_id")
    weekday_window = Window.partitionBy("advertiser_id", weekday("date"))
    is_history = col("date") < cutoff
    view_count = col("views")

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        return F.sum(col("weight") * value).over(window)

    zero_prob = exp(-avg(when(is_history, view_count)).over(weekday_window))
    weight = (
        when(~is_history, 0.0)
        .when(view_count > 0, 1.0)
        .otherwise(zero_prob / (zero_prob + PAUSE_RATE))
    )
    weekday_factor = (
        weighted_sum(view_count, weekday_window) + WEEKDAY_PRIOR_VIEWS
    ) / (weighted_sum(col("mean"), weekday_window) + WEEKDAY_PRIOR_VIEWS)
    decay = F.pow(0.5, datediff(lit(cutoff), "date") / HALF_LIFE_DAYS)
    level = weighted_sum(decay * view_count, advertiser_window) / weighted_sum(
        decay * col("factor"), advertiser_window
    )
    return (
        daily_views.withColumn("weight", weight)
        .withColumn(
            "mean",
            weighted_sum(view_count, advertiser_window)
            / weighted_sum(lit(1), advertiser_window),
        )
        .withColumn("factor", weekday_factor)
        .select(
            "advertiser_id",
            "date",
            view_count.alias("actual_views"),
            avg(when(is_history, view_count)).over(advertiser_window).alias("baseline"),
            (level * col("factor")).alias("forecast"),
        )
        .filter(~is_history)
    )
