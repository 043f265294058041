"""Alternative product rankers, each addressing a limitation of the two daily models."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    when,
)

from adrank.functions.scores import ranking_order, ctr, wilson_lower_bound
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.operators.active import filter_active, prefilter_active_if_broadcastable
from adrank.operators.counts import (
    count_ad_events,
    drop_incomplete_events,
    sum_measures,
    view_counts,
)
from adrank.operators.ordering import top_k
from adrank.operators.periods import (
    in_lookback_window,
    preceding_days_window,
    explode_trailing_windows,
)
from adrank.operators.rankings import build_ranked_lists
from adrank.operators.slices import (
    top_k_per_slice,
    frequent_keys,
    repartition_with_salt,
    estimate_partitions,
)
from adrank.policy import LIST_LENGTH
from adrank.schemas import LIST_KEY, PRODUCT_DAY_KEY, PRODUCT_KEY


def rank_by_trailing_ctr(
    ads: DataFrame, active: DataFrame, days: int = 7, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products daily by CTR over the trailing ``days``, since single-day clicks are sparse.

    Produces a list for every day on which the advertiser has an ad event. Daily counts are
    repartitioned by advertiser before being exploded into windows, so the exploded rows are never
    shuffled. Of the window aggregates, only top-k candidates are shuffled.
    """
    daily_counts = count_ad_events(prefilter_active_if_broadcastable(ads, active))
    n_partitions = estimate_partitions(ads)
    hot_keys = frequent_keys(ads, ["advertiser_id"])
    trailing_ctr = (
        explode_trailing_windows(
            repartition_with_salt(
                daily_counts, ["advertiser_id"], 2 * n_partitions, hot_keys
            ),
            days,
        )
        .groupBy(*PRODUCT_DAY_KEY, "slice")
        .agg(*sum_measures("click", "impression"))
        .withColumn("ctr", ctr())
    )
    advertiser_days = filter_active(
        drop_incomplete_events(ads).select(*LIST_KEY).distinct(), active
    )
    candidates = (
        top_k_per_slice(trailing_ctr, LIST_KEY, ranking_order("ctr"), k)
        .repartition(n_partitions, *LIST_KEY)
        .join(advertiser_days.repartition(n_partitions, *LIST_KEY), list(LIST_KEY))
    )
    ranked = top_k(candidates, LIST_KEY, ranking_order("ctr"), k)
    return ranked.select(*LIST_KEY, "rank", "product_id", "click", "impression", "ctr")


def rank_by_decayed_views(
    views: DataFrame,
    active: DataFrame,
    as_of: date,
    days: int = 28,
    half_life: int = 3,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank each advertiser's products by time-decayed views over the ``days`` before ``as_of``.

    Weights use step decay, starting at 1 and halving every ``half_life`` days.
    """
    decay_steps = floor((datediff(lit(as_of), "date") - 1) / half_life)
    scores = (
        drop_incomplete_events(views)
        .filter(in_lookback_window(lit(as_of), days))
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("views"), F.sum(F.pow(0.5, decay_steps)).alias("score"))
    )
    ranked = filter_active(top_k(scores, ["advertiser_id"], ranking_order(), k), active)
    return ranked.select("advertiser_id", "rank", "product_id", "views", "score")


def rank_by_ctr_lower_bound(
    ads: DataFrame, active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each advertiser's products by the Wilson lower bound of their all-time CTR.

    A product with one click and no impressions gets a low score instead of Infinity.
    """
    trials = greatest("click", "impression")
    scores = (
        count_ad_events(ads, PRODUCT_KEY)
        .filter(trials > 0)
        .withColumn("score", wilson_lower_bound(col("click"), trials))
    )
    ranked = filter_active(top_k(scores, ["advertiser_id"], ranking_order(), k), active)
    return ranked.select(
        "advertiser_id", "rank", "product_id", "click", "impression", "score"
    )


def rank_trending_products(
    views: DataFrame,
    active: DataFrame,
    days: int = 7,
    min_views: int = 3,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products daily by lift in views over their own previous ``days``.

    ``lift`` is the day's views divided by the prior daily mean, with add-one smoothing on both.
    """
    prior_views = coalesce(
        F.sum("views").over(preceding_days_window(PRODUCT_KEY, days)), lit(0)
    )
    trending = (
        view_counts(prefilter_active_if_broadcastable(views, active), name="views")
        .withColumn("prior_views", prior_views)
        .withColumn("lift", days * (col("views") + 1) / (col("prior_views") + days))
        .filter((col("views") >= min_views) & (col("lift") > 1))
    )
    ranked = filter_active(top_k(trending, LIST_KEY, ranking_order("lift"), k), active)
    return ranked.select(
        *LIST_KEY, "rank", "product_id", "views", "prior_views", "lift"
    )


def blend_rankings(
    logs: Mapping[str, DataFrame], active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Merge both models' daily lists by Borda count: ``k`` points for rank 1, 1 for rank ``k``."""

    def model_rank(model: str) -> Column:
        return F.min(when(col("model") == model, col("rank")))

    # An advertiser-day has at most 2k rows here, so the aggregation and top-k share one shuffle.
    candidates = (
        build_ranked_lists(logs, active, k)
        .repartition(estimate_partitions(*logs.values()), *LIST_KEY)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.sum(k + 1 - col("rank")).cast("int").alias("points"),
            model_rank(TOP_CTR.name).alias("ctr_rank"),
            model_rank(TOP_PRODUCT.name).alias("view_rank"),
        )
    )
    return top_k(candidates, LIST_KEY, ranking_order("points"), k).select(
        *LIST_KEY, "rank", "product_id", "points", "ctr_rank", "view_rank"
    )
