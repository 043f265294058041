"""Click prediction from a product's historical traffic.

Both models use the same training setup. Features are computed as of one week before the cutoff,
and labels come from that final week. The fitted model is then applied to features computed as of
the cutoff. Data dated on or after the cutoff is never used for features or labels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from adrank.functions.scores import ranking_order
from adrank.learning.regression import apply_correction, fit_correction
from adrank.operators.active import filter_active
from adrank.operators.counts import count_traffic, count_trials
from adrank.operators.joins import join_lookup
from adrank.operators.ordering import top_k
from adrank.operators.periods import filter_completed_days
from adrank.policy import LIST_LENGTH
from adrank.schemas import PRODUCT_DAY_KEY, PRODUCT_KEY
from adrank.sources.location import Location
from adrank.sources.scratch import materialize

LABEL_WINDOW_DAYS = 7

# Half-life of the exponential decay used for the recent traffic features.
HALF_LIFE_DAYS = 5

# Prior strengths, in pseudo-trials. Advertiser rates shrink towards the global rate, and product
# rates towards their advertiser's rate.
ADVERTISER_PRIOR_TRIALS = 200
PRODUCT_PRIOR_TRIALS = 60


@dataclass(frozen=True)
class HistoricalFeatures:
    """Product and advertiser features in two snapshots: for ``training`` and as of the cutoff."""

    products: DataFrame
    advertisers: DataFrame
    base_rate: float

    @classmethod
    def before(
        cls, cutoff: date, ads: DataFrame, views: DataFrame
    ) -> HistoricalFeatures:
        daily_traffic = filter_completed_days(count_traffic(ads, views), cutoff)
        products = materialize(
            _aggregate_product_features(daily_traffic, cutoff), "click-history"
        )
        advertisers = products.groupBy("training", "advertiser_id").agg(
            F.sum("past_clicks").alias("advertiser_clicks"),
            F.sum("past_trials").alias("advertiser_trials"),
        )
        measures = ("past_clicks", "past_trials", "next_clicks", "next_trials")
        totals = products.filter("training").agg(
            *[zeroifnull(F.sum(m)) for m in measures]
        )
        clicks, trials, next_clicks, next_trials = totals.first()
        base_rate = (clicks + next_clicks + 0.5) / (trials + next_trials + 1)
        return cls(products, advertisers, base_rate)

    def stage(self, training: bool) -> tuple[DataFrame, DataFrame]:
        """Return the product and advertiser features for the training or cutoff snapshot."""
        in_snapshot = col("training") == training
        products = self.products.filter(in_snapshot)
        advertisers = self.advertisers.filter(in_snapshot)
        return products.drop("training"), advertisers.drop("training")

    def rated(self, training: bool) -> DataFrame:
        """Return one snapshot's product features with smoothed click rates."""
        return _with_smoothed_rates(*self.stage(training), self.base_rate)


def _aggregate_product_features(daily_traffic: DataFrame, cutoff: date) -> DataFrame:
    clicks = col("click")
    trials = clicks + col("impression")
    age = datediff(lit(cutoff), "date") - when(
        col("training"), LABEL_WINDOW_DAYS
    ).otherwise(0)
    in_feature_window = col("age") > 0
    decay = F.pow(0.5, col("age") / HALF_LIFE_DAYS)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        daily_traffic.withColumn("training", explode(lit([True, False])))
        .withColumn("age", age)
        .groupBy("training", *PRODUCT_KEY)
        .agg(
            sum_if(clicks, in_feature_window).alias("past_clicks"),
            sum_if(trials, in_feature_window).alias("past_trials"),
            sum_if(col("views"), in_feature_window).alias("past_views"),
            sum_if(trials * decay, in_feature_window).alias("recent_trials"),
            sum_if(col("views") * decay, in_feature_window).alias("recent_views"),
            F.min(when(in_feature_window, col("age"))).alias("idle_days"),
            sum_if(clicks, ~in_feature_window).alias("next_clicks"),
            sum_if(trials, ~in_feature_window).alias("next_trials"),
        )
    )


def _with_smoothed_rates(
    products: DataFrame, advertisers: DataFrame, base_rate: float
) -> DataFrame:
    def smooth_rate(prefix: str, prior_rate: Column, prior_trials: int) -> Column:
        clicks, trials = (
            zeroifnull(col(f"{prefix}_{name}")) for name in ("clicks", "trials")
        )
        return (clicks + prior_trials * prior_rate) / (trials + prior_trials)

    advertiser_rate = smooth_rate("advertiser", lit(base_rate), ADVERTISER_PRIOR_TRIALS)
    return (
        join_lookup(products, advertisers, ["advertiser_id"], "left")
        .withColumn("advertiser_rate", advertiser_rate)
        .withColumn(
            "rate", smooth_rate("past", col("advertiser_rate"), PRODUCT_PRIOR_TRIALS)
        )
    )


def _log_odds(rate_col: str) -> Column:
    return log(col(rate_col) / (1 - col(rate_col)))


def _rate_features() -> dict[str, Column]:
    return {
        "advertiser_odds": _log_odds("advertiser_rate"),
        "product_edge": _log_odds("rate") - _log_odds("advertiser_rate"),
        "trials": log1p(zeroifnull("past_trials")),
        "views": log1p(zeroifnull("past_views")),
    }


def fit_click_model(ads: DataFrame, views: DataFrame, cutoff: date, path: str) -> None:
    """Fit a model of each product's per-trial click probability and save it to a new directory.

    The baseline is the product's rate shrunk towards its advertiser's, which is in turn shrunk
    towards the global rate. A logistic regression corrects this baseline. Per-product counts scale
    with the catalogue and are saved as tables; ``model.json`` is written last as a commit marker.
    """
    history = HistoricalFeatures.before(cutoff, ads, views)
    products_with_trials = history.rated(training=True).filter(col("next_trials") > 0)
    examples = products_with_trials.withColumns(
        {"label": col("next_clicks") / col("next_trials"), "weight": col("next_trials")}
    )
    coefficients = fit_correction(
        examples, "binomial", _log_odds("rate"), _rate_features()
    )

    products, advertisers = history.stage(training=False)
    product_features = products.select(
        *PRODUCT_KEY, "past_clicks", "past_trials", "past_views"
    )
    product_features.write.parquet(f"{path}/products")
    advertisers.write.parquet(f"{path}/advertisers")
    model = {
        "cutoff": str(cutoff),
        "base_rate": history.base_rate,
        "coefficients": coefficients,
    }
    Location(ads.sparkSession, f"{path}/model.json").publish_text(
        json.dumps(model, indent=2)
    )


def score_trials(ads: DataFrame, path: str) -> DataFrame:
    """Predict click ``probability`` for product-days with trials from a saved model's cutoff on.

    Unseen products fall back to their advertiser's rate, and unseen advertisers to the global rate.
    """
    spark = ads.sparkSession
    model = json.loads(Location(spark, f"{path}/model.json").read_text())
    trials = count_trials(ads).filter(
        col("date") >= date.fromisoformat(model["cutoff"])
    )
    enriched = trials.join(
        spark.read.parquet(f"{path}/products"), list(PRODUCT_KEY), "left"
    )
    smoothed = _with_smoothed_rates(
        enriched, spark.read.parquet(f"{path}/advertisers"), model["base_rate"]
    )
    log_odds = apply_correction(
        _log_odds("rate"), _rate_features(), model["coefficients"]
    )
    # Clip the log-odds so the probability stays strictly between 0 and 1 in double precision.
    probability = 1 / (1 + exp(-greatest(least(log_odds, lit(30.0)), lit(-30.0))))
    return smoothed.select(
        *PRODUCT_DAY_KEY, "click", "trials", probability.alias("probability")
    )


def rank_by_predicted_clicks(
    ads: DataFrame,
    views: DataFrame,
    active: DataFrame,
    cutoff: date,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active advertiser's top ``k`` products by predicted clicks over the next week.

    ``score`` is the expected click count. The baseline is recent trials times the smoothed click
    rate, corrected by a Poisson regression.
    """
    history = HistoricalFeatures.before(cutoff, ads, views)
    has_history = col("idle_days").isNotNull()
    log_baseline = log((col("recent_trials") + 0.5) * col("rate"))
    features = {
        "rate": log("rate"),
        "idle_days": log("idle_days"),
        **{
            name: log1p(name)
            for name in ("recent_trials", "recent_views", "past_trials")
        },
    }
    label_cols = {"label": col("next_clicks"), "weight": lit(1.0)}
    examples = history.rated(training=True).filter(has_history).withColumns(label_cols)
    coefficients = fit_correction(examples, "poisson", log_baseline, features)

    prediction = exp(apply_correction(log_baseline, features, coefficients))
    scored = (
        history.rated(training=False)
        .filter(has_history)
        .select(*PRODUCT_KEY, prediction.alias("score"))
    )
    rankings = filter_active(
        top_k(scored, ["advertiser_id"], ranking_order(), k), active
    )
    return rankings.select("advertiser_id", "rank", "product_id", "score")
