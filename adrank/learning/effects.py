"""Decompose click rates into advertiser, date and product effects."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from adrank.operators.counts import sum_measures, count_trials
from adrank.operators.joins import fits_broadcast, join_skewed
from adrank.operators.slices import (
    frequent_keys,
    repartition_with_salt,
    estimate_partitions,
)
from adrank.schemas import PRODUCT_KEY
from adrank.sources.scratch import materialize


def fit_click_rate_effects(ads: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit click rate = base x advertiser factor x date factor x product factor.

    All factors start at 1. Each iteration updates the advertiser, date and product factors in turn
    to (1 + clicks) / (1 + clicks expected from the other two factors). Returns one row per
    product, with an ``adjusted_rate`` that excludes the date factor.

    The log is aggregated once into one row per product with its daily counts. Product factors are
    derived from that row and the other factors, so they are never materialized: each iteration
    scans the products once and writes one row per advertiser. The date factors are a small array.
    Products are co-located by advertiser, so they are partially aggregated before the shuffle.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    hot_keys = frequent_keys(ads, ["advertiser_id"])
    counts = repartition_with_salt(
        count_trials(ads), ["advertiser_id"], estimate_partitions(ads), hot_keys
    )
    product_counts = _collect_daily_counts(counts, *PRODUCT_KEY, "slice").drop("slice")
    products = materialize(
        product_counts.sortWithinPartitions("advertiser_id"), "effects"
    )
    daily_totals = (
        products.select(inline("per_day"))
        .groupBy("date")
        .agg(*sum_measures("click", "trials"))
    )
    daily_rows = sorted(daily_totals.collect())
    daily_clicks = np.array([row.click for row in daily_rows], dtype=float)
    base_rate = float(daily_clicks.sum()) / max(
        sum(row.trials for row in daily_rows), 1
    )
    dates = lit([row.date for row in daily_rows]).cast("array<date>")

    def compute_expected_clicks(date_factors: np.ndarray) -> Column:
        """Sum a row's daily trials, weighted by the base rate and the date factor."""
        rates = map_from_arrays(dates, lit(base_rate * date_factors))
        return aggregate(
            "per_day", lit(0.0), lambda acc, day: acc + day.trials * rates[day.date]
        )

    fitted = products.withColumn("product_factor", lit(1.0))
    expected_clicks = compute_expected_clicks(np.ones(len(daily_rows)))
    for _ in range(iterations):
        advertisers = materialize(
            _fit_advertiser_factors(fitted, expected_clicks), "effects"
        )
        expected_clicks = compute_expected_clicks(
            (1 + daily_clicks) / (1 + base_rate * _sum_weighted_trials(advertisers))
        )
        fitted = _fit_product_factors(products, advertisers, expected_clicks)
    adjusted_rate = base_rate * col("advertiser_factor") * col("product_factor")
    return fitted.drop("per_day").withColumn("adjusted_rate", adjusted_rate)


def _collect_daily_counts(daily_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate to one row per key, with totals and a ``per_day`` array of at most one entry per date."""
    per_day = collect_list(struct("date", "click", "trials")).alias("per_day")
    return daily_counts.groupBy(*keys).agg(*sum_measures("click", "trials"), per_day)


def _estimate_factor(expected_clicks: Column) -> Column:
    return (1 + col("click")) / (1 + expected_clicks)


def _fit_advertiser_factors(products: DataFrame, expected_clicks: Column) -> DataFrame:
    """Return each advertiser's factor and daily counts, with trials weighted by product factor."""
    daily_counts = (
        products.select("advertiser_id", "product_factor", inline("per_day"))
        .withColumn("trials", col("trials") * col("product_factor"))
        .groupBy("advertiser_id", "date")
        .agg(*sum_measures("click", "trials"))
    )
    return _collect_daily_counts(daily_counts, "advertiser_id").withColumn(
        "advertiser_factor", _estimate_factor(expected_clicks)
    )


def _sum_weighted_trials(advertisers: DataFrame) -> np.ndarray:
    """Return daily trial totals weighted by advertiser and product factors, in date order."""
    daily_totals = (
        advertisers.select("advertiser_factor", inline("per_day"))
        .groupBy("date")
        .agg(F.sum(col("trials") * col("advertiser_factor")))
    )
    return np.array(
        [trials for _, trials in sorted(daily_totals.collect())], dtype=float
    )


def _fit_product_factors(
    products: DataFrame, advertisers: DataFrame, expected_clicks: Column
) -> DataFrame:
    factors = advertisers.select("advertiser_id", "advertiser_factor")
    if not fits_broadcast(factors):
        # The planner overestimates the factors' size while they share files with the daily counts.
        factors = materialize(factors, "effects")
    joined = join_skewed(products, factors, ["advertiser_id"])
    return joined.withColumn(
        "product_factor", _estimate_factor(col("advertiser_factor") * expected_clicks)
    )
