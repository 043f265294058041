"""Entry points that run the models on a data directory. Predictions use only data before ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.learning import clicks, consensus, effects, forecast, prior, segments
from adrank.sources.scratch import scratch_folder
from adrank.sources.tables import Tables

HELD_OUT_FROM = date(2024, 5, 24)


def click_rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's effect on click rate, controlling for advertiser and date."""
    return effects.fit_click_rate_effects(Tables(spark, data_dir).ads)


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each advertiser's stored rankings into one score per product."""
    return consensus.compute_consensus_ranking(Tables(spark, data_dir).serving)


def ctr_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth click rates with a beta prior fitted to all products."""
    return prior.compute_smoothed_rates(Tables(spark, data_dir).ads)


def exploring_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select recommendations by Thompson sampling, to explore rarely shown products."""
    tables = Tables(spark, data_dir)
    return prior.rank_by_thompson_sampling(tables.ads, tables.active)


def advertiser_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active advertisers into four segments by their weekday distribution of ad traffic."""
    tables = Tables(spark, data_dir)
    return segments.segment_advertisers(tables.ads, tables.active)


def click_probability_model(
    spark: SparkSession, data_dir: str, as_of: date = HELD_OUT_FROM
) -> DataFrame:
    """Fit and save a click model on data before ``as_of``, then score the holdout period."""
    tables = Tables(spark, data_dir)
    model_path = scratch_folder(spark, "click-model")
    clicks.fit_click_model(tables.ads, tables.views, as_of, model_path)
    return clicks.score_trials(tables.ads, model_path)


def learned_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = HELD_OUT_FROM
) -> DataFrame:
    """Rank products by next week's predicted clicks, as a third recommendation model."""
    tables = Tables(spark, data_dir)
    return clicks.rank_by_predicted_clicks(
        tables.ads, tables.views, tables.active, as_of
    )


def view_forecast(
    spark: SparkSession, data_dir: str, as_of: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast each active advertiser's daily product views for the coming week."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_views(tables.views, tables.active, as_of)
