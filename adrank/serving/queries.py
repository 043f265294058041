"""Serving queries that run against the serving table dump in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.serving import answers, audit
from adrank.sources.tables import Tables


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ranked recommendations for each advertiser and model."""
    return answers.get_recommendations(Tables(spark, data_dir).serving).drop("score")


def recommendation_history(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 4, 30)
) -> DataFrame:
    """Return each advertiser's recommendations from both models for the last eight days."""
    return answers.get_history(Tables(spark, data_dir).serving, as_of)


def model_overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap ratio between the models' lists for each advertiser and date."""
    return answers.overlap_stats(Tables(spark, data_dir).serving)


def model_overlap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products recommended by both models, with each model's metrics."""
    return answers.overlap_products(Tables(spark, data_dir).serving)


def fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad short or missing current lists with each advertiser's earlier recommendations."""
    tables = Tables(spark, data_dir)
    return answers.fallback_recommendations(tables.serving, tables.active)


def advertiser_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model has current recommendations for each active advertiser."""
    tables = Tables(spark, data_dir)
    return audit.check_availability(tables.serving, tables.active)


def serving_coverage_gaps(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 1)
) -> DataFrame:
    """Find date ranges in the 7-day retention window where an active advertiser has no list."""
    tables = Tables(spark, data_dir)
    return audit.find_coverage_gaps(tables.serving, tables.active, as_of)


def serving_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lists for excess length, duplicate products, inactive advertisers and wrong scores."""
    tables = Tables(spark, data_dir)
    return audit.audit_lists(tables.serving, tables.active)
