"""Filters and joins against the list of active advertisers.

Ids are matched exactly, and null ids never match. The list may contain duplicates. The serving
tables count an advertiser's events once per list entry, whereas the reports count them only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from adrank.functions.text import is_non_empty
from adrank.operators.joins import fits_broadcast, join_lookup


def _select_non_empty_ids(active_df: DataFrame) -> DataFrame:
    return active_df.select("advertiser_id").filter(is_non_empty(col("advertiser_id")))


def get_active_ids(active_df: DataFrame) -> DataFrame:
    """Return the distinct active advertiser ids, excluding null and empty values."""
    return _select_non_empty_ids(active_df).distinct()


def prefilter_active_if_broadcastable(
    events_df: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Drop inactive advertisers' events before aggregation if that requires no shuffle.

    This is only an optimization. If the list is too large to broadcast, all events are returned.
    """
    ids_df = _select_non_empty_ids(active_df)
    if not fits_broadcast(ids_df):
        return events_df
    return join_lookup(events_df, ids_df, ["advertiser_id"], "left_semi")


def filter_active(df: DataFrame, active_df: DataFrame) -> DataFrame:
    """Return active advertisers' rows, without duplicating them for repeated list entries."""
    return join_lookup(
        df, active_df.select("advertiser_id").distinct(), ["advertiser_id"]
    )


def flag_active(df: DataFrame, active_df: DataFrame) -> DataFrame:
    """Add a boolean ``active`` column, keeping all rows."""
    flags_df = (
        active_df.select("advertiser_id").distinct().withColumn("active", lit(True))
    )
    return join_lookup(df, flags_df, ["advertiser_id"], "left").fillna(
        {"active": False}
    )


def repeat_per_listing(events_df: DataFrame, active_df: DataFrame) -> DataFrame:
    """Return each event once per matching entry in the active list, ignoring empty ids."""
    return join_lookup(events_df, _select_non_empty_ids(active_df), ["advertiser_id"])


def scale_per_listing(
    counts_df: DataFrame, active_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Scale counts to match aggregating after ``repeat_per_listing``, with no event-level join."""
    listings_df = (
        _select_non_empty_ids(active_df)
        .groupBy("advertiser_id")
        .agg(count("*").alias("listings"))
    )
    scaled_columns = {name: col(name) * col("listings") for name in measures}
    return (
        join_lookup(counts_df, listings_df, ["advertiser_id"])
        .withColumns(scaled_columns)
        .drop("listings")
    )
