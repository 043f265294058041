"""The two models' daily lists.

Events are counted, the counts are cut to lists, and only then is the active list joined. Listing
an advertiser twice doubles all its counts and so changes no order; joining last gives the same
lists while the join sees at most ``k`` rows per advertiser and day. A list that is small enough to
broadcast also filters the events at the scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from adrank.functions.scores import best_first
from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT, Model, stack_scores
from adrank.operators.active import (
    keep_active,
    scale_per_listing,
    skip_inactive_if_cheap,
)
from adrank.operators.counts import click_rates, view_counts
from adrank.operators.ordering import top_k
from adrank.policy import LIST_LENGTH
from adrank.schemas import LIST_KEY, LONG

MODEL_LIST_KEY = ("model", *LIST_KEY)

SCORERS = {TOP_CTR.name: click_rates, TOP_PRODUCT.name: view_counts}


def cut_lists(model: Model, scored: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Each advertiser-day's best ``k`` of rows in the model's schema, with ``rank``."""
    return top_k(scored, LIST_KEY, best_first(model.score), k)


def rank_events(
    model: Model,
    events: DataFrame,
    active: DataFrame | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """A model's lists for every day of its log, in the shape of its serving table.

    Leave ``active`` out for a log that is already filtered.
    """
    if active is None:
        return cut_lists(model, SCORERS[model.name](events), k).select(
            *model.schema.names
        )
    lists = rank_events(model, skip_inactive_if_cheap(events, active), k=k)
    counts = [column.name for column in model.schema if column.dataType == LONG]
    return scale_per_listing(lists, active, counts)


def rank_logs(logs: Mapping[str, DataFrame], active: DataFrame) -> dict[str, DataFrame]:
    """``rank_events`` for each model, from the logs by feed."""
    return {
        name: rank_events(model, logs[model.feed], active)
        for name, model in MODELS.items()
    }


def top_ctr(
    ads: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Per day and active advertiser, the ``k`` products with the most clicks per impression."""
    return rank_events(TOP_CTR, ads, active, k)


def top_product(
    views: DataFrame, active: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Per day and active advertiser, the ``k`` products with the most views."""
    return rank_events(TOP_PRODUCT, views, active, k)


def scored_products(logs: Mapping[str, DataFrame], active: DataFrame) -> DataFrame:
    """Both models' candidates as (model, date, advertiser_id, product_id, score).

    All of the active advertisers' are there, and possibly others.
    """
    events = {feed: skip_inactive_if_cheap(log, active) for feed, log in logs.items()}
    return stack_scores(
        {name: SCORERS[name](events[model.feed]) for name, model in MODELS.items()}
    )


def ranked_lists(
    logs: Mapping[str, DataFrame], active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Both models' lists of active advertisers: ``scored_products`` cut to ``k``, with rank."""
    lists = top_k(scored_products(logs, active), MODEL_LIST_KEY, best_first(), k)
    return keep_active(lists, active)


def as_arrays(ranked: DataFrame) -> DataFrame:
    """One row per list of ``ranked_lists``, with its ``products`` best first."""
    places = sort_array(collect_list(struct("rank", "product_id")))
    return ranked.groupBy(*MODEL_LIST_KEY).agg(places["product_id"].alias("products"))
