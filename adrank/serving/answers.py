"""Advertiser-facing queries: current recommendations, recent history and model overlap."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from adrank.functions.dates import today
from adrank.functions.scores import (
    ranking_order,
    ranking_sort_key,
    format_slot_fraction,
)
from adrank.models import (
    TOP_CTR,
    TOP_PRODUCT,
    ModelFrames,
    model_named,
    union_with_label,
    union_model_scores,
)
from adrank.operators.active import filter_active
from adrank.operators.ordering import top_k
from adrank.operators.periods import in_lookback_window, newest_date, filter_latest_date
from adrank.policy import HISTORY_DAYS, LIST_LENGTH
from adrank.schemas import LIST_KEY, PRODUCT_DAY_KEY, PRODUCT_KEY


def get_current_rows(lists: ModelFrames) -> DataFrame:
    """Return each model's rows for the latest date in its entire table, with their ``score``."""
    return union_model_scores(
        {name: filter_latest_date(df) for name, df in lists.items()}
    )


def get_recommendations(lists: ModelFrames) -> DataFrame:
    """Return every advertiser's current list from each model, ranked by descending score.

    Advertisers with no rows on a model's latest date are omitted for that model. Each window
    partition holds one stored list, which the load has already limited to the top k.
    """
    rank = row_number().over(
        Window.partitionBy("model", "advertiser_id").orderBy(*ranking_order())
    )
    return get_current_rows(lists).select(
        "model", "advertiser_id", "date", rank.alias("rank"), "product_id", "score"
    )


def rank_stored_rows(lists: ModelFrames) -> DataFrame:
    """Return all stored rows with their measures, ranked by descending score within each list.

    NaN scores sort after numbers, and nulls last. Measures break ties between duplicate products.
    """

    def rank_model_rows(name: str) -> DataFrame:
        df = lists[name]
        score_col = model_named(name).score
        measure_cols = [
            column for column in df.columns if column not in PRODUCT_DAY_KEY
        ]
        sort_cols = (
            col(score_col).isNull(),
            isnan(score_col),
            *ranking_order(score_col),
            *measure_cols,
        )
        rank = row_number().over(Window.partitionBy(*LIST_KEY).orderBy(*sort_cols))
        return df.select(*LIST_KEY, rank.alias("rank"), "product_id", *measure_cols)

    return union_with_label({name: rank_model_rows(name) for name in lists})


def to_response_rows(scored_df: DataFrame) -> DataFrame:
    """Each stored list as the one row that is sent: (model, advertiser_id, date, products)."""
    products = sort_array(collect_list(ranking_sort_key()))["product_id"]
    return scored_df.groupBy("model", "advertiser_id", "date").agg(
        products.alias("products")
    )


def get_current_responses(lists: ModelFrames) -> DataFrame:
    """Return every advertiser's current list from each model, in ``to_response_rows`` format."""
    return to_response_rows(get_current_rows(lists))


def filter_by_advertiser(df: DataFrame, advertiser_id: str) -> DataFrame:
    """Filter to one advertiser. The ID is passed as a literal and never parsed as SQL."""
    return df.filter(col("advertiser_id") == lit(advertiser_id))


def get_advertiser_recommendations(
    lists: ModelFrames, advertiser_id: str, model: str, strict: bool = False
) -> DataFrame:
    """Return one advertiser's current products from one model, in rank order.

    An unknown model raises ``ValueError``. With ``strict``, an advertiser without a current list
    raises ``LookupError`` instead of returning an empty DataFrame.
    """
    name = model_named(model).name
    current_df = filter_by_advertiser(
        get_current_rows({name: lists[name]}), advertiser_id
    )
    products_df = current_df.orderBy(*ranking_order()).select("product_id")
    return _check_not_empty(
        products_df,
        strict,
        f"{name} has no current list for advertiser {advertiser_id!r}",
    )


def get_stored_products(lists: ModelFrames) -> DataFrame:
    """Return the distinct (advertiser_id, model, date, product_id) rows across all models."""
    return (
        union_with_label(lists)
        .select("advertiser_id", "model", "date", "product_id")
        .distinct()
    )


def get_history(
    lists: ModelFrames, as_of: date | None = None, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return both models' recommendations per advertiser in the lookback window before ``as_of``."""
    return get_stored_products(lists).filter(
        in_lookback_window(lit(as_of or today()), days)
    )


def get_advertiser_history(
    lists: ModelFrames,
    advertiser_id: str,
    as_of: date | None = None,
    days: int = HISTORY_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Return one advertiser's history. With ``strict``, raise ``LookupError`` if it is empty."""
    history_df = filter_by_advertiser(
        get_history(lists, as_of, days), advertiser_id
    ).drop("advertiser_id")
    return _check_not_empty(
        history_df, strict, f"no recent lists for advertiser {advertiser_id!r}"
    )


def overlap_products(lists: ModelFrames) -> DataFrame:
    """Return the products both models recommend per advertiser and date, with each model's measures."""
    return lists[TOP_CTR.name].join(lists[TOP_PRODUCT.name], list(PRODUCT_DAY_KEY))


def overlap_counts(lists: ModelFrames) -> DataFrame:
    """Return the row count of ``overlap_products`` per advertiser and date, as ``shared``.

    Multiplies each product's per-model row counts to avoid join fan-out on duplicates.
    """
    ctr_row_count, view_row_count = (
        count_if(col("model") == model.name) for model in (TOP_CTR, TOP_PRODUCT)
    )
    return (
        union_with_label(lists)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg((ctr_row_count * view_row_count).alias("pairs"))
        .filter(col("pairs") > 0)
        .groupBy("advertiser_id", "date")
        .agg(F.sum("pairs").alias("shared"))
    )


def overlap_stats(
    lists: ModelFrames, k: int = LIST_LENGTH, strict: bool = False
) -> DataFrame:
    """Return the model overlap as a fraction of ``k``, ordered by advertiser and date.

    ``coincidence_pctg`` is a fraction formatted as a string. Dates with no overlap are omitted.
    With ``strict``, an empty result raises ``LookupError``.
    """
    overlap_ratio = format_slot_fraction(col("shared"), k).alias("coincidence_pctg")
    stats_df = overlap_counts(lists).select("advertiser_id", "date", overlap_ratio)
    return _check_not_empty(
        stats_df.orderBy("advertiser_id", "date"), strict, "the models never agree"
    )


def fallback_recommendations(
    lists: ModelFrames, active_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Pad lists from earlier dates so that every active advertiser with stored rows can be served.

    Products are ranked by their latest record: by descending date, then by score.
    ``stale`` flags products last recommended before the model's latest date.
    """
    latest_records_df = (
        union_model_scores(lists)
        .groupBy("model", *PRODUCT_KEY)
        .agg(F.max(struct(col("date").alias("source_date"), "score")).alias("newest"))
        .select("model", *PRODUCT_KEY, "newest.*")
    )
    sort_cols = [desc("source_date"), *ranking_order()]
    top_k_df = filter_active(
        top_k(latest_records_df, ["model", "advertiser_id"], sort_cols, k), active_df
    )
    latest_date_exprs = [
        when(col("model") == name, newest_date(df)) for name, df in lists.items()
    ]
    is_stale = col("source_date") < coalesce(*latest_date_exprs)
    return top_k_df.select(
        "model",
        "advertiser_id",
        "rank",
        "product_id",
        "source_date",
        is_stale.alias("stale"),
    )


def _check_not_empty(df: DataFrame, strict: bool, error_message: str) -> DataFrame:
    if strict and df.isEmpty():
        raise LookupError(error_message)
    return df
