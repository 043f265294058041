"""Maintenance jobs that correct stored recommendation lists, which the daily load never updates.

Each job commits its changes atomically, so an interrupted run loses no data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from adrank.functions.dates import is_late_arrival
from adrank.functions.scores import ranking_order, ctr
from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT, Model, union_with_label
from adrank.operators.active import (
    flag_active,
    filter_active,
    scale_per_listing,
    prefilter_active_if_broadcastable,
)
from adrank.operators.counts import AD_MEASURES, click_rates, drop_incomplete_events
from adrank.operators.periods import distinct_dates
from adrank.operators.rankings import select_top_k, rank_events
from adrank.operators.slices import (
    top_k_per_slice,
    frequent_keys,
    repartition_with_salt,
    estimate_partitions,
)
from adrank.policy import LIST_LENGTH
from adrank.schemas import LIST_KEY, PRODUCT_DAY_KEY
from adrank.session import run_concurrently
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import materialize
from adrank.sources.serving_store import ServingStore


def backfill_late_events(
    table: DatedTable, ads_df: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Recompute the CTR lists affected by late-arriving events and merge the changes.

    Returns one row per changed product with its ``change`` type (insert, delete or update) and its
    old and new counts. Lists without late events are not modified.
    """
    version = table.latest()
    late_keys_df = (
        drop_incomplete_events(ads_df)
        .filter(is_late_arrival())
        .select(*LIST_KEY)
        .distinct()
    )
    affected_keys_df = materialize(filter_active(late_keys_df, active_df), "late-lists")
    changes_df = materialize(
        compute_list_changes(version.read(), ads_df, active_df, affected_keys_df),
        "backfill",
    )

    changed_dates = distinct_dates(changes_df)
    unchanged_df = version.read(changed_dates).join(
        changes_df, list(PRODUCT_DAY_KEY), "left_anti"
    )
    upserts_df = (
        changes_df.filter(col("change") != "delete")
        .select(
            *PRODUCT_DAY_KEY, *[col(f"new_{name}").alias(name) for name in AD_MEASURES]
        )
        .withColumn("ctr", ctr())
    )
    version.commit(unchanged_df.unionByName(upserts_df), drop=changed_dates)
    table.purge(spare=1)
    return changes_df


def compute_list_changes(
    stored_df: DataFrame,
    ads_df: DataFrame,
    active_df: DataFrame,
    affected_keys_df: DataFrame,
) -> DataFrame:
    """Recompute only the lists in ``affected_keys_df`` and diff them against the stored rows.

    The affected keys grow with the event log, so they are neither broadcast nor replicated. A
    single shuffle of the events covers filtering, aggregation and top-k selection.
    """
    is_affected_date = col("date").isin(distinct_dates(affected_keys_df))
    candidates_df = ads_df.drop("landed_at").filter(is_affected_date)
    num_partitions = estimate_partitions(ads_df)
    hot_keys_df = materialize(frequent_keys(candidates_df, LIST_KEY), "hot-lists")
    salted_df = repartition_with_salt(
        prefilter_active_if_broadcastable(candidates_df, active_df),
        LIST_KEY,
        num_partitions,
        hot_keys_df,
        affected_keys_df,
    )
    ctr_df = click_rates(salted_df, [*PRODUCT_DAY_KEY, "slice"])
    partial_top_k_df = top_k_per_slice(
        ctr_df, LIST_KEY, ranking_order("ctr"), LIST_LENGTH
    )
    top_k_df = select_top_k(
        TOP_CTR, partial_top_k_df.repartition(num_partitions, *LIST_KEY)
    )
    # Stored lists are short, so the join key is not skewed.
    join_keys_df = affected_keys_df.repartition(num_partitions, *LIST_KEY).hint(
        "shuffle_hash"
    )
    old_df = stored_df.filter(is_affected_date).join(
        join_keys_df, list(LIST_KEY), "left_semi"
    )
    return _diff_rows(old_df, scale_per_listing(top_k_df, active_df, AD_MEASURES))


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def nest_measures(df: DataFrame, side: str) -> DataFrame:
        return df.select(*PRODUCT_DAY_KEY, struct(*AD_MEASURES).alias(side))

    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    sides = ("old", "new")
    measure_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in sides
        for name in AD_MEASURES
    ]
    return (
        nest_measures(old_df, "old")
        .join(nest_measures(new_df, "new"), list(PRODUCT_DAY_KEY), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*PRODUCT_DAY_KEY, change_type.alias("change"), *measure_cols)
    )


def backfill_store(
    store: ServingStore, ads_df: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Run ``backfill_late_events`` on a file store, limited to its stored date range."""
    table = store.file_table(TOP_CTR)
    with store.exclusive():
        return backfill_late_events(
            table, _filter_to_stored_days(ads_df, table), active_df
        )


def _filter_to_stored_days(df: DataFrame, table: DatedTable) -> DataFrame:
    """Filter to the stored date range to avoid restoring expired dates or advancing the watermark."""
    dates = table.latest().dates
    return df.filter(col("date").between(dates[0], dates[-1])) if dates else df.limit(0)


def sync_active_list(
    table: DatedTable, model: Model, events_df: DataFrame, active_df: DataFrame
) -> DataFrame:
    """Sync a serving table with an updated list of active advertisers.

    Deletes rows for inactive advertisers and backfills new advertisers from ``events_df``, since
    the daily load never adds their history. All other rows are unchanged. Returns the action taken
    for each advertiser, with row counts before and after.
    """
    old_version = table.latest()
    stored_df = old_version.read()
    existing_ids_df = stored_df.select("advertiser_id").distinct()
    backfill_df = rank_events(
        model, events_df, active_df.join(existing_ids_df, "advertiser_id", "left_anti")
    )

    flagged_keys_df = flag_active(stored_df.select(*LIST_KEY).distinct(), active_df)
    rewrite_dates = distinct_dates(flagged_keys_df.filter(~col("active")))
    new_version = old_version.commit(
        filter_active(old_version.read(rewrite_dates), active_df).unionByName(
            backfill_df
        ),
        drop=rewrite_dates,
    )
    table.purge(spare=1)
    return _sync_report(stored_df, new_version.read())


def _sync_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    is_after = col("stage") == "after"
    action = (
        when(count_if(~is_after) == 0, "added")
        .when(count_if(is_after) == 0, "removed")
        .otherwise("kept")
    )
    agg_exprs = {
        "action": action,
        "rows_before": count_if(~is_after),
        "rows_after": count_if(is_after),
    }
    if TOP_PRODUCT.score in after_df.columns:
        agg_exprs["views_after"] = F.sum(
            when(is_after, col(TOP_PRODUCT.score)).otherwise(0)
        )
    by_advertiser = union_with_label(
        {"before": before_df, "after": after_df}, "stage"
    ).groupBy("advertiser_id")
    return by_advertiser.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def sync_store(
    store: ServingStore, logs: Mapping[str, DataFrame], active_df: DataFrame
) -> DataFrame:
    """Run ``sync_active_list`` on both tables of a file store, limited to their stored date ranges."""

    def sync_table(model: Model) -> DataFrame:
        table = store.file_table(model)
        return sync_active_list(
            table, model, _filter_to_stored_days(logs[model.feed], table), active_df
        )

    with store.exclusive():
        return union_with_label(
            dict(
                zip(MODELS, run_concurrently(store.spark, sync_table, MODELS.values()))
            )
        )


def repair_rows(model: Model, df: DataFrame) -> DataFrame:
    """Deduplicate a model's rows by product and date, correct scores and keep each list's top k.

    Among duplicates, the row with the most traffic is kept, as it comes from the most complete load.
    """
    by_product = df.groupBy(*PRODUCT_DAY_KEY)
    if model == TOP_CTR:
        max_counts_df = by_product.agg(
            F.max(struct("impression", "click")).alias("fullest")
        )
        deduplicated_df = max_counts_df.select(
            *PRODUCT_DAY_KEY, "fullest.*"
        ).withColumn("ctr", ctr())
    else:
        deduplicated_df = by_product.agg(F.max(model.score).alias(model.score))
    return select_top_k(model, deduplicated_df).select(*model.schema.names)


def repair_store(store: ServingStore) -> None:
    """Overwrite both tables of a file store with the output of ``repair_rows``."""

    def repair_table(model: Model) -> None:
        version = store.file_table(model).latest()
        version.commit(repair_rows(model, version.read()), drop=version.dates)
        version.table.purge(spare=1)

    with store.exclusive():
        run_concurrently(store.spark, repair_table, MODELS.values())
