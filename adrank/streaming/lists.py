"""Incrementally maintain recommendation lists and model overlap from the event streams."""

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from adrank.functions.dates import is_late_arrival
from adrank.functions.scores import ranking_order, ctr, format_slot_fraction
from adrank.models import TOP_CTR, TOP_PRODUCT, Model
from adrank.operators.active import filter_active, scale_per_listing
from adrank.operators.counts import (
    AD_MEASURES,
    TRAFFIC,
    drop_incomplete_events,
    with_ad_indicators,
    union_traffic,
)
from adrank.operators.ordering import top_k
from adrank.operators.rankings import MODEL_LIST_KEY, select_top_k
from adrank.operators.slices import (
    top_k_per_slice,
    frequent_keys,
    repartition_with_salt,
    estimate_partitions,
)
from adrank.policy import LIST_LENGTH, RUN_HOUR
from adrank.schemas import (
    DATE,
    INT,
    LANDED_EVENT_SCHEMAS,
    LIST_KEY,
    TEXT,
    VIEWS_FEED,
    schema_of,
)
from adrank.sources.dated_table import DatedTable, Version
from adrank.streaming.runtime import (
    Batch,
    Change,
    VersionedLists,
    RunningCounts,
    Update,
    has_applied,
    reopened_days,
    start,
    start_updating,
)

OVERLAP_SCHEMA = schema_of(
    advertiser_id=TEXT, date=DATE, shared=INT, coincidence_pctg=TEXT
)

LATE_VIEWS_SCHEMA = schema_of(LANDED_EVENT_SCHEMAS[VIEWS_FEED], landed_date=DATE)


def ctr_lists_table(spark: SparkSession, path: str) -> VersionedLists:
    return VersionedLists(spark, f"{path}/lists", TOP_CTR.schema)


def start_top_ctr(
    ads: DataFrame,
    active: DataFrame,
    path: str,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain ``ctr_lists_table`` by re-ranking the lists affected by each batch.

    Counts are retained for all products, so one that leaves a list can re-enter with full counts.
    """
    counts = RunningCounts(ads.sparkSession, f"{path}/counts", AD_MEASURES)

    def rank_by_ctr(product_counts: DataFrame, num_partitions: int) -> DataFrame:
        candidates = top_k_per_slice(
            product_counts.withColumn("ctr", ctr()), LIST_KEY, ranking_order("ctr"), k
        )
        lists = select_top_k(
            TOP_CTR, candidates.repartition(num_partitions, *LIST_KEY), k
        ).drop("rank")
        return scale_per_listing(lists, active, AD_MEASURES)

    table = ctr_lists_table(ads.sparkSession, path)
    return start_updating(
        with_ad_indicators(ads),
        table,
        _make_incremental_update(table, counts, rank_by_ctr),
        path,
        every,
    )


def overlap_table(spark: SparkSession, path: str) -> VersionedLists:
    return VersionedLists(spark, f"{path}/overlap", OVERLAP_SCHEMA)


def start_model_overlap(
    ads: DataFrame,
    views: DataFrame,
    active: DataFrame,
    path: str,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain ``overlap_table``: the number of products both models list, per advertiser and date.

    Both streams feed a single query, so it does not matter which runs ahead. A row is removed when
    its overlap drops to 0.
    """
    counts = RunningCounts(ads.sparkSession, f"{path}/counts", TRAFFIC)

    def compute_overlap(product_counts: DataFrame, num_partitions: int) -> DataFrame:
        candidates = top_k_per_slice(
            _score_candidates(product_counts), MODEL_LIST_KEY, ranking_order(), k
        )
        product_ids = collect_list("product_id")
        overlap = (
            top_k(
                candidates.repartition(num_partitions, *LIST_KEY),
                MODEL_LIST_KEY,
                ranking_order(),
                k,
            )
            .groupBy(*LIST_KEY)
            .agg(
                (size(product_ids) - size(array_distinct(product_ids))).alias("shared")
            )
            .filter(col("shared") > 0)
            .withColumn("coincidence_pctg", format_slot_fraction(col("shared"), k))
        )
        return filter_active(overlap, active)

    table = overlap_table(ads.sparkSession, path)
    update = _make_incremental_update(table, counts, compute_overlap)
    return start_updating(union_traffic(ads, views), table, update, path, every)


def _score_candidates(product_counts: DataFrame) -> DataFrame:
    """Unpivot traffic counts into one scored row per model whose feed has events for that row."""

    def score_struct(model: Model, count_col: str, score: Column) -> Column:
        fields = lit(model.name).alias("model"), score.cast("double").alias("score")
        return struct(*fields, col(count_col).alias("events"))

    scores = score_struct(TOP_CTR, "ad_events", ctr()), score_struct(
        TOP_PRODUCT, "views", col("views")
    )
    return product_counts.select("*", inline(array(*scores))).filter(col("events") > 0)


def _make_incremental_update(
    table: VersionedLists,
    counts: RunningCounts,
    recompute: Callable[[DataFrame, int], DataFrame],
) -> Update:
    """Build an update that adds a batch's counts and recomputes the affected advertiser-days.

    ``recompute`` receives their full product counts, partitioned by ``repartition_with_salt``, and
    the number of partitions.
    """

    def update(batch: Batch) -> Change:
        counts_version = counts.add(batch.rows, batch.id)
        # On a new date every list is affected and there is nothing to replace, so skip the lookup.
        is_new_date = ~col("date").isin(
            [str(day) for day in reopened_days(counts_version)]
        )
        stale_keys = (
            counts.added_to_reopened(counts_version).select(*LIST_KEY).distinct()
        )
        candidate_counts = counts.around_added(counts_version)
        num_partitions = 2 * estimate_partitions(candidate_counts)
        hot_keys = frequent_keys(candidate_counts, LIST_KEY)
        salted = repartition_with_salt(
            candidate_counts,
            LIST_KEY,
            num_partitions,
            hot_keys,
            only=stale_keys,
            besides=is_new_date,
        )
        return table.revise(
            batch, stale_keys, recompute(counts.summed(salted, "slice"), num_partitions)
        )

    return update


def closed_lists_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, f"{path}/lists", TOP_PRODUCT.schema)


def late_views_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, f"{path}/late", LATE_VIEWS_SCHEMA, by="landed_date")


def open_view_counts(spark: SparkSession, path: str) -> RunningCounts:
    return RunningCounts(spark, f"{path}/counts", ["count"])


def start_closed_day_top_product(
    views: DataFrame,
    active: DataFrame,
    path: str,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Publish each day's most-viewed lists to ``closed_lists_table`` once, when the day closes.

    A day closes when any row lands after its cutoff, the scheduled hour of the run that would load
    it. The watermark uses only ``landed_at``, so a far-future event date cannot advance it. Views
    arriving after their day's cutoff go to ``late_views_table``. A closed day's counts are dropped.
    """
    spark = views.sparkSession
    counts = open_view_counts(spark, path)
    lists = closed_lists_table(spark, path)
    late_views = late_views_table(spark, path)

    def ingest_batch(batch_df: DataFrame, batch_id: int, watermark: date) -> Version:
        is_late = is_late_arrival() | (col("date") <= lit(str(watermark)).cast("date"))
        late_version = late_views.latest()
        if not has_applied(late_version, batch_id):
            late_rows = batch_df.filter(is_late).withColumn(
                "landed_date", col("landed_at").cast("date")
            )
            late_version.commit(late_rows, batch=batch_id)
        max_landed_at = batch_df.agg(F.max("landed_at")).first()[0]
        new_watermark = (
            max(watermark, _last_closed_day(max_landed_at))
            if max_landed_at
            else watermark
        )
        on_time_rows = drop_incomplete_events(batch_df.filter(~is_late)).withColumn(
            "count", lit(1).cast("long")
        )
        return counts.add(on_time_rows, batch_id, closed_through=str(new_watermark))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_version = counts.table.latest()
        if not has_applied(counts_version, batch_id):
            counts_version = ingest_batch(
                batch_df, batch_id, _get_closed_watermark(counts_version)
            )
        closed_dates = [
            day
            for day in counts_version.dates
            if day <= _get_closed_watermark(counts_version)
        ]
        lists_version = lists.latest()
        unpublished_dates = set(closed_dates) - set(lists_version.dates)
        if unpublished_dates:
            top_products = select_top_k(
                TOP_PRODUCT, counts.summed(counts_version.read(unpublished_dates)), k
            )
            lists_version.commit(scale_per_listing(top_products, active, ["count"]))
        counts_version.commit(drop=closed_dates)
        counts.table.purge()

    return start(views.writeStream.foreachBatch(process_batch), path, every)


def _get_closed_watermark(counts_version: Version) -> date:
    return date.fromisoformat(counts_version.notes.get("closed_through", str(date.min)))


def _last_closed_day(as_of: datetime) -> date:
    return as_of.date() - timedelta(days=1 if as_of.time() > time(RUN_HOUR) else 2)
