"""Real-time monitors for request load, click bursts and runs of consecutive advertising days."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    hour,
    lit,
    struct,
    unix_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from adrank.operators.active import flag_active, filter_active
from adrank.operators.counts import AD_MEASURES, count_ad_events
from adrank.operators.joins import join_lookup
from adrank.operators.ordering import with_running_totals
from adrank.operators.periods import distinct_dates
from adrank.operators.runs import merge_runs, to_single_day_runs
from adrank.schemas import (
    CLOCK,
    DATE,
    LONG,
    PRODUCT_SCHEMA,
    PRODUCT_DAY_SCHEMA,
    PRODUCT_DAY_KEY,
    PRODUCT_KEY,
    TEXT,
    schema_of,
)
from adrank.serving.requests import names_known_model
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import materialize, scratch_scope
from adrank.streaming.runtime import Batch, Change, RunningCounts, start_updating

WINDOW_COUNTS_SCHEMA = schema_of(
    window_start=CLOCK,
    endpoint=TEXT,
    requests=LONG,
    unknown_model=LONG,
    unlisted_advertiser=LONG,
)
ALERTS_SCHEMA = schema_of(
    PRODUCT_DAY_SCHEMA, alerted_at=CLOCK, click=LONG, impression=LONG
)
AD_RUNS_SCHEMA = schema_of(
    PRODUCT_SCHEMA, first_date=DATE, last_date=DATE, impression=LONG, click=LONG
)


def request_windows_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(
        spark, f"{path}/windows", schema_of(WINDOW_COUNTS_SCHEMA, date=DATE)
    )


def start_request_windows(
    requests: DataFrame, active: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``request_windows_table``: total and invalid requests per endpoint and window.

    Windows are one hour long and slide every 15 minutes. Each request counts once, however late it
    or its duplicates arrive, so the stream has no watermark and keeps every request ID in state.
    """
    endpoint = col("endpoint")
    is_unknown_model = (endpoint == "recommendations") & ~names_known_model()
    window_counts = (
        flag_active(requests, active)
        .dropDuplicates(["request_id"])
        .groupBy(window("requested_at", "1 hour", "15 minutes"), "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(is_unknown_model).alias("unknown_model"),
            count_if((endpoint != "stats") & ~col("active")).alias(
                "unlisted_advertiser"
            ),
        )
        .withColumn("window_start", col("window.start"))
        .select(
            *WINDOW_COUNTS_SCHEMA.names, col("window_start").cast("date").alias("date")
        )
    )

    def upsert(batch: Batch) -> Change:
        updates = batch.cached(batch.rows)
        affected_dates = distinct_dates(updates)
        unchanged = batch.stored.read(affected_dates).join(
            updates, ["window_start", "endpoint"], "left_anti"
        )
        return Change(updates.unionByName(unchanged), affected_dates)

    table = request_windows_table(requests.sparkSession, path)
    return start_updating(window_counts, table, upsert, path, every)


def alerts_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, f"{path}/alerts", ALERTS_SCHEMA)


def start_click_burst_alerts(
    ads: DataFrame, path: str, every: str | None = None, min_clicks: int = 5
) -> StreamingQuery:
    """Append an alert to ``alerts_table`` the first time a product-day has a click burst.

    A burst means at least ``min_clicks`` clicks and more clicks than impressions. Running totals
    are checked at every distinct ``landed_at``, regardless of batch boundaries, so the stream must
    arrive in ``landed_at`` order. Alerts are never duplicated or retracted.
    """
    counts = RunningCounts(ads.sparkSession, f"{path}/counts", AD_MEASURES)

    def detect_new_alerts(batch: Batch) -> Change:
        counts_version = counts.add(count_ad_events(batch.rows), batch.id)
        affected_dates = counts_version.added_dates
        # Few product-days reach the click threshold, and only those need per-timestamp checks.
        candidates = (
            counts.summed(counts_version.read(affected_dates).filter(col("click") > 0))
            .filter(col("click") >= min_clicks)
            .join(batch.stored.read(affected_dates), list(PRODUCT_DAY_KEY), "left_anti")
            .select(*PRODUCT_DAY_KEY)
        )
        # Materialize to avoid recomputation and to get an accurate size for the broadcast decision.
        batch.cleanup.enter_context(scratch_scope())
        candidates = materialize(candidates, "suspects", compression="zstd")
        previous_counts = counts.table.version(counts_version.number - 1).read(
            affected_dates
        )
        previous_totals = counts.summed(
            join_lookup(previous_counts, candidates, PRODUCT_DAY_KEY)
        )
        new_events = join_lookup(batch.rows, candidates, PRODUCT_DAY_KEY)
        arrival_counts = count_ad_events(new_events, [*PRODUCT_DAY_KEY, "landed_at"])
        timelines = batch.cached(
            arrival_counts.unionByName(previous_totals, allowMissingColumns=True)
        )
        return Change(_detect_first_bursts(timelines, min_clicks))

    return start_updating(
        ads, alerts_table(ads.sparkSession, path), detect_new_alerts, path, every
    )


def _detect_first_bursts(timelines: DataFrame, min_clicks: int) -> DataFrame:
    """Find each product-day's first click burst from its counts per ``landed_at``.

    Rows with a null ``landed_at`` hold the totals from previous batches.
    """
    epoch_hour = unix_date(col("landed_at").cast("date")) * 24 + hour("landed_at")
    bucket = coalesce(epoch_hour, lit(-math.inf))
    total_cols = {f"{measure}_so_far": measure for measure in AD_MEASURES}
    return (
        with_running_totals(timelines, PRODUCT_DAY_KEY, "landed_at", bucket, total_cols)
        .withColumns(
            {measure: col(total_col) for total_col, measure in total_cols.items()}
        )
        .filter((col("click") >= min_clicks) & (col("click") > col("impression")))
        .filter(col("landed_at").isNotNull())
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.min(struct(col("landed_at").alias("alerted_at"), *AD_MEASURES)).alias(
                "first"
            )
        )
        .select(*PRODUCT_DAY_KEY, "first.*")
    )


def ad_runs_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, f"{path}/runs", AD_RUNS_SCHEMA, by="last_date")


def start_ad_runs(
    ads: DataFrame, active: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ad_runs_table``: each product's runs of consecutive days with ad events.

    A late event that fills a gap merges two runs. Runs are partitioned by end date, and a partition
    is rewritten only if it holds a run that overlaps or is adjacent to one of the batch's dates.
    """

    def update_runs(batch: Batch) -> Change:
        batch_dates = distinct_dates(batch.rows)
        padded_dates = sorted(
            {
                day + timedelta(days=offset)
                for day in batch_dates
                for offset in (-1, 0, 1)
            }
        )
        overlaps_padded_dates = exists(
            lit(padded_dates).cast("array<date>"),
            lambda day: day.between(col("first_date"), col("last_date")),
        )
        earliest_start = F.min("first_date").alias("first_date")
        candidate_dates = [
            day for day in batch.stored.dates if padded_dates and day >= padded_dates[0]
        ]
        partition_ranges = (
            batch.stored.read(candidate_dates).groupBy("last_date").agg(earliest_start)
        )
        affected_dates = distinct_dates(
            partition_ranges.filter(overlaps_padded_dates), "last_date"
        )
        new_runs = to_single_day_runs(
            filter_active(count_ad_events(batch.rows), active)
        )
        unmerged_runs = new_runs.unionByName(batch.stored.read(affected_dates))
        return Change(
            merge_runs(unmerged_runs, PRODUCT_KEY, AD_MEASURES), affected_dates
        )

    return start_updating(
        ads, ad_runs_table(ads.sparkSession, path), update_runs, path, every
    )
