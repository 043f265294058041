"""Individual steps of the daily job and the serving queries, run against a data directory.

The jobs combine these steps into one query plan. Use them to debug intermediate results.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, lit

from adrank.functions.dates import format_date
from adrank.functions.scores import (
    ranking_order,
    ctr,
    slot_fraction,
    format_slot_fraction,
)
from adrank.models import TOP_CTR, TOP_PRODUCT, union_with_label
from adrank.operators.active import get_active_ids, repeat_per_listing
from adrank.operators.counts import count_ad_events, click_rates, view_counts
from adrank.operators.joins import join_lookup
from adrank.operators.periods import (
    filter_completed_days,
    in_lookback_window,
    get_load_watermark,
    filter_latest_date,
)
from adrank.operators.rankings import select_top_k, rank_logs, top_product
from adrank.plans.exports import view_count_order
from adrank.plans.loading import expire
from adrank.plans.queries import create_scratch_store
from adrank.policy import HISTORY_DAYS
from adrank.schemas import PRODUCT_DAY_KEY
from adrank.serving import answers
from adrank.serving.requests import calls_to
from adrank.sources.csv_tables import read_csv, write_csv
from adrank.sources.deliveries import parse_deliveries
from adrank.sources.scratch import scratch_folder
from adrank.sources.tables import Tables


def active_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active advertisers' ad events, once per entry in the active list."""
    tables = Tables(spark, data_dir)
    return repeat_per_listing(tables.ads, tables.active)


def active_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active advertisers' product views, once per entry in the active list."""
    tables = Tables(spark, data_dir)
    return repeat_per_listing(tables.views, tables.active)


def daily_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and impressions per date and product for all advertisers."""
    return count_ad_events(Tables(spark, data_dir).ads)


def daily_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per date and product for all advertisers."""
    return view_counts(Tables(spark, data_dir).views)


def ordered_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view counts sorted by date, advertiser and descending count."""
    return daily_view_counts(spark, data_dir).orderBy(*view_count_order())


def ctr_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CTR lists with product ranks for all advertisers, including inactive ones."""
    return select_top_k(TOP_CTR, click_rates(Tables(spark, data_dir).ads))


def view_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view lists with product ranks for all advertisers, including inactive ones."""
    return select_top_k(TOP_PRODUCT, daily_view_counts(spark, data_dir))


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load watermark of each serving table."""
    return union_with_label(
        {
            name: get_load_watermark(df)
            for name, df in Tables(spark, data_dir).serving.items()
        }
    )


def unloaded_rows(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 31)
) -> DataFrame:
    """Return the ranked rows for completed days after each serving table's watermark."""
    tables = Tables(spark, data_dir)
    rankings = rank_logs(tables.logs, tables.active)

    def filter_unloaded(ranked_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return filter_completed_days(ranked_df, as_of).filter(
            col("date") > get_load_watermark(stored_df).scalar()
        )

    return union_with_label(
        {
            name: filter_unloaded(rankings[name], df)
            for name, df in tables.serving.items()
        }
    )


def imported_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the serving table dump into a scratch store and read it back."""
    return union_with_label(
        create_scratch_store(spark, Tables(spark, data_dir).serving).read()
    )


def appended_view_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view serving table after appending all rankings, with no date filter or expiry."""
    tables = Tables(spark, data_dir)
    table = create_scratch_store(spark).tables[TOP_PRODUCT.name]
    table.append(tables.read("serving_product"))
    table.append(top_product(tables.views, tables.active))
    return table.read()


def retained_lists(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 1)
) -> DataFrame:
    """Return both serving tables after applying the retention policy."""
    store = create_scratch_store(spark, Tables(spark, data_dir).serving)
    expire(store, as_of)
    return union_with_label(store.read())


def ctr_lists_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CTR serving table as CSV and read it back."""
    path = f"{scratch_folder(spark, 'export')}/{TOP_CTR.name}"
    write_csv(Tables(spark, data_dir).read("serving_ctr"), path)
    return read_csv(spark, path, TOP_CTR.schema)


def recomputed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored CTR row with the CTR recomputed from its counts."""
    return (
        Tables(spark, data_dir).read("serving_ctr").withColumn("recomputed_ctr", ctr())
    )


def delivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and bad-date lines per feed and date. Unparseable dates are null."""
    lines_df = parse_deliveries(Tables(spark, data_dir).deliveries)
    well_formed_df = lines_df.filter(col("outcome").isin("accepted", "bad_date"))
    return well_formed_df.groupBy("feed", "date").agg(count("*").alias("lines"))


def stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per model and stored date, with dates formatted as in partition names."""
    stored_df = union_with_label(Tables(spark, data_dir).serving)
    partition_date = format_date(col("date")).alias("day")
    return stored_df.groupBy("model", partition_date).agg(count("*").alias("row_count"))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for each serving table's latest date."""
    return union_with_label(
        {
            name: filter_latest_date(df)
            for name, df in Tables(spark, data_dir).serving.items()
        }
    )


def ordered_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows with their scores, in serving order."""
    current_df = answers.get_current_rows(Tables(spark, data_dir).serving)
    return current_df.orderBy("model", "advertiser_id", *ranking_order())


def servable_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per model, the active advertisers that have rows on its latest date."""
    tables = Tables(spark, data_dir)
    advertisers_df = (
        answers.get_current_rows(tables.serving)
        .select("advertiser_id", "model")
        .distinct()
    )
    return advertisers_df.join(
        get_active_ids(tables.active), "advertiser_id", "left_semi"
    )


def requested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for every advertiser in the request log."""
    tables = Tables(spark, data_dir)
    requested_ids_df = tables.requests.select("advertiser_id").distinct()
    return join_lookup(
        union_with_label(tables.serving),
        requested_ids_df,
        ["advertiser_id"],
        "left_semi",
    )


def tagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of every stored row, labelled with its model."""
    return union_with_label(Tables(spark, data_dir).serving).select(
        "model", *PRODUCT_DAY_KEY
    )


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products per model, advertiser and date across all stored dates."""
    return answers.get_stored_products(Tables(spark, data_dir).serving)


def recent_rows(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 4, 30)
) -> DataFrame:
    """Return the stored rows in the history window for ``as_of``, with scores and duplicates."""
    return union_with_label(Tables(spark, data_dir).serving).filter(
        in_lookback_window(lit(as_of))
    )


def history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of each logged history request's lookback window."""
    request_date = col("requested_at").cast("date")
    return calls_to(Tables(spark, data_dir).requests, "history").select(
        "request_id",
        date_sub(request_date, HISTORY_DAYS).alias("first_date"),
        date_sub(request_date, 1).alias("last_date"),
    )


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows shared by both models, per advertiser and stored date."""
    return answers.overlap_counts(Tables(spark, data_dir).serving)


def overlap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model overlap as a decimal fraction of the full list length."""
    return overlap_counts(spark, data_dir).withColumn(
        "share", slot_fraction(col("shared"))
    )


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (advertiser, date) pairs per overlap ratio, formatted as in API responses."""
    overlap_ratio = format_slot_fraction(col("shared")).alias("coincidence_pctg")
    return (
        overlap_counts(spark, data_dir)
        .groupBy(overlap_ratio)
        .agg(count("*").alias("lists"))
    )
