"""Data quality checks for the serving tables: availability, coverage gaps and rule violations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from adrank.functions.scores import ctr
from adrank.models import TOP_CTR, ModelFrames, union_with_label
from adrank.operators.active import get_active_ids, flag_active
from adrank.operators.periods import (
    retention_start_date,
    in_lookback_window,
    get_load_watermark,
)
from adrank.operators.rankings import MODEL_LIST_KEY
from adrank.operators.runs import merge_runs, to_single_day_runs
from adrank.policy import LIST_LENGTH, LOAD_FLOOR, RETENTION_DAYS

CTR_TOLERANCE = 1e-9


def daily_row_counts(lists: ModelFrames) -> DataFrame:
    """Count rows and distinct advertisers per model and stored date, for validating a load."""
    agg_exprs = count("*").alias("row_count"), count_distinct("advertiser_id").alias(
        "advertisers"
    )
    return union_with_label(lists).groupBy("model", "date").agg(*agg_exprs)


def check_availability(
    lists: ModelFrames, active_df: DataFrame, default_watermark: date = LOAD_FLOOR
) -> DataFrame:
    """Report the load watermark and whether a current list exists, per model and active advertiser."""

    def get_load_status(df: DataFrame) -> DataFrame:
        last_dates_df = df.groupBy("advertiser_id").agg(
            F.max("date").alias("last_date")
        )
        watermark = (
            get_load_watermark(df, default_watermark).scalar().alias("loaded_through")
        )
        advertisers_df = get_active_ids(active_df).join(
            last_dates_df, "advertiser_id", "left"
        )
        return advertisers_df.select("advertiser_id", watermark, "last_date")

    status_df = union_with_label(
        {name: get_load_status(df) for name, df in lists.items()}
    )
    return status_df.withColumn(
        "available", col("last_date").eqNullSafe(col("loaded_through"))
    )


def find_coverage_gaps(
    lists: ModelFrames, active_df: DataFrame, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the missing date ranges in the retention window, per model and active advertiser."""
    key_cols = ["model", "advertiser_id"]
    expected_dates = sequence(
        lit(retention_start_date(as_of, days)), lit(as_of - timedelta(days=1))
    )
    coverage_df = (
        union_with_label(lists)
        .filter(in_lookback_window(lit(as_of), days))
        .groupBy(*key_cols)
        .agg(collect_set("date").alias("covered"))
    )
    expected_keys_df = get_active_ids(active_df).withColumn(
        "model", explode(lit(list(lists)))
    )
    missing_dates = array_except(expected_dates, coalesce("covered", array()))
    gaps_df = expected_keys_df.join(coverage_df, key_cols, "left").select(
        *key_cols, explode(missing_dates).alias("date")
    )
    return merge_runs(to_single_day_runs(gaps_df), key_cols)


def audit_lists(
    lists: ModelFrames, active_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row per stored list and violated rule, with the number of ``violations``."""
    list_stats_df = (
        union_with_label(lists)
        .groupBy(*MODEL_LIST_KEY)
        .agg(
            count("*").alias("rows"),
            count_distinct("product_id").alias("products"),
            count_if((col("model") == TOP_CTR.name) & ~_is_ctr_valid()).alias(
                "wrong_ctr"
            ),
        )
    )
    rules = {
        "too_long": col("rows") - k,
        "repeated_product": col("rows") - col("products"),
        "inactive_advertiser": when(~col("active"), col("rows")),
        "wrong_ctr": col("wrong_ctr"),
    }
    return (
        flag_active(list_stats_df, active_df)
        .withColumns(rules)
        .unpivot(list(MODEL_LIST_KEY), list(rules), "rule", "violations")
        .filter(col("violations") > 0)
    )


def _is_ctr_valid() -> Column:
    within_tolerance = F.abs(col("ctr") - ctr()) <= CTR_TOLERANCE
    return col("ctr").eqNullSafe(ctr()) | within_tolerance.eqNullSafe(True)
