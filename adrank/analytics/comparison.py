"""Model comparison metrics: accuracy, stability, agreement, ties and catalog coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    first,
    flatten,
    grouping,
    lag,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from adrank.functions.scores import ctr
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.operators.active import filter_active, prefilter_active_if_broadcastable
from adrank.operators.counts import (
    count_ad_events,
    union_traffic,
    count_traffic,
    view_counts,
)
from adrank.operators.ordering import magnitude_band, with_running_totals, top_k
from adrank.operators.rankings import (
    MODEL_LIST_KEY,
    collect_product_arrays,
    build_ranked_lists,
    score_products,
)
from adrank.policy import LIST_LENGTH
from adrank.schemas import ADS_FEED, LIST_KEY, PRODUCT_DAY_KEY, PRODUCT_KEY, VIEWS_FEED
from adrank.sources.scratch import materialize

Logs = Mapping[str, DataFrame]

# Correlations within this tolerance of 0 are reported as 0.
CORRELATION_EPSILON = 1e-12


def backtest_models(logs: Logs, active: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute next-day click and view recall per model and advertiser."""
    clicks = count_ad_events(logs[ADS_FEED].filter(col("type") == "click"))
    # Use the same view counts as the ranking so that Spark scans the log only once.
    views = view_counts(prefilter_active_if_broadcastable(logs[VIEWS_FEED], active))
    outcomes = clicks.unionByName(views, allowMissingColumns=True)
    totals = outcomes.groupBy(*LIST_KEY).agg(
        F.sum("click").alias("click_total"), F.sum("count").alias("view_total")
    )
    hits = (
        build_ranked_lists(logs, active, k)
        .withColumn("date", date_add("date", 1))
        .join(outcomes.hint("merge"), list(PRODUCT_DAY_KEY), "left")
        .groupBy(*MODEL_LIST_KEY)
        .agg(F.sum("click").alias("click_hits"), F.sum("count").alias("view_hits"))
    )
    count_cols = ("click_total", "click_hits", "view_total", "view_hits")
    return (
        hits.join(totals, list(LIST_KEY), "left")
        .groupBy("model", "advertiser_id")
        .agg(
            F.count("*").alias("lists"),
            *[zeroifnull(F.sum(c)).alias(c) for c in count_cols],
        )
        .withColumn("click_recall", try_divide("click_hits", "click_total"))
        .withColumn("view_recall", try_divide("view_hits", "view_total"))
    )


def compute_list_churn(
    logs: Logs, active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare each list with the same model's list for the previous calendar day."""
    date_window = Window.partitionBy("model", "advertiser_id").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(date_window)) == 1

    def add_rank_shift(acc: Column, product: Column) -> Column:
        shift = array_position("products", product) - array_position(
            "previous", product
        )
        return acc + F.abs(shift)

    n_common = size("common")
    total_shift = aggregate("common", lit(0).cast("long"), add_rank_shift)
    return (
        collect_product_arrays(build_ranked_lists(logs, active, k))
        .withColumn("previous", when(is_consecutive, lag("products").over(date_window)))
        .filter(col("previous").isNotNull())
        .withColumn("common", array_intersect("products", "previous"))
        .select(
            *MODEL_LIST_KEY,
            n_common.alias("kept"),
            (size("products") - n_common).alias("entered"),
            (size("previous") - n_common).alias("dropped"),
            (n_common / (size("products") + size("previous") - n_common)).alias(
                "jaccard"
            ),
            try_divide(total_shift, n_common).alias("mean_shift"),
        )
    )


def compute_overlap_by_depth(
    logs: Logs, active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the models' overlap across advertisers, per date and depth from 1 to ``k``."""

    def collect_products(model: str) -> Column:
        return flatten(collect_list(when(col("model") == model, col("products"))))

    prefixes = [F.slice(name, 1, col("depth")) for name in ("by_ctr", "by_views")]
    return (
        collect_product_arrays(build_ranked_lists(logs, active, k))
        .groupBy(*LIST_KEY)
        .agg(
            collect_products(TOP_CTR.name).alias("by_ctr"),
            collect_products(TOP_PRODUCT.name).alias("by_views"),
        )
        .withColumn("depth", explode(sequence(lit(1), lit(k))))
        .withColumn("overlap", size(array_intersect(*prefixes)))
        .groupBy("date", "depth")
        .agg(
            F.count("*").alias("advertisers"),
            F.sum("overlap").alias("shared"),
            count_if(col("overlap") == 0).alias("without_overlap"),
        )
        .withColumn("mean_share", col("shared") / (col("depth") * col("advertisers")))
    )


def compute_rank_correlation(logs: Logs, active: DataFrame) -> DataFrame:
    """Compute Spearman's rho between product CTR and views for each advertiser.

    Products with equal CTR and views are ranked as one weighted row. Doubled mid-ranks are
    integers, so the sums are exact decimals and no precision is lost to cancellation.
    """
    histogram = (
        count_traffic(logs[ADS_FEED], logs[VIEWS_FEED], PRODUCT_KEY)
        .filter((col("impression") > 0) & (col("views") > 0))
        .groupBy("advertiser_id", ctr().alias("ctr"), "views")
        .agg(F.count("*").alias("weight"))
    )
    ranked = materialize(filter_active(histogram, active), "rank-cells")
    for measure in ("ctr", "views"):
        ranked = _with_doubled_rank(ranked, measure)

    def comoment(x: str, y: str) -> Column:
        """Sum the products of two centered ranks. The mean doubled rank is the count plus 1."""
        weight = _to_decimal(col("weight"))
        count = F.sum("weight")
        sum_xy = F.sum(
            weight * _to_decimal(col(f"{x}_rank")) * _to_decimal(col(f"{y}_rank"))
        )
        return (
            sum_xy
            - _to_decimal(count) * _to_decimal(count + 1) * _to_decimal(count + 1)
        ).cast("double")

    denominator = sqrt(comoment("ctr", "ctr") * comoment("views", "views"))
    rho = try_divide(comoment("ctr", "views"), denominator)
    return ranked.groupBy("advertiser_id").agg(
        F.sum("weight").alias("products"),
        when(F.abs(rho) <= CORRELATION_EPSILON, 0.0).otherwise(rho).alias("rho"),
    )


def _to_decimal(int_col: Column) -> Column:
    return int_col.cast("decimal(12,0)")


def _with_doubled_rank(histogram: DataFrame, measure: str) -> DataFrame:
    band = magnitude_band(col(measure))
    totals = with_running_totals(
        histogram, ["advertiser_id"], measure, band, {"through": "weight"}
    )
    tie_count = F.sum("weight").over(
        Window.partitionBy("advertiser_id", "band", measure)
    )
    doubled_rank = 2 * col("through") - tie_count + 1
    return totals.withColumn(f"{measure}_rank", doubled_rank).drop("band", "through")


def count_cutoff_ties(logs: Logs, active: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Count the slots decided by the tie-breaker in lists with more than ``k`` candidates.

    Candidates are counted per score. The cutoff falls within a list's top ``k`` distinct scores,
    so only those rows and the list's total are shuffled to the same partition.
    """
    is_total = grouping("score") == 1
    score_counts = (
        score_products(logs, active)
        .groupingSets(
            [[*MODEL_LIST_KEY, "score"], MODEL_LIST_KEY], *MODEL_LIST_KEY, "score"
        )
        .agg(F.count("*").alias("tied"), is_total.alias("is_total"))
    )
    order = [desc("is_total"), desc_nulls_last("score")]
    window = Window.partitionBy(*MODEL_LIST_KEY).orderBy(*order)
    n_higher = F.sum("tied").over(window) - col("tied") - first("tied").over(window)
    cutoffs = (
        top_k(score_counts, MODEL_LIST_KEY, order, k + 1)
        .withColumns(
            {"candidates": first("tied").over(window), "tied_kept": k - n_higher}
        )
        .filter(~col("is_total") & (col("candidates") > k))
        .filter(col("tied_kept").between(1, col("tied")))
    )
    return filter_active(cutoffs, active).select(
        *MODEL_LIST_KEY,
        "candidates",
        col("score").alias("cut_score"),
        "tied",
        col("tied_kept").cast("int"),
    )


def compute_catalog_coverage(
    logs: Logs, active: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of exposure per model and advertiser.

    A product's exposure is the number of lists that contain it. The Gini coefficient uses the
    exposure histogram to avoid pairwise comparisons: each product's exposure is weighted by the
    number of products with lower exposure minus the number with higher exposure.
    """
    group_cols = ["model", "advertiser_id"]
    catalog_sizes = (
        union_traffic(logs[ADS_FEED], logs[VIEWS_FEED])
        .groupBy("advertiser_id")
        .agg(count_distinct("product_id").alias("catalog_size"))
    )
    at_or_above = F.sum("products").over(
        Window.partitionBy(*group_cols).orderBy(desc("exposure"))
    )
    bin_exposure = col("exposure") * col("products")
    gini_weight = col("catalog_size") - 2 * col("at_or_above") + col("products")
    return (
        build_ranked_lists(logs, active, k)
        .groupBy(*group_cols, "product_id")
        .agg(F.count("*").alias("exposure"))
        .groupBy(*group_cols, "exposure")
        .agg(F.count("*").alias("products"))
        .join(catalog_sizes, "advertiser_id")
        .withColumn("at_or_above", at_or_above)
        .groupBy(*group_cols, "catalog_size")
        .agg(
            F.sum("products").alias("recommended"),
            (F.sum("products") / col("catalog_size")).alias("coverage"),
            (
                F.sum(bin_exposure * gini_weight)
                / (col("catalog_size") * F.sum(bin_exposure))
            ).alias("gini"),
        )
    )
