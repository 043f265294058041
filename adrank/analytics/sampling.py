"""Ad log downsampling for cheaper analysis: all clicks and a weighted sample of impressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, try_divide, when

from adrank.functions.draws import random_key, uniform
from adrank.operators.counts import count_ad_events, drop_incomplete_events
from adrank.schemas import PRODUCT_DAY_KEY
from adrank.sources.editions import new_edition

DOWNSAMPLE_FACTOR = 10


def file_row_id() -> Column:
    """Return the Parquet file name and row index, to distinguish duplicates without a shuffle."""
    return struct("_metadata.file_name", "_metadata.row_index")


def downsample(
    ads: DataFrame, row_id: Column, factor: int = DOWNSAMPLE_FACTOR, seed: int = 0
) -> DataFrame:
    """Keep all clicks with ``weight`` 1 and one in ``factor`` impressions, weighted by ``factor``.

    ``row_id`` must differ between duplicate rows and be stable across reads. Impressions are
    sampled by hashing it, so the result does not depend on input partitioning.
    """
    is_click = col("type") == "click"
    is_sampled = (
        uniform(random_key(seed, "downsample", row_id, *PRODUCT_DAY_KEY)) < 1 / factor
    )
    sample = drop_incomplete_events(ads).filter(
        is_click | ((col("type") == "impression") & is_sampled)
    )
    return sample.withColumn("weight", when(is_click, 1).otherwise(factor))


def write_sample(
    ads: DataFrame, out_dir: str, factor: int = DOWNSAMPLE_FACTOR, seed: int = 0
) -> DataFrame:
    """Downsample a Parquet ad log and write it as a new version of ``<out_dir>/ads_sample``.

    Returns the exact counts alongside estimates from the written sample, per advertiser.
    """
    sample = downsample(ads, file_row_id(), factor, seed)
    with new_edition(ads.sparkSession, f"{out_dir}/ads_sample") as path:
        sample.write.parquet(path)
    sample_counts = (
        ads.sparkSession.read.schema(sample.schema)
        .parquet(path)
        .groupBy("advertiser_id")
        .agg(count_if(col("type") == "impression").alias("sampled_impressions"))
    )
    return (
        count_ad_events(ads, ["advertiser_id"])
        .filter(col("click") + col("impression") > 0)
        .join(sample_counts, "advertiser_id", "left")
        .fillna({"sampled_impressions": 0})
        .withColumn(
            "estimated_ctr", try_divide("click", factor * col("sampled_impressions"))
        )
    )
