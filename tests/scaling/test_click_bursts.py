from pyspark.sql.functions import md5

from adrank.sources.location import Location
from adrank.sources.scratch import get_checkpoint_dir
from adrank.streaming import monitors
from adrank.streaming.runtime import await_all, read_stream
from tests.scaling.work import make_impressions, work_done
from tests.support import ad, make_ads_df, may_datetime, row_multiset, settings


def test_products_without_clicks_are_shuffled_only_for_counting(spark, tmp_path):
    input_dir = f"{tmp_path}/ads"
    job_path = f"{tmp_path}/job"
    impressions = make_impressions(spark, 1, 5000).withColumn(
        "product_id", md5("product_id")
    )

    def run_micro_batch(hour):
        clicks = make_ads_df(
            spark, ad("burst", "click", landed=may_datetime(1, hour), times=3)
        )
        impressions.union(clicks).coalesce(1).write.mode("append").parquet(input_dir)
        stream = read_stream(spark, input_dir, clicks.schema)
        with work_done(spark) as metrics:
            await_all(monitors.start_click_burst_alerts(stream, job_path))
        return metrics

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        run_micro_batch(12)
        metrics = run_micro_batch(13)
    alerts = monitors.alerts_table(spark, job_path).read()
    assert row_multiset(alerts, "product_id", "alerted_at", "click") == {
        ("burst", may_datetime(1, 13), 6): 1
    }
    assert metrics["shuffled"] < 2 * 5000 + 100
    # Events and previous counts are read twice; subtotals and new counts are read once.
    assert metrics["read"] < 6 * 5000 + 200
    assert not any(
        "suspects" in name
        for name in Location(spark, get_checkpoint_dir(spark)).names()
    )
