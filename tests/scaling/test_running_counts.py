from adrank.operators.counts import AD_MEASURES
from adrank.streaming import lists
from adrank.streaming.runtime import RunningCounts, await_all, read_stream
from tests.scaling.work import make_impressions, work_done
from tests.support import make_active_df, row_multiset, may_date


def test_product_is_shuffled_once_per_log_and_once_for_ranking(
    spark, tmp_path, without_broadcast
):
    ads = make_impressions(spark, 1, 5000)
    job_path = f"{tmp_path}/job"
    streams = []
    for name, log_df in {"ads": ads, "views": ads.drop("type")}.items():
        log_df.write.parquet(f"{tmp_path}/{name}")
        streams.append(read_stream(spark, f"{tmp_path}/{name}", log_df.schema))
    with work_done(spark) as metrics:
        await_all(
            lists.start_model_overlap(*streams, make_active_df(spark, "A0"), job_path)
        )
    assert row_multiset(lists.overlap_table(spark, job_path).read(), "shared") == {
        (20,): 1
    }
    assert (
        RunningCounts(spark, f"{job_path}/counts", AD_MEASURES).table.read().count()
        == 5000
    )
    assert metrics["shuffled"] < 3 * 5000 + 500


def test_new_day_is_not_scanned_to_find_affected_lists(spark, tmp_path):
    impressions = make_impressions(spark, 1, 5000, days=2)
    job_path = f"{tmp_path}/job"

    def run_micro_batch(ads):
        streams = []
        for name, log_df in {"ads": ads, "views": ads.drop("type")}.items():
            log_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
            streams.append(read_stream(spark, f"{tmp_path}/{name}", log_df.schema))
        with work_done(spark) as metrics:
            await_all(
                lists.start_model_overlap(
                    *streams, make_active_df(spark, "A0"), job_path
                )
            )
        return metrics

    run_micro_batch(impressions.filter("date = '2024-05-01' AND product_id = 'p0'"))
    metrics = run_micro_batch(
        impressions.filter("date = '2024-05-02' OR product_id = 'p1'")
    )
    overlap = lists.overlap_table(spark, job_path).read()
    assert row_multiset(overlap, "date", "shared") == {
        (may_date(1), 2): 1,
        (may_date(2), 20): 1,
    }
    # Both logs and their subtotals are read once. Counts are read twice, to size and to rank the lists.
    assert metrics["read"] < 6 * 5000 + 100
