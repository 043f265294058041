from adrank.analytics.rankers import rank_by_trailing_ctr
from adrank.operators import slices
from tests.scaling.work import make_impressions, work_done
from tests.support import make_active_df, row_multiset, may_date


def test_windows_are_pruned_to_top_k_before_shuffle(spark):
    ads = make_impressions(spark, 1, 1000)
    active_df = make_active_df(spark, "A0")
    with work_done(spark) as metrics:
        assert len(rank_by_trailing_ctr(ads, active_df).collect()) == 20
    assert metrics["shuffled"] < 2 * 1000 + 7 * 20 + 50


def test_partition_count_scales_with_log_size_and_sliced_lists_are_complete(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "BYTES_PER_TASK", 100)
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 10)
    rankings = rank_by_trailing_ctr(
        make_impressions(spark, 2, 150, days=2), make_active_df(spark, "A0"), k=2
    )
    assert rankings.rdd.getNumPartitions() >= 48
    assert row_multiset(rankings, "date", "rank", "product_id", "impression") == {
        (may_date(day), rank, f"p{rank - 1}", day): 1
        for day in (1, 2)
        for rank in (1, 2)
    }
