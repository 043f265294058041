from adrank.analytics.rankers import blend_rankings
from adrank.operators import slices
from adrank.schemas import ADS_FEED, VIEWS_FEED
from tests.scaling.work import make_impressions
from tests.support import make_active_df, row_multiset


def test_blend_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(slices, "BYTES_PER_TASK", 100)
    ads = make_impressions(spark, 2, 150)
    logs = {ADS_FEED: ads, VIEWS_FEED: ads.drop("type")}
    rankings = blend_rankings(logs, make_active_df(spark, "A0"), k=2)
    assert rankings.rdd.getNumPartitions() >= 48
    assert row_multiset(rankings, "rank", "product_id", "points") == {
        (1, "p0", 4): 1,
        (2, "p1", 2): 1,
    }
