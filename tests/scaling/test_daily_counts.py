from adrank.plans.daily_counts import merge_batch, open_daily_counts
from tests.scaling.work import make_impressions, work_done
from tests.support import row_multiset, make_views_df


def test_merge_shuffles_each_count_once(spark, tmp_path):
    table = open_daily_counts(spark, str(tmp_path))
    with work_done(spark) as metrics:
        merge_batch(
            table, 1, make_impressions(spark, 50, 100), make_views_df(spark, [])
        )
    assert row_multiset(table.read(), "click", "impression", "views") == {
        (0, 1, 0): 5000
    }
    assert metrics["shuffled"] < 5000 + 100
