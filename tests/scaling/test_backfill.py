from adrank.plans.maintenance import compute_list_changes
from adrank.schemas import CTR_LISTS_SCHEMA, LIST_KEY
from tests.scaling.work import make_impressions, work_done
from tests.support import make_active_df, row_multiset, make_df, may_date


def test_affected_lists_are_not_replicated(spark, without_broadcast):
    ads = make_impressions(spark, 1000, 1)
    stored_df = make_df(
        spark, [(may_date(1), "A7", "gone", 0, 1, 0.0)], CTR_LISTS_SCHEMA
    )
    with work_done(spark) as metrics:
        changes = compute_list_changes(
            stored_df, ads, make_active_df(spark, "A7"), ads.select(*LIST_KEY)
        )
        assert row_multiset(changes, "product_id", "change") == {
            ("gone", "delete"): 1,
            ("p0", "insert"): 1,
        }
    assert metrics["shuffled"] < 8 * 1000
