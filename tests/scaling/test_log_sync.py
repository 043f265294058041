from collections import Counter

from adrank.operators import subtotals
from adrank.plans.archive import sync_whole_logs
from adrank.schemas import LONG, TEXT, schema_of
from tests.scaling.work import work_done
from tests.support import row_multiset, make_df


def test_duplicate_events_are_aggregated_before_shuffle(spark, tmp_path):
    (tmp_path / "ads_views.csv").write_text("advertiser_id,product_id,type,date\n")
    views_csv = "advertiser_id,product_id,date\n" + "A,p,2024-05-01\n" * 5000
    (tmp_path / "product_views.csv").write_text(views_csv)
    with work_done(spark) as metrics:
        added_df = sync_whole_logs(spark, str(tmp_path), f"{tmp_path}/logs")
    assert row_multiset(added_df, "product_id", "stored_before", "added") == {
        ("p", 0, 5000): 1
    }
    assert metrics["shuffled"] < 10


def test_partial_aggregates_merge_across_chunks_with_null_keys(spark, monkeypatch):
    monkeypatch.setattr(subtotals, "ROWS_PER_TASK", 10_000)
    rows = [(key, 1, i) for i in range(8000) for key in (None, "", "a", "a ")]
    input_df = make_df(spark, rows, schema_of(key=TEXT, n=LONG, last=LONG)).coalesce(1)
    totals = subtotals.aggregate_by_key_range(
        input_df, ["key"], {"n": "sum", "last": "max"}
    )
    assert row_multiset(totals) == Counter(
        (key, 8000, 7999) for key in (None, "", "a", "a ")
    )
