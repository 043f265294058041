from adrank.plans.ingest import read_ingested, read_quarantine
from adrank.schemas import VIEWS_FEED
from adrank.sources import deliveries
from adrank.streaming import intake
from adrank.streaming.runtime import await_all
from tests.support import row_multiset


def test_backlog_with_special_character_file_names_is_scanned_once(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "inbox" / VIEWS_FEED
    job_path = f"{tmp_path}/job"
    feed_dir.mkdir(parents=True)
    file_names = ["a +%20é.csv", "b[1]{x,y}.csv", "*?#.csv"]
    for i, name in enumerate([*file_names, "_hidden.csv"]):
        (feed_dir / name).write_text(
            f"advertiser_id,product_id,date\nA,{i},2024-05-01\n"
        )
    scanned_paths = []
    original_scan = deliveries._hidden_paths
    monkeypatch.setattr(intake, "FILES_PER_BATCH", 2)
    monkeypatch.setattr(
        deliveries,
        "_hidden_paths",
        lambda *args: scanned_paths.append(args[1]) or original_scan(*args),
    )
    await_all(intake.start_ingest(spark, str(feed_dir.parent), job_path))
    assert row_multiset(read_ingested(spark, job_path), "file_name") == {
        (name,): 1 for name in file_names
    }
    assert row_multiset(read_quarantine(spark, job_path), "file_name") == {
        ("_hidden.csv",): 1
    }
    assert scanned_paths.count("") == 1


def test_batch_without_files_has_no_lines(spark, tmp_path):
    assert deliveries.open_inbox(spark, str(tmp_path), []).lines().isEmpty()
