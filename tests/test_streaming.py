"""Tests for streaming jobs: late events, restarts, and recovery from failures between writes."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from adrank.operators import slices
from adrank.operators.active import flag_active
from adrank.operators.counts import AD_MEASURES
from adrank.operators.joins import SALT_BUCKETS
from adrank.operators.rankings import top_ctr
from adrank.plans.ingest import read_ingested, read_quarantine
from adrank.schemas import ADS_FEED, VIEW_LISTS_SCHEMA, VIEWS_FEED
from adrank.serving.answers import overlap_stats
from adrank.sources.dated_table import DatedTable
from adrank.sources.tables import TABLE_SCHEMAS
from adrank.streaming import intake, lists, monitors, runtime
from adrank.streaming.runtime import await_all, read_stream
from tests.support import (
    INF,
    make_active_df,
    ad,
    may_datetime,
    row_multiset,
    may_date,
    get_physical_plan,
    settings,
    view,
    write_parquet,
)

OLD_TIMESTAMP = 1_700_000_000


class FileSource:
    """A streaming source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / name
        self.schema = TABLE_SCHEMAS[name]
        self.folder.mkdir()
        self.numbers = count()

    def land(self, rows):
        file_index = next(self.numbers)
        write_parquet(self.folder / f"{file_index}.parquet", rows, self.schema)
        os.utime(
            self.folder / f"{file_index}.parquet", (OLD_TIMESTAMP + file_index,) * 2
        )

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.schema, files_per_batch=1)


@pytest.fixture
def ads(spark, tmp_path):
    return FileSource(spark, tmp_path, ADS_FEED)


@pytest.fixture
def views(spark, tmp_path):
    return FileSource(spark, tmp_path, VIEWS_FEED)


@pytest.fixture
def requests(spark, tmp_path):
    return FileSource(spark, tmp_path, "api_requests")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def active(spark):
    return make_active_df(spark, "A")


@pytest.fixture(params=["calmly", "crashing"])
def run(request, monkeypatch):
    """Run a job to completion. In "crashing" mode, inject a failure after every commit and restart."""
    original_publish = DatedTable.publish

    def publish_then_fail(table, version):
        original_publish(table, version)
        raise OSError("made to fail")

    def run_job(start_query):
        with monkeypatch.context() as patch:
            if request.param == "crashing":
                patch.setattr(DatedTable, "publish", publish_then_fail)
            for _ in range(20):
                try:
                    return await_all(start_query())
                except StreamingQueryException as error:
                    assert "made to fail" in str(error)
        pytest.fail("the job makes no progress")

    return run_job


def test_product_reenters_top_k_with_cumulative_counts(spark, ads, active, path, run):
    def process_batch(rows):
        ads.land(rows)
        run(lambda: lists.start_top_ctr(ads.stream(), active, path, k=1))
        return set(
            row_multiset(
                lists.ctr_lists_table(spark, path).read().drop("advertiser_id")
            )
        )

    other_day_row = (may_date(2), "z", 0, 1, 0.0)
    first_batch = (
        ad("p", "click") + ad("q", "click") + ad("q") + ad("z", day=may_date(2))
    )
    assert process_batch(first_batch) == {(may_date(1), "p", 1, 0, INF), other_day_row}
    assert process_batch(ad("p", times=4)) == {
        (may_date(1), "q", 1, 1, 1.0),
        other_day_row,
    }
    assert process_batch(ad("q", times=9)) == {
        (may_date(1), "p", 1, 4, 0.25),
        other_day_row,
    }


def test_late_event_recomputes_only_affected_list(spark, ads, path):
    advertisers = [f"A{i}" for i in range(300)]
    ads.land(
        [row for advertiser in advertisers for row in ad("p", advertiser=advertiser)]
    )
    ads.land(ad("late", advertiser="A7"))
    await_all(
        lists.start_top_ctr(ads.stream(), make_active_df(spark, *advertisers), path)
    )
    table = lists.ctr_lists_table(spark, path)
    assert table.read().count() == 301
    assert set(row_multiset(table.latest().read_added(), "advertiser_id")) == {("A7",)}
    counts = runtime.RunningCounts(spark, f"{path}/counts", AD_MEASURES)
    lookup_df = counts.around_added(counts.table.latest())
    assert lookup_df.count() < 10 and "EqualTo(bucket," in get_physical_plan(lookup_df)


def test_skewed_advertiser_is_distributed_across_partitions(
    spark, requests, path, without_broadcast
):
    requests.land(
        [
            (request_id, may_datetime(1), "history", "A", None)
            for request_id in range(2000)
        ]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        flagged_df = flag_active(requests.stream(), make_active_df(spark, "A"))
        deduped_df = flagged_df.withColumn("task", spark_partition_id()).dropDuplicates(
            ["request_id"]
        )
        writer = deduped_df.select("task").writeStream.format("parquet")
        await_all(runtime.start(writer.option("path", f"{path}/tasks"), path, None))
    assert len(row_multiset(spark.read.parquet(f"{path}/tasks"))) > 2 * SALT_BUCKETS


def test_missing_checkpoint_raises(spark, ads, active, path):
    lists.ctr_lists_table(spark, path).latest().commit(batch=7)
    ads.land(ad("p"))
    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        await_all(lists.start_top_ctr(ads.stream(), active, path))


def test_overlap_row_is_deleted_when_overlap_drops_to_zero(
    spark, ads, views, active, path, run
):
    def process_batch(source, rows):
        source.land(rows)
        run(
            lambda: lists.start_model_overlap(
                ads.stream(), views.stream(), active, path, k=1
            )
        )
        return lists.overlap_table(spark, path).read().collect()

    assert process_batch(views, view("p")) == []
    assert process_batch(ads, ad("p", "hover")) == [("A", may_date(1), 1, "1.00")]
    assert process_batch(views, view("q", times=2)) == []


def test_single_batch_inserts_new_date_and_updates_existing_date(
    spark, ads, views, path, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 2)
    active_df = make_active_df(spark, "A", "A", "B", "C", "", None)

    def process_batch(ad_rows, view_rows):
        ads.land(ad_rows)
        views.land(view_rows)
        await_all(
            lists.start_model_overlap(
                ads.stream(), views.stream(), active_df, path, k=2
            )
        )
        return row_multiset(
            lists.overlap_table(spark, path).read(), "advertiser_id", "date", "shared"
        )

    def make_first_batch(event):
        other_rows = [
            row
            for advertiser in ("B", "C", "a", "", None)
            for row in event("p", advertiser=advertiser)
        ]
        return (
            event("p")
            + event("q")
            + event("r")
            + event(None)
            + event("p", day=None)
            + other_rows
        )

    def make_second_batch(event):
        inactive_rows = event("p", day=may_date(2), advertiser="a")
        return (
            event("s")
            + event("p", day=may_date(2), times=2)
            + event("", day=may_date(2))
            + inactive_rows
        )

    unchanged = {("A", may_date(1), 2): 1, ("C", may_date(1), 1): 1}
    assert process_batch(make_first_batch(ad), make_first_batch(view)) == {
        **unchanged,
        ("B", may_date(1), 1): 1,
    }
    new_top_views = view("x", advertiser="B", times=2) + view(
        "y", advertiser="B", times=2
    )
    assert process_batch(
        make_second_batch(ad), make_second_batch(view) + new_top_views
    ) == {**unchanged, ("A", may_date(2), 1): 1}
    rewritten_df = lists.overlap_table(spark, path).latest().read_added()
    assert set(row_multiset(rewritten_df, "advertiser_id")) == {("A",), ("B",)}


def test_day_is_published_exactly_once_on_close(spark, views, active, path, run):
    def process_batch(rows):
        views.land(rows)
        run(lambda: lists.start_closed_day_top_product(views.stream(), active, path))
        return lists.closed_lists_table(spark, path).read().collect()

    on_time_views = (
        view("p")
        + view("far ahead", may_date(30), landed=may_datetime(1))
        + view("p", landed=may_datetime(2, 16))
    )
    expected = [(may_date(1), "A", "p", 2)]
    assert process_batch(on_time_views) == []
    assert (
        process_batch(view("just late", landed=may_datetime(2, 16, 0, 1))) == expected
    )
    assert (
        process_batch(
            view("out of order") + view("open", may_date(2), landed=may_datetime(3, 16))
        )
        == expected
    )
    late_df = lists.late_views_table(spark, path).read()
    assert row_multiset(late_df, "product_id") == {
        ("just late",): 1,
        ("out of order",): 1,
    }
    assert lists.open_view_counts(spark, path).table.latest().dates == [
        may_date(2),
        may_date(30),
    ]


def test_alert_fires_once_at_first_threshold_crossing(spark, ads, path, run):
    def make_clicks(product, hour, times):
        return ad(product, "click", landed=may_datetime(1, hour), times=times)

    def make_impressions(product, hour, times):
        return ad(product, landed=may_datetime(1, hour), times=times)

    transient_burst = make_clicks("brief", 1, 5) + make_impressions("brief", 2, 50)
    balanced_events = make_clicks("level", 1, 6) + make_impressions("level", 1, 6)
    ads.land(
        transient_burst
        + balanced_events
        + make_clicks("slow", 1, 3)
        + make_impressions("slow", 2, 5)
    )
    ads.land(
        make_clicks("slow", 3, 2)
        + make_clicks("slow", 4, 1)
        + make_clicks("brief", 4, 99)
    )
    run(lambda: monitors.start_click_burst_alerts(ads.stream(), path))
    assert row_multiset(monitors.alerts_table(spark, path).read()) == {
        (may_date(1), "A", "brief", may_datetime(1, 1), 5, 0): 1,
        (may_date(1), "A", "slow", may_datetime(1, 4), 6, 5): 1,
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_alerts_count_duplicates_and_skip_incomplete_events(
    spark, ads, path, broadcast_limit
):
    def make_clicks(product, hour, times=5, **fields):
        return ad(product, "click", landed=may_datetime(1, hour), times=times, **fields)

    incomplete_rows = (
        make_clicks(None, 1) + make_clicks("", 1) + make_clicks("p", 1, day=None)
    )
    incomplete_rows += make_clicks("p", 1, advertiser=None) + make_clicks(
        "p", 1, advertiser=""
    )
    unknown_type_rows = [
        row
        for event_type in (None, "", "Click")
        for row in ad("p", event_type, landed=may_datetime(1, 1))
    ]
    null_timestamp_rows = [("A", "q", "click", may_date(1), None)] * 5
    ads.land(
        incomplete_rows
        + unknown_type_rows
        + null_timestamp_rows
        + make_clicks("p", 1, 4)
        + make_clicks("p ", 1, 4)
    )
    ads.land([])
    ads.land(make_clicks("p", 2, 2) + ad("q", "hover", landed=may_datetime(1, 3)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        await_all(monitors.start_click_burst_alerts(ads.stream(), path))
    assert row_multiset(monitors.alerts_table(spark, path).read()) == {
        (may_date(1), "A", "p", may_datetime(1, 2), 6, 0): 1,
        (may_date(1), "A", "q", may_datetime(1, 3), 5, 0): 1,
    }


def test_late_event_merges_adjacent_ad_runs(spark, ads, active, path, run):
    def process_batch(*days):
        ads.land([row for day in days for row in ad("p", day=may_date(day))])
        run(lambda: monitors.start_ad_runs(ads.stream(), active, path))
        ad_runs = monitors.ad_runs_table(spark, path).read().collect()
        return sorted(
            (row.first_date.day, row.last_date.day, row.impression) for row in ad_runs
        )

    assert process_batch(1, 2, 4, 5, 6, 20) == [(1, 2, 2), (4, 6, 3), (20, 20, 1)]
    assert process_batch(3) == [(1, 6, 6), (20, 20, 1)]
    assert process_batch(3, 18) == [(1, 6, 7), (18, 18, 1), (20, 20, 1)]


def test_streaming_ingest_quarantines_each_invalid_file_once(
    spark, path, tmp_path, run
):
    feed_dir = tmp_path / "inbox" / VIEWS_FEED
    csv_text = "advertiser_id,product_id,date\nA,p,2024-05-01\n"
    feed_dir.mkdir(parents=True)
    # bad.csv.gz intentionally contains plain text rather than gzip data.
    for files in (
        {"_a.csv": csv_text, "bad.csv.gz": csv_text, "a.csv": csv_text},
        {"b.csv": csv_text + "\n"},
    ):
        for name, text in files.items():
            (feed_dir / name).write_text(text)
        run(lambda: intake.start_ingest(spark, str(feed_dir.parent), path))
    assert row_multiset(read_ingested(spark, path), "file_name") == {
        ("a.csv",): 1,
        ("b.csv",): 1,
    }
    quarantined = row_multiset(read_quarantine(spark, path), "file_name", "reason")
    assert quarantined == {
        ("_a.csv", "hidden_name"): 1,
        ("bad.csv.gz", "unreadable"): 1,
    }


def test_redelivered_file_is_skipped_after_restart(spark, path, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / VIEWS_FEED).mkdir(parents=True)
    # The last line is intentionally truncated.
    csv_text = "advertiser_id,product_id,date\nA,p,2024-05-01\nA,p,2024-05-01\nA,p"
    for name, text in {
        "first": csv_text,
        "again": csv_text,
        "other": csv_text + "\n",
    }.items():
        (inbox / VIEWS_FEED / f"{name}.csv").write_text(text)
        if name == "other":
            os.utime(inbox / VIEWS_FEED / "other.csv", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        await_all(intake.start_ingest(spark, str(inbox), path))
    assert row_multiset(read_ingested(spark, path), "file_name") == {
        ("first.csv",): 2,
        ("other.csv",): 2,
    }
    assert row_multiset(read_quarantine(spark, path), "reason", "line") == {
        ("malformed", "A,p"): 2
    }


def test_filtered_streams_resume_from_checkpoint(spark, ads, views, path):
    active_df = make_active_df(spark, "A", "A", "", None)
    for product in ("p", None):
        ads.land(ad(product) + ad(product, advertiser="B") + ad(product, advertiser=""))
        views.land(view(product, None) + view(product, advertiser=None))
        streams = {ADS_FEED: ads.stream(), VIEWS_FEED: views.stream()}
        await_all(*intake.start_active_filter(streams, active_df, path))
    for log_df in intake.read_filtered_logs(spark, path).values():
        assert row_multiset(log_df, "advertiser_id", "product_id") == {
            ("A", "p"): 2,
            ("A", None): 2,
        }
