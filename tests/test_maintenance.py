"""Tests that maintenance jobs write the expected tables and are idempotent."""

import csv
import json
from datetime import date

import pytest
from adrank.models import union_with_label
from adrank.operators.rankings import top_ctr
from adrank.plans import archive, ingest, sql
from adrank.schemas import ADS_FEED, DELIVERIES_SCHEMA, VIEWS_FEED
from adrank.serving.audit import audit_lists
from adrank.sources.dated_table import open_table
from adrank.sources.deliveries import parse_deliveries
from adrank.sources.serving_store import ServingStore
from tests.support import (
    may_datetime,
    row_multiset,
    make_df,
    make_logs,
    may_date,
    view,
)


@pytest.fixture
def store(spark, tmp_path):
    return ServingStore(spark, str(tmp_path / "serving"))


def test_replace_dates_overwrites_only_matching_partitions(spark, tmp_path):
    old_views = view("old", may_date(1)) + view("old", may_date(2))
    archive.archive_logs(spark, make_logs(spark, [], old_views), str(tmp_path))
    archive.replace_dates(
        spark, make_logs(spark, [], view("new", may_date(2))), str(tmp_path)
    )
    stored = archive.read_archive(spark, str(tmp_path))[VIEWS_FEED]
    assert set(row_multiset(stored, "date", "product_id")) == {
        (may_date(1), "old"),
        (may_date(2), "new"),
    }


def test_full_log_resync_appends_only_new_occurrences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "COPIES_PER_LOT", 2)

    def write_and_sync(views):
        (tmp_path / "ads_views.csv").write_text("advertiser_id,product_id,type,date\n")
        (tmp_path / "product_views.csv").write_text(
            f"date,product_id,advertiser_id\n{views}"
        )
        additions = archive.sync_whole_logs(spark, str(tmp_path), f"{tmp_path}/logs")
        return set(
            row_multiset(additions, "product_id", "date", "stored_before", "added")
        )

    first_log = "2024-05-01,p,A\n" * 2 + ",,A\n"
    second_log = "2024-5-1,p,A\n" * 5 + ',"",A\n' * 2
    assert write_and_sync(first_log) == {("p", may_date(1), 0, 2), (None, None, 0, 1)}
    assert write_and_sync(second_log) == {("p", may_date(1), 2, 3), (None, None, 1, 1)}
    assert write_and_sync(first_log) == write_and_sync(second_log) == set()
    stored = open_table(spark, f"{tmp_path}/logs/{VIEWS_FEED}").read()
    assert row_multiset(stored, "product_id", "undated") == {
        ("p", False): 5,
        (None, True): 2,
    }


def test_ingest_quarantines_all_invalid_lines(spark, tmp_path):
    # Synthetic, intentionally malformed deliveries.
    valid_csv = "date,product_id,advertiser_id\n2024-5-1,p,A\n"
    malformed_csv = valid_csv + "2024-5-1,p\n2024-5-1,,A\nMay,p,A"
    files = [
        ("a", VIEWS_FEED, may_datetime(1), malformed_csv),
        ("b", ADS_FEED, may_datetime(1), valid_csv),
    ]
    for _ in range(2):
        ingest.ingest(
            parse_deliveries(make_df(spark, files, DELIVERIES_SCHEMA)), str(tmp_path)
        )
    logs = ingest.read_ingested_logs(spark, str(tmp_path))
    assert (
        row_multiset(logs[VIEWS_FEED]) == {("A", "p", may_date(1)): 1}
        and logs[ADS_FEED].isEmpty()
    )
    assert sorted(
        ingest.read_quarantine(spark, str(tmp_path)).drop("feed").collect()
    ) == [
        ("a", "bad_date", "May,p,A"),
        ("a", "malformed", "2024-5-1,p"),
        ("a", "missing_value", "2024-5-1,,A"),
        ("b", "bad_header", "2024-5-1,p,A"),
    ]


def latest_version_dir(output_dir):
    """Return the latest complete version directory, as a non-Spark reader would resolve it."""
    return max(output_dir.glob("edition-*/_COMPLETE")).parent
