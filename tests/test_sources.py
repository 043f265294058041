"""Files and databases: what is written comes back, and changes are all or nothing."""

import gzip
import re
import shutil
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from adrank.schemas import (
    ADVERTISER_IDS_SCHEMA,
    CTR_LISTS_SCHEMA,
    DELIVERIES_SCHEMA,
    EVENT_SCHEMAS,
    VIEW_LISTS_SCHEMA,
    VIEWS_FEED,
)
from adrank.sources.csv_tables import read_csv, read_current_csv, replace_csv, write_csv
from adrank.sources.database import DatabaseTable
from adrank.sources.dated_table import ConcurrentWriteError, DatedTable
from adrank.sources.deliveries import open_inbox
from adrank.sources.lease import AlreadyRunningError, LeaseLostError, lease
from adrank.sources.location import Location
from adrank.sources.scratch import scratch_folder, scratch_scope, get_checkpoint_dir
from adrank.sources.synthetic import Workload
from tests.hostile import EDGE_CASE_PRODUCTS
from tests.support import (
    INF,
    may_datetime,
    row_multiset,
    make_df,
    may_date,
    get_physical_plan,
    settings,
)

VIEW_EVENTS_SCHEMA = EVENT_SCHEMAS[VIEWS_FEED]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    products = [*EDGE_CASE_PRODUCTS, "\r", '""', "a,b", "\0", "y" * 100_000]
    rows = [
        (may_date(1), "A", p, 1, 3, ctr) for p in products for ctr in (INF, None, 1 / 3)
    ]
    plain_path = str(tmp_path / "plain")
    versioned_path = str(tmp_path / "replaced")
    write_csv(make_df(spark, rows, CTR_LISTS_SCHEMA), plain_path)
    with pytest.raises(Exception, match="already exists"):
        write_csv(make_df(spark, rows[:1], CTR_LISTS_SCHEMA), plain_path)
    assert row_multiset(read_csv(spark, plain_path, CTR_LISTS_SCHEMA)) == Counter(rows)
    replace_csv(make_df(spark, rows[:1], CTR_LISTS_SCHEMA), versioned_path)
    replace_csv(make_df(spark, rows, CTR_LISTS_SCHEMA), versioned_path)
    for path in (plain_path, versioned_path):
        assert row_multiset(read_current_csv(spark, path, CTR_LISTS_SCHEMA)) == Counter(
            rows
        )


def test_single_partition_csv_output_is_read_in_parallel(spark, tmp_path):
    events = make_df(
        spark, [("A", "two\nlines", may_date(1))] * 30, VIEW_EVENTS_SCHEMA
    ).coalesce(1)
    replace_csv(events, str(tmp_path), rows_per_file=10)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        df = read_current_csv(spark, str(tmp_path), VIEW_EVENTS_SCHEMA)
        partition_counts = row_multiset(
            df.select("product_id", spark_partition_id().alias("task"))
        )
    assert partition_counts == {
        ("two\nlines", partition_id): 10 for partition_id in range(3)
    }


def test_read_current_csv_raises_on_header_mismatch(spark, tmp_path):
    events = make_df(spark, [("A", "p", may_date(1))], VIEW_EVENTS_SCHEMA)
    replace_csv(events.select("product_id", "advertiser_id", "date"), str(tmp_path))
    with pytest.raises(Exception, match="(?i)header"):
        read_current_csv(spark, str(tmp_path), VIEW_EVENTS_SCHEMA).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, multiline):
    lines = ["ctr,extra,impression,click,product_id,advertiser_id,date"]
    lines += [
        "inf,x,0,1,001234,NA,2024-5-1",
        "Infinity,x,0,2,12e345,null,2024-05-01",
        ",,0,0,,A,",
    ]
    (tmp_path / "lists.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert set(
        row_multiset(read_csv(spark, str(tmp_path), CTR_LISTS_SCHEMA, multiline))
    ) == {
        (may_date(1), "NA", "001234", 1, 0, INF),
        (may_date(1), "null", "12e345", 2, 0, INF),
        (None, "A", None, 0, 0, None),
    }


# Synthetic, intentionally malformed files.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("date,advertiser_id,sku,count\n2024-05-01,A,p,1", "lacks the column"),
        (
            "date,advertiser_id,product_id,count\n01/05/2024,A,p,1",
            "not a year-month-day",
        ),
        (
            "date,advertiser_id,product_id,count\n2024-05-01,A,p,many",
            "unreadable count",
        ),
        ("date,advertiser_id,product_id,count\n2024-05-01,A,p,1,2", "(?i)malformed"),
    ],
)
def test_read_csv_raises_on_malformed_input(spark, tmp_path, text, complaint):
    (tmp_path / "lists.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), VIEW_LISTS_SCHEMA).collect()


def test_read_csv_raises_on_inconsistent_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("advertiser_id,product_id,date\nA,p,2024-05-01")
    (tmp_path / "b.csv").write_text("product_id,advertiser_id,date\np,A,2024-05-01")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), VIEW_EVENTS_SCHEMA).collect()


def test_large_csv_is_split_unless_it_has_multiline_records(spark, tmp_path):
    header = "advertiser_id,product_id,date\n"
    (tmp_path / "large.csv").write_text(header + 'A,"p ""q""",2024-05-01\n' * 2000)
    (tmp_path / "breaks.csv").write_text(header + 'B,"two\nlines",2024-05-01\n' * 2000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, str(tmp_path), VIEW_EVENTS_SCHEMA)
        assert row_multiset(df, "product_id") == {
            ('p "q"',): 2000,
            ("two\nlines",): 2000,
        }
        partition_counts = row_multiset(
            df.select("advertiser_id", spark_partition_id().alias("task"))
        )
    assert Counter(advertiser for advertiser, _ in partition_counts) == {"A": 5, "B": 1}


def test_single_column_csv_preserves_whitespace_only_ids(spark, tmp_path):
    ids = [("A",), ("  ",), ("\t",)]
    write_csv(make_df(spark, ids, ADVERTISER_IDS_SCHEMA), str(tmp_path / "ids"))
    assert row_multiset(
        read_csv(spark, str(tmp_path / "ids"), ADVERTISER_IDS_SCHEMA)
    ) == Counter(ids)


def write_inbox_files(inbox, files, feed=VIEWS_FEED):
    for name, content in files.items():
        (inbox / feed / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / feed / name).write_bytes(content)


def test_hidden_and_unreadable_files_are_reported_without_blocking_valid_files(
    spark, tmp_path
):
    body = b"advertiser_id,product_id,date\nA,p,2024-05-01\n"
    large_gzip = gzip.compress(
        body + b"".join(b"A,%d,2024-05-01\n" % n for n in range(50_000))
    )
    hidden = ["_a.csv", ".a.csv", "deep/_b=1.csv", "c.csv._COPYING_"]
    # Two intentionally corrupt gzip files.
    corrupt = {
        "not zipped.csv.gz": body,
        "cut off.csv.gz": large_gzip[: len(large_gzip) // 2],
    }
    valid = {"a.csv": body, "deep/a.csv.gz": gzip.compress(body)}
    write_inbox_files(
        tmp_path, dict.fromkeys([*hidden, "_tmp/a.csv"], body) | corrupt | valid
    )
    assert row_multiset(
        open_inbox(spark, str(tmp_path)).lines(), "file_name", "outcome"
    ) == Counter(
        [(name, "hidden_name") for name in [*hidden, "_tmp"]]
        + [(name, "unreadable") for name in corrupt]
        + [(name, "accepted") for name in valid]
    )


def test_digests_identify_content_regardless_of_file_splits(spark, tmp_path):
    line_p = b"A,p,2024-05-01\n"
    line_q = b"A,q,2024-05-01\n"
    body = b"advertiser_id,product_id,date\n" + (line_p + line_q + line_q + line_p) * 20
    duplicates = {"a.csv": body, "copy.csv": body, "packed.csv.gz": gzip.compress(body)}
    reordered = body[: -4 * len(line_p)] + line_q + line_p + line_p + line_q
    write_inbox_files(
        tmp_path,
        duplicates | {"b.csv": body[:-1], "c.csv": body + b"\n", "d.csv": reordered},
    )
    digests = open_inbox(spark, str(tmp_path)).digests()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        split_inbox = open_inbox(spark, str(tmp_path))
    assert row_multiset(split_inbox.digests()) == row_multiset(digests)
    assert sorted(row_multiset(digests, "digest").values()) == [
        1,
        1,
        1,
        len(duplicates),
    ]
    shuffle_inputs = re.findall(
        r"Exchange hashpart.*\n(.*)", get_physical_plan(digests)
    )
    assert shuffle_inputs and all("partial_bit_xor" in node for node in shuffle_inputs)
    assert "Exchange hashpart" not in get_physical_plan(split_inbox.lines())


def make_view_lists(spark, *days, product="p"):
    return make_df(
        spark, [(may_date(day), "A", product, day) for day in days], VIEW_LISTS_SCHEMA
    )


def inject_failure_on_day(df, day):
    failure_expr = when(col("date") == may_date(day), raise_error("made to fail"))
    return df.repartition(4).withColumn("count", failure_expr.otherwise(col("count")))


def test_constraint_violation_rolls_back_entire_write(spark, derby):
    connection = spark._jvm.java.sql.DriverManager.getConnection(derby.url)
    connection.createStatement().execute(
        'CREATE TABLE "lists" ("count" BIGINT CHECK ("count" < 4), "product_id" VARCHAR(9),'
        ' "advertiser_id" VARCHAR(9), "date" DATE)'
    )
    table = DatabaseTable(spark, derby, "lists", VIEW_LISTS_SCHEMA)
    table.append(make_view_lists(spark, 1))
    with pytest.raises(Exception, match="check constraint"):
        table.extend(make_view_lists(spark, 2, 3, 4), may_date(1))
    assert row_multiset(table.read()) == row_multiset(make_view_lists(spark, 1))
    assert not connection.getMetaData().getTables(None, None, "staging%", None).next()


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, derby, monkeypatch):
    original_save, calls = DataFrameWriter.save, []

    def save_twice_on_first_call(writer):
        calls.append(writer)
        for _ in range(2 if len(calls) == 1 else 1):
            original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    table = DatabaseTable(spark, derby, "lists", VIEW_LISTS_SCHEMA)
    table.create_if_missing()
    table.append(make_view_lists(spark, 1, 1, 2))
    assert len(calls) == 2 and row_multiset(table.read()) == row_multiset(
        make_view_lists(spark, 1, 1, 2)
    )


def test_uncommitted_files_are_not_visible_to_readers(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA)
    table.append(make_view_lists(spark, 1))
    write_id, _ = table.write(make_view_lists(spark, 2))
    assert DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA).latest().dates == [
        may_date(1)
    ]
    assert [Path(folder).name for folder in table.unused_folders()] == [write_id]


def test_second_concurrent_commit_fails(spark, tmp_path):
    first, second = (
        DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA).latest() for _ in range(2)
    )
    first.commit(make_view_lists(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second.commit(make_view_lists(spark, 1))
    assert first.table.read().count() == 1


def test_latest_returns_most_recent_version(spark, tmp_path):
    version = DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA).latest()
    for step in range(1, 20):
        version = version.commit(step=step)
        assert DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA).latest().notes == {
            "step": step
        }


def days_on_disk(table_dir):
    return sorted(int(path.name[-2:]) for path in table_dir.glob("data/*/date=*"))


def test_purge_deletes_only_files_written_by_current_run(spark, tmp_path):
    DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA).append(
        make_view_lists(spark, 1, 8)
    )
    table = DatedTable(spark, str(tmp_path), VIEW_LISTS_SCHEMA)
    table.append(make_view_lists(spark, 2, 9))
    in_flight_read = table.read()
    table.drop_before(may_date(5))
    table.purge(spare=1)
    assert in_flight_read.count() == 4
    table.purge()
    assert days_on_disk(tmp_path) == [1, 8, 9]
    assert [Path(path).name for path in table.unused_folders()] == ["date=2024-05-01"]


def test_lease_stays_exclusive_past_initial_ttl_until_released(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    with lease(lease_dir, term=1.5):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), lease(lease_dir):
            pass
    with lease(lease_dir):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    with lease(Location(spark, str(tmp_path / "live")), term=2):
        shutil.copytree(tmp_path / "live", tmp_path / "killed")
    killed_run_dir = Location(spark, str(tmp_path / "killed"))
    with pytest.raises(AlreadyRunningError), lease(killed_run_dir):
        pass
    time.sleep(2)
    with lease(killed_run_dir):
        pass


def test_lease_tolerates_renewal_failures_until_ttl_expires(
    spark, tmp_path, monkeypatch
):
    lease_dir = Location(spark, str(tmp_path))
    failing_publish = Mock(side_effect=OSError("made to fail"))
    with lease(lease_dir, term=3):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_text", failing_publish)
            time.sleep(1.5)
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), lease(lease_dir):
            pass
    assert failing_publish.called
    with pytest.raises(LeaseLostError), lease(lease_dir, term=1):
        monkeypatch.setattr(Location, "publish_text", failing_publish)
        time.sleep(1.5)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "test")
    folders = unscoped_dir, scoped_dir, scratch_folder(spark, "test")
    assert [Location(spark, folder).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = str(Location(spark, get_checkpoint_dir(spark)))
    folders = {scratch_folder(spark, "test") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(f"{checkpoint_dir}/") for folder in folders
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_synthetic_data_matches_workload_config(spark):
    workload = Workload(events_per_advertiser=12_000)
    advertisers = workload.advertisers(spark, active=4, inactive=1)
    catalog = workload.catalog(advertisers).collect()
    assert Counter(row.active for row in catalog) == {True: 400, False: 100}
    assert all(re.fullmatch("[A-Z0-9]{20}", row.advertiser_id) for row in catalog)
    assert all(re.fullmatch("[a-z0-9]{6}", row.product_id) for row in catalog)

    ads = workload.ad_events(advertisers).collect()
    assert set(Counter(row.advertiser_id for row in ads).values()) == {12_000}
    assert {row[:2] for row in ads} == {
        (row.advertiser_id, row.product_id) for row in catalog
    }
    daily_counts = Counter(row.date for row in ads)
    assert set(daily_counts) == {may_date(day) for day in range(1, 31)}
    assert all(1800 < count < 2200 for count in daily_counts.values())
    assert 500 < sum(row.type == "click" for row in ads) < 700


def test_synthetic_data_depends_only_on_seed(spark):
    workload, other_workload = (
        Workload(seed, events_per_advertiser=50) for seed in (1, 2)
    )
    advertisers = workload.advertisers(spark)
    views = row_multiset(workload.product_views(advertisers.coalesce(1)))
    assert views == row_multiset(workload.product_views(advertisers.repartition(4)))
    assert views != row_multiset(other_workload.product_views(advertisers))
