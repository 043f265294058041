import zlib
from collections import Counter, defaultdict

import pytest

from adrank.llm import queries
from adrank.llm.sharding import HashRing, RingRange, assign_shards, write_shards
from tests.llm.corpus import documents, sample_rows, with_conflicting_columns
from tests.support import row_multiset, get_physical_plan


def shard_sizes(assigned_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in row_multiset(assigned_df, "shard", "slot").elements():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(slots_by_shard) <= set(range(num_shards))
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def test_overflow_moves_clockwise_to_next_node_with_capacity():
    ring = HashRing(3, 1)
    first, second, third, _ = ring.homes
    assert ring.fill({0: 1, 2: 8}, slack=0) == [
        RingRange(1, 1, first),
        RingRange(2, 3, third),
        RingRange(5, 2, first),
        RingRange(7, 3, second),
    ]


@pytest.mark.parametrize("count", [0, 5, 10_001])
def test_shard_sizes_differ_by_at_most_one(spark, count):
    counts = shard_sizes(assign_shards(ids(spark, count), 16), 16)
    assert sum(counts) == count and max(counts) - min(counts) <= 1


def test_slack_bounds_load_and_only_full_shards_overflow(spark):
    assigned_df = assign_shards(ids(spark, 8000), 8, virtual_nodes=4, slack=0.1)
    counts = shard_sizes(assigned_df, 8)
    assert max(counts) == 1100
    overflowing_shards = row_multiset(
        assigned_df.filter("shard != home_shard"), "home_shard"
    )
    assert overflowing_shards and all(
        counts[home_shard] == 1100 for (home_shard,) in overflowing_shards
    )


def test_adding_a_shard_or_a_few_rows_reassigns_few_rows(spark):
    def get_assignments(count, num_shards):
        return set(
            row_multiset(
                assign_shards(ids(spark, count), num_shards), "doc_id", "shard"
            )
        )

    baseline = get_assignments(20_000, 16)
    assert len(baseline - get_assignments(20_000, 17)) < 20_000 * (1 / 17 + 0.06)
    assert len(baseline - get_assignments(20_200, 16)) < 20_000 * 0.02


def test_handles_edge_case_rows_and_skewed_key(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}")
        for doc_id in range(300)
    ]
    rows += [(None, None), (None, ""), (1, "text 1"), (301, "long " * 200_000)]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "SLOT")
    assigned_df = assign_shards(docs, 16, key_column="text")
    assert assigned_df.columns == [*docs.columns[:-2], "shard", "slot", "home_shard"]
    assert row_multiset(assigned_df, "doc_id", "text", "position") == Counter(
        (*row, "extra") for row in rows
    )
    assert shard_sizes(assigned_df, 16) == [19] * 16
    reassigned_df = assign_shards(docs.repartition(5), 16, key_column="text")
    assert row_multiset(reassigned_df, "doc_id", "shard", "slot") == row_multiset(
        assigned_df, "doc_id", "shard", "slot"
    )


def test_key_groups_are_colocated_and_singletons_balance_shards(spark):
    rows = [
        (doc_id, f"text {doc_id // 8 if doc_id < 1600 else doc_id}")
        for doc_id in range(4000)
    ]
    assigned_df = assign_shards(documents(spark, rows), 16, key_column="text")
    assert shard_sizes(assigned_df, 16) == [250] * 16
    assert len(row_multiset(assigned_df, "text", "shard")) == len(
        row_multiset(assigned_df, "text")
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    assigned_df = assign_shards(ids(spark, 100), 4)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert row_multiset(written_df, "doc_id", "slot") == row_multiset(
        assigned_df.filter("shard = 2"), "doc_id", "slot"
    )


def test_sample_documents_are_sharded_evenly_without_python_udfs(spark, sample):
    result = queries.ring_shards(spark, sample)
    rows = sample_rows(sample, "documents", "doc_id", "text")
    encoded_rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert row_multiset(result, "doc_id", "size", "text_crc32") == expected
    counts = shard_sizes(result, 16)
    assert max(counts) - min(counts) <= 1
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
