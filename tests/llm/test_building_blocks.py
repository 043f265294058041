import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from adrank.llm import cells
from adrank.llm.components import find_connected_components
from adrank.llm.frames import find_interval_index, join_aggregate
from adrank.llm.tasks import map_groups, iter_rows
from adrank.llm.words import Words
from tests import support
from tests.llm.corpus import connected_components, table, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("abAB \t\n\r\x0b\x0c\x00\x1c\xa0É", max_size=60), min_size=1
    )
)
def test_word_splitting_and_hashing_match_python_split(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.per_text().tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    chunk_sequences = product(["a" * 8, "b" * 8, "c" * 8], repeat=3)
    words = [
        "".join(chunks) + suffix
        for chunks in chunk_sequences
        for suffix in ("", "x", "\0")
    ]
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes().tolist())) == len(
        words
    )


def test_find_interval_index_selects_last_start_at_or_below_value(spark):
    starts = [0, 3, 3, 4, 9]
    result = spark.range(12).select(find_interval_index(col("id"), starts).alias("at"))
    assert support.column(result, "at") == [0, 0, 0, 2, 3, 3, 3, 3, 3, 4, 4, 4]


def test_join_aggregate_splits_skewed_key(spark, without_broadcast):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, "id")
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with support.settings(spark, skew_conf):
        joined = join_aggregate(df, df.groupBy("key").count(), "key")
        partition_ids = support.column(
            joined.withColumn("task", spark_partition_id()), "task"
        )
    assert len(partition_ids) == 60_000 and max(Counter(partition_ids).values()) < 4000


def test_map_groups_keeps_groups_complete_and_sorted_across_batches(spark):
    df = spark.range(50).select(
        (col("id") % 3).alias("key"), (-col("id")).alias("value")
    )

    def collect_values(batches):
        yield ([value for (value,) in iter_rows(batches)],)

    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        groups = map_groups(
            df, ["key"], collect_values, "held array<long>", order=["value"]
        ).collect()
    expected = [sorted(-value for value in range(key, 50, 3)) for key in range(3)]
    assert sorted(row["held"] for row in groups) == sorted(expected)


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(-100, 100)]
    star = [(999, node) for node in range(500, 700)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = chain + star + random_edges + random_edges[:5]
    result = find_connected_components(
        table(spark, [*edges, (7000, 7000)], "a long, b long"), links_per_task
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert support.row_multiset(result) == Counter(expected.items())


def make_group_members(spark):
    group = when(col("id") < 200, 0).otherwise(1).alias("group")
    return spark.range(203).select(
        group, col("id").alias("item"), cells.compute_member_weight(lit(1), 20)
    )


def test_blocks_split_large_group_and_replicate_its_min_item(spark):
    assignments = cells.assign_blocks(make_group_members(spark))
    sizes = support.row_multiset(assignments, "group", "cell")
    assert len(sizes) == 11 and max(sizes.values()) <= 40
    assert support.row_multiset(assignments, "item")[0,] == 10
    assert sorted(
        support.column(cells.get_split_group_members(assignments), "item")
    ) == list(range(200))


def test_tiles_pair_each_probe_with_every_group_member_once(spark):
    assignments = cells.in_tiles(make_group_members(spark), col("item") < 50).collect()
    pair_counts = Counter(
        (probe["item"], target["item"])
        for probe, target in product(assignments, assignments)
        if probe["probe"] and target["target"] and probe["cell"] == target["cell"]
    )
    assert pair_counts == Counter(product(range(50), range(200)))
    assert max(Counter(row["cell"] for row in assignments).values()) <= 70
