import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from adrank.llm import queries
from adrank.llm.mixing import find_golden_stride, mix_sources, allocate_by_weight
from tests.llm.corpus import sample_rows, table, with_conflicting_columns, split_words
from tests.support import row_multiset, column, settings

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 1, "books": 2, "code": 1}


def make_three_source_corpus(spark):
    rng = random.Random(8)
    sources = ["web"] * 300 + ["books"] * 100 + ["code"] * 100 + ["unweighted"] * 10
    rows = [
        (doc_id, "word " * rng.randrange(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SCHEMA)


def test_allocation_redistributes_excess_from_capped_sources():
    assert allocate_by_weight(100, [5, 2, 1, 0], [10, 50, 1000, 1000]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_by_weight(100, [1, 3], [1000, 1000]) == [25, 75]
    assert allocate_by_weight(100, [1, 1], [10, 0]) == [10, 0]
    with pytest.raises(ValueError):
        allocate_by_weight(1, [-1], [1])


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030])
def test_golden_stride_visits_every_slot_once(slots):
    stride = find_golden_stride(slots)
    assert len({slot * stride % slots for slot in range(slots)}) == slots


def test_slots_are_equal_sized_and_every_prefix_approximates_weights(spark):
    schedule_df = mix_sources(
        make_three_source_corpus(spark), WEIGHTS, budget=0.6, block_words=20
    ).schedule()
    segments_by_slot = defaultdict(list)
    for segment in schedule_df.orderBy("slot", "offset").collect():
        assert segment.offset == sum(
            previous.words for previous in segments_by_slot[segment.slot]
        )
        segments_by_slot[segment.slot].append(segment)
    assert (
        list(segments_by_slot) == list(range(len(segments_by_slot)))
        and len(segments_by_slot) > 500
    )
    assert sum(
        sum(segment.words for segment in segments) != 20
        for segments in segments_by_slot.values()
    ) <= len(WEIGHTS)
    slot_counts, words_read = Counter(), Counter()
    for slot, segments in segments_by_slot.items():
        (source,) = {segment.source for segment in segments}
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * WEIGHTS[name] / 4) < 3
            for name in WEIGHTS
        )
        for segment in segments:
            assert segment.first_word == words_read[segment.doc_id, segment.epoch]
            words_read[segment.doc_id, segment.epoch] += segment.words


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_three_source_corpus(spark)
    baseline = row_multiset(mix_sources(docs, WEIGHTS).schedule())
    assert (
        row_multiset(mix_sources(docs.repartition(7), WEIGHTS).schedule()) == baseline
    )
    assert row_multiset(mix_sources(docs, WEIGHTS, seed=1).schedule()) != baseline


def test_documents_follow_schedule_order(spark, without_broadcast):
    mix = mix_sources(make_three_source_corpus(spark), WEIGHTS, block_words=50)
    repeat_counts = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()
    }
    assert set(repeat_counts.values()) == {0, 1, 2}
    first_segments = (
        mix.schedule().filter("first_word = 0").orderBy("slot", "offset").collect()
    )
    expected = [
        segment.doc_id
        for segment in first_segments
        if segment.epoch < repeat_counts[segment.doc_id]
    ]
    assert column(mix.documents(total_order=True), "doc_id") == expected

    partitions = defaultdict(list)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for doc_id, partition_id in (
            mix.documents().select("doc_id", spark_partition_id()).collect()
        ):
            partitions[partition_id].append(doc_id)
    assert len(partitions) > 1 and sum(map(len, partitions.values())) == len(expected)
    assert all(
        doc_ids == [doc_id for doc_id in expected if doc_id in doc_ids]
        for doc_ids in partitions.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, "", "wordless"), (3, "one two", None), (None, "x", "a")]
    rows += [(4, "same row", "a"), (4, "same row", "a"), (5, "long " * 300_000, "b")]
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "slot", "taken", "target"
    )
    mix = mix_sources(docs, lambda sources: [1] * len(sources), budget=2)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    expected_usage = Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert row_multiset(mix.usage(), "doc_id", "size", "taken") == expected_usage
    assert mix.documents().columns == docs.columns
    assert row_multiset(mix.documents(), "doc_id", "text", "source") == Counter(
        rows[2:] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    mix = mix_sources(table(spark, rows, SCHEMA), {None: 1})
    assert column(mix.usage(), "taken") == [0] * len(rows)
    assert mix.documents().isEmpty()


def test_sample_documents_match_reference_allocation(spark, sample):
    rows = sample_rows(sample, "documents", "doc_id", "text", "source")
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    uncapped = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    remaining_budget, targets = 1.5 * source_sizes.total(), {}
    while True:
        targets |= {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [
                name for name in uncapped if targets[name] > 2 * source_sizes[name]
            ]
        ):
            break
        for name in over_cap:
            targets[name] = 2 * source_sizes[name]
            remaining_budget -= targets[name]
            del uncapped[name]

    result = {row.doc_id: row for row in queries.source_mix(spark, sample).collect()}
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        row = result[doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )
