import random
from collections import Counter

import numpy as np
import pytest

from adrank.llm import queries, set_sketch, sql
from adrank.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from adrank.llm.words import mix64
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, random_words
from tests.support import row_multiset


def elements(start, end):
    return mix64(np.arange(start, end, dtype=np.uint64) + 1)


def test_merged_sketches_equal_sketch_of_union():
    sketches = set_sketch.sketch(elements(0, 700)), set_sketch.sketch(
        elements(500, 2000)
    )
    assert np.array_equal(
        set_sketch.merge(*sketches), set_sketch.sketch(elements(0, 2000))
    )


@pytest.mark.parametrize(
    "size, other, common", [(20, 17, 17), (900, 950, 850), (5000, 2000, 700)]
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_minhash(size, other, common):
    estimates = []
    for start in range(0, 2_000_000, 10_000):
        right_start = start + size - common
        left = elements(start, start + size)
        right = elements(right_start, right_start + other)
        estimator_args = (
            set_sketch.sketch(left),
            size,
            set_sketch.sketch(right)[None],
            np.array([other]),
        )
        estimates.append(set_sketch.estimate_jaccard(*estimator_args)[0])
    true_jaccard = common / (size + other - common)
    assert abs(np.mean(estimates) - true_jaccard) < 0.01
    assert (
        np.std(estimates)
        < 1.15 * (true_jaccard * (1 - true_jaccard) / set_sketch.REGISTERS) ** 0.5
    )


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(size, " ".join(words[: size + 4])) for size in (14, 17, 20, 23, 28)]
    result = find_near_duplicates(documents(spark, rows), 0.85)
    components = dict(row_multiset(result, "doc_id", "component_id").keys())
    assert components == {14: 14, 17: 17, 20: 17, 23: 17, 28: 28}


@pytest.mark.parametrize("cell_members", [4, 256])
def test_matches_brute_force(spark, without_broadcast, cell_members):
    rng, texts = random.Random(6), []
    for length, copies in [(8, 10), (60, 40), (150, 120), (400, 20), (2000, 5)]:
        base_words = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(2 + length // 25))
            for _ in range(copies)
        ]
    rng.shuffle(texts)
    rows = [(i - 50, " ".join(text)) for i, text in enumerate(texts)]
    result = find_near_duplicates(documents(spark, rows), cell_members=cell_members)
    expected = corpus.near_duplicate_groups(rows, 0.8)
    assert 10 < len(set(expected.values())) < 100
    assert row_multiset(result, "doc_id", "component_id") == Counter(expected.items())


def test_handles_edge_case_rows(spark):
    long_doc_words = random_words(random.Random(7), 200_000, 10**6)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "Two Words"),
            (6, "two\twords\n"),
        ],
        *[
            (7, "words two"),
            (8, "É"),
            (9, "é"),
            (None, "two words"),
            (10, "twice"),
            (10, "twice"),
        ],
        *[(11, " ".join(long_doc_words)), (12, " ".join(long_doc_words[100:]))],
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "text_hash"
    )
    assert row_multiset(
        find_near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(
        [
            *[
                (1, 0, 1, True),
                (2, 0, 2, True),
                (3, 0, 3, True),
                (4, 0, 4, True),
                (5, 1, 5, True),
            ],
            *[(6, 1, 5, False), (7, 1, 7, True), (8, 1, 8, True), (9, 1, 9, True)],
            *[(None, 1, None, True), (10, 1, 10, True), (10, 1, 10, True)],
            *[(11, 199_996, 11, True), (12, 199_896, 11, False)],
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] not in (6, 12)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample):
    corpus.assert_matches_document_sql(
        queries.near_dedup(spark, sample), sample, sql.NEAR_DUPLICATES_SQL
    )
