import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adrank.llm import prefix_join, queries
from adrank.llm.line_dedup import dedup_lines
from adrank.llm.words import Words
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_words,
    reference_line_dedup,
)
from tests.support import row_multiset, index_by_key, get_physical_plan


def collect_cleaned(result):
    return index_by_key(result.select("doc_id", "text", "removed_lines").collect(), 1)


def make_near_threshold_lines(rng, lengths, num_variants):
    lines = []
    for length in lengths:
        base = random_words(rng, length, vocabulary=10 * length)
        for _ in range(num_variants):
            lines.append(
                " ".join(apply_random_edits(rng, base, rng.randrange(2 + length // 4)))
            )
    rng.shuffle(lines)
    return lines


def candidate_groups(lines, threshold, hot_token_threshold):
    texts = pa.array(lines)
    counts = np.bincount(
        prefix_join.frequency_table_indices(Words.of(texts).hashes(), 4096),
        minlength=4096,
    )
    levels = prefix_join.quantise_frequencies(counts)
    exact_threshold = Fraction(str(threshold))
    buckets = {}
    for partition in (texts[:20], texts[20:]):
        batches = [pa.record_batch({"text": partition})]
        for bucket, packed in prefix_join.emit_postings(
            batches, levels, exact_threshold, 16, hot_token_threshold
        ):
            buckets.setdefault(bucket, []).append(packed)
    groups = {}
    for packed_postings in buckets.values():
        batches = [pa.record_batch({"postings": packed_postings})]
        for group, line in prefix_join.find_candidates(batches, exact_threshold):
            groups.setdefault(line, set()).add(group)
    fingerprints = prefix_join.LineSets.of(texts).fingerprints().tolist()
    return [groups.get(fingerprint, set()) for fingerprint in fingerprints], buckets


@pytest.mark.parametrize("crowd, per_token", [(3, 1000), (1000, 3), (1000, 1000)])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.93])
def test_candidate_filters_have_no_false_negatives(
    threshold, crowd, per_token, monkeypatch
):
    monkeypatch.setattr(prefix_join, "POSTINGS_PER_TOKEN", per_token)
    lengths = [*range(2, 30), 60, 75, 82, 90, 100, 165, 190, 330, 700]
    lines = list(filter(None, make_near_threshold_lines(random.Random(2), lengths, 14)))
    groups, _ = candidate_groups(lines, threshold, crowd)
    token_sets = [set(line.split()) for line in lines]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if token_sets[i] != token_sets[j]
        and corpus.is_similar(token_sets[i], token_sets[j], threshold)
    ]
    assert len(similar_pairs) > 50
    assert all(groups[i] & groups[j] for i, j in similar_pairs)


def test_candidate_filters_reject_unrelated_lines_of_any_length():
    rng = random.Random(3)
    lines = [
        " ".join(random_words(rng, length, 3000)) for length in [12, 70, 400, 1500] * 60
    ]
    assert sum(map(bool, candidate_groups(lines, 0.8, 1000)[0])) <= 4


def test_hot_token_is_distributed_across_all_buckets():
    lines = [
        f"one two three four five six seven eight nine ten item{n}" for n in range(3000)
    ]
    _, buckets = candidate_groups(lines, 0.8, 256)
    sizes = [sum(map(len, packed_postings)) for packed_postings in buckets.values()]
    assert max(sizes) < 2 * sum(sizes) / 16


def test_removes_later_duplicates_with_inclusive_threshold(spark):
    rows = [
        (2, "a b c d e\nA  b\tc d\r\nx y z"),
        (1, "a b c d\n\nkeep this\n\nd c b a a"),
        (3, "a b c d e f\nx y z w"),
        (4, "a b c q"),
    ]
    assert collect_cleaned(dedup_lines(documents(spark, rows))) == {
        (1,): ("a b c d\n\nkeep this\n", [4]),
        (2,): ("x y z", [0, 1]),
        (3,): ("x y z w", [0]),
        (4,): ("a b c q", []),
    }


@pytest.mark.parametrize("cell_members", [4, 256])
def test_matches_brute_force(spark, without_broadcast, cell_members):
    lines = make_near_threshold_lines(
        random.Random(4), [3, 5, 9, 20, 45, 85, 170, 400], 30
    )
    rows = [(-i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    result = dedup_lines(
        documents(spark, rows), cell_members=cell_members, rarity_bits=8
    )
    assert collect_cleaned(result) == {
        (key,): row for key, row in reference_line_dedup(rows, 0.8).items()
    }


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    words = random_words(rng, 100_000, 10**6)
    multiline_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        *[(1, None), (2, ""), (3, " \n\t\n"), (None, "same words\nnameless")],
        *[(4, "same words"), (4, "same words"), (4, "other text")],
        *[
            (5, " ".join(words)),
            (6, " ".join(apply_random_edits(rng, words, 50)) + "\nend"),
        ],
        *[(7, multiline_text), (8, multiline_text)],
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows), "removed_lines")
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    expected = [
        *rows[:3],
        (None, "nameless"),
        *rows[4:8],
        (6, "end"),
        (7, multiline_text),
        (8, ""),
    ]
    assert row_multiset(result, "doc_id", "text", "`a.b`") == Counter(
        (*row, "extra") for row in expected
    )


def test_downstream_filter_does_not_recompute_split(spark):
    result = dedup_lines(documents(spark, [(1, "a\nb"), (2, "a\nc")])).filter(
        "text = 'c'"
    )
    assert get_physical_plan(result).count("split(") == 1
    assert row_multiset(result, "doc_id") == {(2,): 1}


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference(spark, sample):
    expected = reference_line_dedup(
        corpus.sample_rows(sample, "documents", "doc_id", "text"), 0.8
    )
    assert collect_cleaned(queries.line_dedup(spark, sample)) == {
        (k,): row for k, row in expected.items()
    }
