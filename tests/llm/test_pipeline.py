import random
from collections import Counter
from hashlib import sha256

import corpus_pipeline
from adrank.llm import queries
from adrank.llm.__main__ import main
from adrank.llm.frames import store
from tests.llm import corpus
from tests.support import row_multiset, data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, docs, input_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], input_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def collect_texts(docs):
    return list(row_multiset(docs, "doc_id", "text").elements())


def word_count(docs):
    return sum(len(text.split()) for _, text in collect_texts(docs))


def assert_round_trip(mixed_df, encoded_df):
    digests = Counter(
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in collect_texts(mixed_df)
    )
    assert row_multiset(encoded_df, "doc_id", "decoded_sha256") == digests


def test_each_stage_consumes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    # Synthetic near-duplicates that differ only in line breaks, so only shingling can match them.
    words = corpus.random_words(random.Random(14), 60)
    rewrapped = [" ".join(words), " ".join(words[:30]) + "\n" + " ".join(words[30:])]
    synthetic_rows = [
        (9000 + i, text, "en", "src0", len(text)) for i, text in enumerate(rewrapped)
    ]
    docs = queries.read_table(spark, input_dir, "documents")
    docs = docs.union(corpus.table(spark, synthetic_rows, SCHEMA))
    _, non_toxic_df, line_deduped_df, deduped_df, mixed_df, encoded_df = stage_results(
        spark, docs, input_dir
    )

    toxic_ids = row_multiset(
        queries.toxicity_scores(spark, input_dir).filter("predicted = 1"), "doc_id"
    )
    assert (
        toxic_ids
        and row_multiset(docs, "doc_id") - row_multiset(non_toxic_df, "doc_id")
        == toxic_ids
    )

    reference = corpus.reference_line_dedup(collect_texts(non_toxic_df), 0.8).items()
    expected = Counter(
        (doc_id, text, len(text)) for doc_id, (text, _) in reference if text.strip()
    )
    assert row_multiset(
        line_deduped_df, "doc_id", "text", "n_chars"
    ) == expected and len(expected) < len(reference)

    canonical_ids = set(
        corpus.near_duplicate_groups(collect_texts(line_deduped_df), 0.8).values()
    )
    assert sorted(collect_texts(deduped_df)) == sorted(
        row for row in collect_texts(line_deduped_df) if row[0] in canonical_ids
    )
    assert 9000 in canonical_ids and 9001 not in canonical_ids

    assert set(collect_texts(mixed_df)) <= set(collect_texts(deduped_df))
    assert 1.45 < word_count(mixed_df) / word_count(deduped_df) < 1.55
    assert_round_trip(mixed_df, encoded_df)


def test_every_stage_handles_edge_case_rows(spark):
    long_text = " ".join(corpus.random_words(random.Random(15), 100_000, 10**6))
    rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (None, "no id", None, None, 5),
    ]
    rows += [(-3, "same row", "en", "b", 8)] * 2 + [(-4, long_text, "en", "a", None)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, SCHEMA), "score", "removed_lines", "kept"
    )
    *_, deduped_df, mixed_df, encoded_df = stage_results(
        spark, docs, data_dir("sf0.001")
    )
    assert row_multiset(deduped_df, *docs.columns[:5], "removed_lines") == Counter(
        (*r, "extra") for r in rows
    )
    assert set(collect_texts(mixed_df)) == {row[:2] for row in rows[2:]}
    assert_round_trip(mixed_df, encoded_df)


def test_handles_empty_input(spark):
    assert stage_results(spark, corpus.table(spark, [], SCHEMA), data_dir("sf0.001"))[
        -1
    ].isEmpty()


def test_end_to_end_run_drops_most_toxic_and_keeps_most_non_toxic_documents(
    spark, sample
):
    retained_ids = row_multiset(corpus_pipeline.run(spark, sample), "doc_id")
    labels = corpus.sample_rows(sample, "labels", "doc_id", "toxic")
    outcomes = Counter((toxic, (doc_id,) in retained_ids) for doc_id, toxic in labels)
    assert (
        outcomes[1, False] > outcomes[1, True]
        and outcomes[0, True] > 2 * outcomes[0, False]
    )


def test_operator_runs_from_cli(spark, tmp_path):
    main(["exact_dedup", "--data", data_dir("sf0.001"), "--out", str(tmp_path / "out")])
    expected = queries.exact_dedup(spark, data_dir("sf0.001"))
    assert row_multiset(spark.read.parquet(str(tmp_path / "out"))) == row_multiset(
        expected
    )
