from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import length

from adrank.llm import queries, sql
from adrank.llm.exact_dedup import (
    ENTRY_BYTES,
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    assert_matches_document_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import row_multiset


def reference_dedup(rows):
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        digest = sha256(text.encode()).hexdigest()
        result.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return result


def test_hash_table_compares_content_and_rejects_new_entries_once_full():
    table = ContentHashTable(capacity_bytes=42 * ENTRY_BYTES)
    groups = [table.group_of(7, bytes([i]), salted=False) for i in range(40)]
    assert [group.content for group in table.groups] == [bytes([i]) for i in range(40)]
    assert table.group_of(7, b"x" * 2 * ENTRY_BYTES, salted=False) is None
    assert table.group_of(8, b"would fit", salted=False) is None
    assert table.group_of(7, bytes([3]), salted=False) is groups[3]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 500_000
    rows = [(1, None), (2, ""), (3, "a"), (4, "a "), (5, "A"), (6, "é"), (7, "e\u0301")]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    rows += [(-9, long_text), (-10, long_text), (11, long_text + "!")]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "keep_id")
    assert row_multiset(find_exact_duplicates(docs)) == reference_dedup(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == Counter(
        row[:1] for row in reference_dedup(rows) if row[3]
    )


def test_hash_collisions_overflow_to_further_levels(spark):
    rows = [(i, f"text {i % 12}") for i in range(40)]
    result = find_exact_duplicates(
        documents(spark, rows), table_bytes=5 * ENTRY_BYTES, content_hash=length
    )
    assert row_multiset(result) == reference_dedup(rows)


def test_deduplicates_skewed_text_with_salting(spark, without_broadcast):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 1000}") for i in range(3000)]
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows), table_bytes=20_000)
    ) == reference_dedup(rows)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample):
    assert_matches_document_sql(
        queries.exact_dedup(spark, sample), sample, sql.EXACT_DUPLICATES_SQL
    )
