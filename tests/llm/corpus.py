"""Small synthetic corpora and brute-force reference implementations shared across tests."""

import os
import random
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, make_df

# Names that the operators use for temporary columns, and some that need quoting.
CONFLICTING_COLUMNS = """
    id row key size hash count group item cell weight content version number position point arc
    index block start lines removed salt fold vector message a.b odd`name
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return make_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols]]
    )


def sample_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{sf_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 10**6)
    return words


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def is_similar(left: set, right: set, threshold: float) -> bool:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    overlap = len(left & right)
    return (
        overlap > 0
        and overlap * denominator >= (len(left) + len(right) - overlap) * numerator
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def near_duplicate_groups(rows: list[tuple], threshold: float) -> dict[int, int]:
    shingles = {doc_id: set(map(hash, build_shingles(text))) for doc_id, text in rows}
    pairs = combinations(shingles, 2)
    return connected_components(
        shingles, (p for p in pairs if is_similar(*map(shingles.get, p), threshold))
    )


def reference_line_dedup(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    """Map each id to its cleaned text and removed line indices, comparing lines sharing a token."""
    inverted_index: dict[bytes, list[frozenset]] = {}
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            tokens = frozenset(split_words(line))
            # A match lacks at most half of the tokens, so probing more than half always finds it.
            posting_lists = sorted(
                (inverted_index.setdefault(token, []) for token in tokens), key=len
            )
            candidates = {
                other
                for postings in posting_lists[: len(posting_lists) // 2 + 1]
                for other in postings
            }
            if any(is_similar(tokens, other, threshold) for other in candidates):
                removed.append(i)
            if tokens not in seen:
                seen.add(tokens)
                for postings in posting_lists:
                    postings.append(tokens)
        removed_set = set(removed)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_set
        )
        cleaned[doc_id] = (text and cleaned_text, removed)
    return cleaned


def assert_matches_document_sql(result: DataFrame, sf_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(map(tuple, result.collect()), expected.fetchall())
