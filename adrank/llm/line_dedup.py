"""Line-level deduplication: remove lines similar to an earlier line anywhere in the corpus.

Lines with identical token sets are deduplicated first. ``prefix_join`` then narrows the distinct
sets to candidate groups, and only those lines' texts are fetched to verify Jaccard similarity.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adrank.llm import cells, prefix_join
from adrank.llm.frames import (
    broadcast_if_small,
    pack_passthrough_columns,
    named,
    get_shuffle_partitions,
    store,
)
from adrank.llm.prefix_join import LineSets
from adrank.llm.tasks import Batches, batch_rows, map_batches, map_groups, iter_rows
from adrank.llm.words import Words

DOCUMENT_KEY = ["id", "version"]
MAX_ID = 2**63 - 1

# The token frequency table is split into this many slices for aggregation.
FREQUENCY_TABLE_SLICES = 1024

POSTINGS_PER_BUCKET = 100_000


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    rarity_bits: int = 20,
    cell_members: int = cells.CELL_MEMBERS,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by document id, then line number. Tokens are split on
    ASCII whitespace, with A-Z lowercased. The earlier line may itself have been removed. The text
    is rewritten, and ``removed_column`` lists the zero-based numbers of the removed lines.

    Token frequencies are counted across the corpus in 2 ** ``rarity_bits`` hash slots, broadcast at
    one byte per slot. More slots mean fewer candidates for a large vocabulary, with the same result.

    Every row is returned. Null texts, empty texts and blank lines are unchanged. Null ids sort
    last, and rows that share an id are ordered by text hash. Identical rows count as one document
    and get identical output. Other columns are preserved, but an existing ``removed_column`` is
    replaced.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError(f"the threshold must be from 0.5 to 1, not {threshold}")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    keyed_docs = docs.select(
        coalesce(named(id_column).cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64(named(text_column)).alias("version"),
        named(text_column).alias("text"),
        pack_passthrough_columns(docs, text_column, removed_column),
    )
    texts = keyed_docs.drop("row")

    schema = "id long, version long, number int, size int, line long, check long"
    lines = store(map_batches(texts, _extract_line_metadata, schema), "lines")
    lines = lines.select(
        "line", "check", "size", struct(*DOCUMENT_KEY, "number").alias("item")
    )
    distinct_lines = lines.groupBy("line", "check", "size").agg(
        F.min("item").alias("item"), count("*")
    )
    distinct_lines = store(distinct_lines.toDF(*lines.columns, "copies"), "first-lines")
    repeated = distinct_lines.filter("copies > 1").select(
        "line", "check", col("item").alias("first")
    )
    exact_duplicates = lines.join(repeated, ["line", "check"]).filter(
        col("item") != col("first")
    )

    candidates = _find_candidates(
        texts.select("text"), exact_threshold, 1 << rarity_bits, cell_members
    )
    weight = cells.compute_member_weight(col("size") * 100, cell_members)
    members = store(
        candidates.join(distinct_lines, "line").select("group", "item", weight),
        "line-groups",
    )
    duplicates = exact_duplicates.select("item.*").union(
        _find_duplicate_lines(members, texts, exact_threshold)
    )

    line_numbers = sort_array(collect_set("number")).alias("removed")
    rewritten = _remove_lines(
        keyed_docs.join(
            duplicates.groupBy(DOCUMENT_KEY).agg(line_numbers), DOCUMENT_KEY, "left"
        )
    )
    columns = [
        (
            col("text") if name.lower() == text_column.lower() else col("row")[name]
        ).alias(name)
        for name in docs.columns
        if name.lower() != removed_column.lower()
    ]
    return rewritten.select(*columns, col("removed").alias(removed_column))


def _extract_line_metadata(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        lines = LineSets.of(batch["text"])
        doc_keys = (batch[name].take(lines.text) for name in DOCUMENT_KEY)
        yield *doc_keys, lines.number, lines.sizes, lines.fingerprints(), lines.second_fingerprints()


def _build_frequency_table(texts: DataFrame, table_size: int) -> tuple[np.ndarray, int]:
    """Return the quantised token frequency of each hash slot and the total token count."""

    def count_tokens(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(table_size, np.uint32)
        for batch in batches:
            hashes = Words.of(batch["text"]).hashes()
            np.add.at(
                counts,
                prefix_join.frequency_table_indices(hashes, table_size),
                np.uint32(1),
            )
        slices = enumerate(np.array_split(counts, FREQUENCY_TABLE_SLICES))
        return batch_rows(
            (index, slice_counts.tobytes())
            for index, slice_counts in slices
            if slice_counts.any()
        )

    def merge_counts(batches: Batches) -> Iterator[tuple]:
        total = np.int64(0)
        for counts, index in iter_rows(batches):
            total = total + np.frombuffer(counts, np.uint32)
        yield index, prefix_join.quantise_frequencies(total).tobytes(), int(total.sum())

    partial_counts = map_batches(texts, count_tokens, "slice int, counts binary")
    partial_counts = partial_counts.withColumn("index", col("slice"))
    merged = map_groups(
        partial_counts, ["slice"], merge_counts, "index int, levels binary, tokens long"
    )
    frequencies = np.zeros(table_size, np.uint8)
    num_tokens = 0
    slices = np.array_split(frequencies, FREQUENCY_TABLE_SLICES)
    for row in merged.collect():
        slices[row[0]][:] = np.frombuffer(row["levels"], np.uint8)
        num_tokens += row["tokens"]
    return frequencies, num_tokens


def _find_candidates(
    texts: DataFrame, threshold: Fraction, table_size: int, cell_members: int
) -> DataFrame:
    """Return (``group``, ``line``) rows such that any two similar token sets share a group."""
    frequencies, num_tokens = _build_frequency_table(texts, table_size)
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)
    estimated_postings = num_tokens * (1.1 - threshold)
    num_buckets = max(
        8 * get_shuffle_partitions(texts),
        math.ceil(estimated_postings / POSTINGS_PER_BUCKET),
    )

    def build_postings(batches: Batches) -> Iterator[tuple]:
        postings = prefix_join.emit_postings(
            batches, broadcast_frequencies.value, threshold, num_buckets, cell_members
        )
        return batch_rows(postings)

    postings = map_batches(texts, build_postings, "bucket long, postings binary")
    find_in_bucket = partial(prefix_join.find_candidates, threshold=threshold)
    return map_groups(
        postings, ["bucket"], find_in_bucket, "group long, line long"
    ).distinct()


def _find_duplicate_lines(
    members: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate lines that are similar to an earlier line in one of their groups."""
    contents = store(_fetch_line_contents(members, texts), "candidate-lines")

    def verify(assignments: DataFrame) -> DataFrame:
        with_content = assignments.join(contents, "item")
        with_content = with_content.select(
            *cells.CELL, "probe", "target", "content", "item.*"
        )
        verify_cell = partial(_verify_cell, threshold=threshold)
        schema = "id long, version long, number int"
        matches = map_groups(
            with_content,
            cells.CELL,
            verify_cell,
            schema,
            order=[*DOCUMENT_KEY, "number"],
        )
        return store(matches, "line-matches")

    assignments = store(cells.assign_blocks(members), "line-seats")
    block_matches = verify(assignments)
    split_members = cells.get_split_group_members(assignments)
    if split_members.isEmpty():
        return block_matches
    already_matched = block_matches.distinct().select(
        struct("*").alias("item"), lit(True).alias("settled")
    )
    split_members = store(
        split_members.join(already_matched, "item", "left"), "split-line-groups"
    )
    return block_matches.union(
        verify(cells.in_tiles(split_members, col("settled").isNull()))
    )


def _fetch_line_contents(members: DataFrame, texts: DataFrame) -> DataFrame:
    line_numbers = (
        members.select("item.*")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("number").alias("wanted"))
    )
    lines = transform(
        "wanted",
        lambda line_number: struct(
            struct(*DOCUMENT_KEY, line_number.alias("number")).alias("item"),
            col("lines")[line_number].cast("binary").alias("content"),
        ),
    )
    return (
        texts.join(broadcast_if_small(line_numbers, members.count()), DOCUMENT_KEY)
        .withColumn("lines", _split_lines_once(col("text")))
        .select(inline(lines))
    )


def _split_lines_once(text: Column) -> Column:
    """Split text into lines, using a generator so the optimiser cannot repeat the split per line."""
    return explode(array(split(text, "\n")))


def _verify_cell(seats: Batches, threshold: Fraction) -> Iterator[tuple]:
    """Scan a cell in corpus order, yielding each probe on its first match with an earlier target."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    earlier_token_sets = []
    for is_probe, is_target, content, *line_key in iter_rows(seats):
        tokens = set(content.lower().split())
        min_size, max_size = (
            -(-len(tokens) * numerator // denominator),
            len(tokens) * denominator // numerator,
        )
        if is_probe and any(
            len(tokens & other) * (numerator + denominator)
            >= (len(tokens) + len(other)) * numerator
            for other in earlier_token_sets
            if min_size <= len(other) <= max_size
        ):
            yield tuple(line_key)
        if is_target:
            earlier_token_sets.append(tokens)


def _remove_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines of ``text`` whose line numbers are listed in ``removed``."""
    is_unchanged = col("removed").isNull()
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    rewritten = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return (
        docs.withColumn("lines", _split_lines_once(when(~is_unchanged, col("text"))))
        .withColumn("text", when(is_unchanged, col("text")).otherwise(rewritten))
        .withColumn("removed", coalesce("removed", array().cast("array<int>")))
    )
