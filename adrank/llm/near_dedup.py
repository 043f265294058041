"""Near-duplicate detection using SetSketch LSH, Jaccard estimation and exact verification.

Documents with identical shingle sets are deduplicated first, so only one representative is banded.
Documents that share an LSH band form a candidate group, and ``cells`` partitions the groups for
comparison. Edges within a cell are reduced to a spanning forest, so a large cluster of
near-duplicates never expands into all of its pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from adrank.llm import cells, set_sketch
from adrank.llm.components import find_connected_components
from adrank.llm.frames import (
    broadcast_if_small,
    pack_passthrough_columns,
    join_aggregate,
    named,
    store,
)
from adrank.llm.tasks import Batches, map_batches, map_groups, iter_rows

# Probability that two documents exactly at the threshold share no LSH band.
FALSE_NEGATIVE_RATE = 1e-5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    cell_members: int = cells.CELL_MEMBERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component), ``kept`` (whether that is its own id) and ``text_hash``. Words are split
    on ASCII whitespace, with A-Z lowercased. A text with too few words becomes a single shingle.

    Null or empty texts never match. Neither do rows with a null id, which are kept and have a null
    component. Rows that share an id are one node of the graph. Other columns are ignored, and
    empty input yields empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.select(
        named(id_column).cast("long").alias("id"),
        xxhash64(named(text_column)).alias("text_hash"),
        named(text_column).alias("text"),
    )
    schema = "id long, text_hash long, size long, digest binary, registers binary"
    sketches = store(
        map_batches(texts, partial(_compute_sketches, width=shingle_words), schema),
        "sketches",
    )
    is_eligible = col("id").isNotNull() & (col("size") > 0)
    canonical_ids = (
        sketches.filter(is_eligible).groupBy("digest").agg(F.min("id").alias("node"))
    )
    doc_nodes = join_aggregate(sketches.filter(is_eligible), canonical_ids, "digest")
    doc_nodes = store(doc_nodes.drop("digest"), "folded")
    representatives = doc_nodes.filter(col("id") == col("node"))

    components = _find_duplicate_components(
        representatives, texts, threshold, shingle_words, cell_members
    )
    clustered = doc_nodes.join(components, "node", "left").select(
        "id", "size", "text_hash", coalesce("component", "node").alias("component")
    )
    ineligible = sketches.filter(~is_eligible).select(
        "id", "size", "text_hash", col("id")
    )
    return clustered.union(ineligible).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged."""
    clustered = find_near_duplicates(
        docs, threshold, id_column=id_column, text_column=text_column
    )
    duplicates = store(
        clustered.filter(~col("kept")).select("doc_id", "text_hash"), "near-copies"
    )
    rows = docs.select(
        named(id_column).alias("doc_id"),
        xxhash64(named(text_column)).alias("text_hash"),
        pack_passthrough_columns(docs),
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicates, duplicates.count()),
        duplicates.columns,
        "left_anti",
    )
    return deduplicated.select("row.*")


def _compute_sketches(batches: Batches, width: int) -> Iterator[tuple]:
    for batch in batches:
        shingle_sets = list(set_sketch.hash_shingles(batch["text"], width))
        digests = [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ]
        sketches = [
            set_sketch.sketch(shingles).tobytes() if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield batch["id"], batch["text_hash"], list(
            map(len, shingle_sets)
        ), digests, sketches


def _group_by_lsh_band(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each ``item`` in a shared LSH bucket, with the bucket's minimum id as its ``group``.

    Using the minimum id gives documents that collide in many bands one group, not one per band.
    """
    width = set_sketch.choose_band_width(threshold, FALSE_NEGATIVE_RATE)
    starts = range(1, set_sketch.REGISTERS - width + 2, width)
    bands = [
        xxhash64(lit(start), substring("registers", start, width)) for start in starts
    ]
    banded = sketches.select(
        col("id").alias("item"), explode(array(*bands)).alias("band")
    )
    shared_bands = (
        banded.groupBy("band")
        .agg(F.min("item").alias("group"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return (
        join_aggregate(banded, shared_bands, "band").select("group", "item").distinct()
    )


def _find_duplicate_components(
    sketches: DataFrame,
    texts: DataFrame,
    threshold: float,
    width: int,
    cell_members: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct shingle set that has a near-duplicate."""
    members = store(_group_by_lsh_band(sketches, threshold), "band-groups")
    candidate_ids = broadcast_if_small(
        members.select(col("item").alias("id")), members.count()
    )
    candidates = (
        sketches.join(candidate_ids, "id", "left_semi")
        .join(texts.join(candidate_ids, "id", "left_semi"), ["id", "text_hash"])
        .select(
            col("id").alias("item"), "size", "registers", col("text").cast("binary")
        )
    )
    candidates = store(candidates.distinct(), "candidate-texts")
    weights = candidates.select(
        "item", cells.compute_member_weight(length("text"), cell_members)
    )

    def verify_candidates(seats: DataFrame) -> DataFrame:
        columns = ["item", "component", "probe", "target", "size", "registers", "text"]
        cell_rows = seats.join(candidates, "item").select(*cells.CELL, *columns)
        find_edges = partial(_find_cell_edges, threshold=threshold, width=width)
        return map_groups(cell_rows, cells.CELL, find_edges, "a long, b long")

    assignments = store(
        cells.assign_blocks(members.join(weights, "item")), "band-seats"
    )
    components = find_connected_components(
        verify_candidates(assignments.withColumn("component", col("item")))
    )
    split_members = cells.get_split_group_members(assignments)
    if split_members.isEmpty():
        return components
    # Pairs in a group's largest component are already connected. All others must still be compared.
    split_members = split_members.join(
        components.toDF("item", "component"), "item", "left"
    )
    split_members = store(
        split_members.withColumn("component", coalesce("component", "item")),
        "split-groups",
    )
    largest_components = (
        split_members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    split_members = join_aggregate(split_members, largest_components, "group")
    tile_assignments = cells.in_tiles(split_members, col("component") != col("largest"))
    return find_connected_components(
        components.toDF("a", "b").union(verify_candidates(tile_assignments))
    )


def _find_cell_edges(
    seats: Batches, threshold: float, width: int
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the cell's probe-target matches."""
    items, components, is_probe, is_target, sizes, registers, texts = zip(
        *iter_rows(seats)
    )
    components, is_target, sizes = (
        np.array(components),
        np.array(is_target),
        np.array(sizes),
    )
    registers = np.frombuffer(b"".join(registers), np.uint8).reshape(len(items), -1)
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    @cache
    def get_shingles(index: int) -> np.ndarray:
        return next(
            set_sketch.hash_shingles(pa.array([texts[index]]).view(pa.string()), width)
        )

    def is_similar(left: int, right: int) -> bool:
        overlap = len(
            np.intersect1d(get_shingles(left), get_shingles(right), assume_unique=True)
        )
        return (
            overlap * denominator >= (sizes[left] + sizes[right] - overlap) * numerator
        )

    probed = np.zeros(len(items), bool)
    for probe in np.flatnonzero(is_probe):
        not_compared = is_target & ~(probed & is_target[probe])
        probed[probe] = True
        size_compatible = (
            np.minimum(sizes, sizes[probe]) * denominator
            >= np.maximum(sizes, sizes[probe]) * numerator
        )
        candidates = np.flatnonzero(
            not_compared & size_compatible & (components != components[probe])
        )
        if not len(candidates):
            continue
        estimates = set_sketch.estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        for candidate in candidates[
            estimates >= set_sketch.min_plausible_estimate(threshold)
        ]:
            if components[candidate] != components[probe] and is_similar(
                probe, candidate
            ):
                components[components == components[candidate]] = components[probe]
                yield items[probe], items[candidate]
