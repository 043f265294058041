"""Near-duplicate embeddings: learned binary codes, multi-index Hamming tables, then exact cosines.

Identical vectors are deduplicated first. Only the codes are indexed, and a full vector is shuffled
only to the buckets where it has a candidate. Each pair is assigned to the first table in which it
collides, so matches are counted locally and never materialised. Pairs within a dense cluster (see
``crowds``) are never compared, so a cluster of near-duplicates costs no more than the same number
of unrelated vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from adrank.llm import cells
from adrank.llm.components import UnionFind, find_connected_components
from adrank.llm.crowds import DenseClusters, find_dense_clusters
from adrank.llm.frames import join_aggregate, named, store
from adrank.llm.quantisation import Quantiser, fit_quantiser, l2_normalize
from adrank.llm.tasks import Batches, map_batches, map_groups
from adrank.operators.joins import join_lookup

# Each row adds ``links`` matches to vector ``item`` and connects its cluster ``a`` to cluster ``b``.
# A vector outside all dense clusters is treated as a singleton cluster.
MATCH_SCHEMA = "item long, links long, a long, b long"


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    sample_size: int = 4096,
    cell_members: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Match vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows matched
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own). There are no false positives. Recall is about ``recall`` for pairs at the
    threshold and higher for more similar pairs. The codes and cluster centroids are learned from
    ``sample_size`` distinct vectors sampled by hash; all vectors are indexed.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Neither does a row with a null id, which is kept and has a null component. Vectors of different
    dimensions never match. Rows that share an id are counted separately. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    rows = embeddings.select(
        named(id_column).cast("long").alias("vec_id"),
        named(vector_column).alias("vector"),
    )
    is_valid = col("vec_id").isNotNull() & _is_valid_vector(col("vector"))
    grouped = rows.filter(is_valid).groupBy("vector")
    grouped = grouped.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = store(
        grouped.withColumn("item", monotonically_increasing_id()), "distinct-vectors"
    )

    match_dfs = [
        nodes.limit(0).selectExpr("item", "0L AS links", "item AS a", "item AS b")
    ]
    for dim, count in (
        nodes.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(size("vector") == dim)
        sample = (
            same_dim_nodes.select("vector")
            .orderBy(xxhash64("vector"))
            .limit(sample_size)
            .toArrow()
        )
        unit_vectors = _to_unit_vectors(sample["vector"].combine_chunks())
        quantiser = fit_quantiser(unit_vectors, count, threshold, recall)
        encoded = store(
            _encode_vectors(
                same_dim_nodes, quantiser, find_dense_clusters(unit_vectors, threshold)
            ),
            "vector-codes",
        )
        assignments = _assign_buckets(
            encoded, cells.compute_member_weight(lit(8 * dim), cell_members)
        )
        match_dfs.append(_match_within_clusters(encoded))
        match_dfs.append(
            _match_across_clusters(
                assignments, encoded, same_dim_nodes, quantiser.radius, threshold
            )
        )
    matches = store(reduce(DataFrame.union, match_dfs), "vector-links")

    degrees = matches.groupBy("item").agg(
        F.sum("links").alias("links"), F.min("a").alias("crowd")
    )
    labelled = (
        nodes.join(degrees, "item", "left")
        .withColumn("crowd", coalesce("crowd", "item"))
        .join(
            find_connected_components(matches).toDF("crowd", "component"),
            "crowd",
            "left",
        )
        .withColumn("component", coalesce("component", "crowd"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    valid_rows = rows.filter(is_valid).join(
        join_aggregate(labelled, component_ids, "component"), "vector"
    )
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), col("vec_id")
    )
    result = valid_rows.select("vec_id", n_links, "component_id").union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity.
    min_value = array_min(vector)
    max_value = array_max(vector)
    infinity = float("inf")
    has_no_nulls = size(array_compact(vector)) == size(vector)
    is_valid = (
        has_no_nulls
        & (min_value > -infinity)
        & (max_value < infinity)
        & ((min_value < 0) | (max_value > 0))
    )
    return coalesce(is_valid, lit(False))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return l2_normalize(_to_matrix(vectors))


def _encode_vectors(
    nodes: DataFrame, quantiser: Quantiser, clusters: DenseClusters
) -> DataFrame:
    def encode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"])
            item_ids = batch["item"].to_numpy()
            yield item_ids, batch["copies"], clusters.names(
                unit_vectors, item_ids
            ), list(quantiser.keys(unit_vectors))

    return map_batches(
        nodes, encode, "item long, copies long, crowd long, keys array<int>"
    )


def _match_within_clusters(encoded: DataFrame) -> DataFrame:
    """Return ``MATCH_SCHEMA`` rows matching each member of a dense cluster with all the others."""
    members = encoded.filter(col("crowd") < 0)
    cluster_sizes = members.groupBy("crowd").agg(F.sum("copies").alias("size"))
    with_sizes = join_aggregate(members, cluster_sizes, "crowd")
    return with_sizes.selectExpr(
        "item", "size - copies AS links", "crowd AS a", "crowd AS b"
    )


def _assign_buckets(encoded: DataFrame, weight: Column) -> DataFrame:
    """Assign each code to one bucket per table. A bucket's largest cluster is only a probe target."""
    bucket = shiftleft(col("table").cast("long"), 32) + col("key")
    entries = encoded.select("*", posexplode("keys").alias("table", "key"), weight)
    entries = entries.withColumn("group", bucket)
    cluster_sizes = entries.filter(col("crowd") < 0).groupBy("group", "crowd").count()
    largest_cluster = F.max(struct("count", "crowd"))["crowd"].alias("largest")
    largest_by_bucket = store(
        cluster_sizes.groupBy("group").agg(largest_cluster), "crowded-buckets"
    )
    is_target_only = col("crowd").eqNullSafe(col("largest"))
    entries = join_lookup(entries, largest_by_bucket, ["group"], "left").withColumn(
        "passive", is_target_only
    )
    return cells.in_tiles(entries, ~col("passive"))


def _match_across_clusters(
    assignments: DataFrame,
    encoded: DataFrame,
    nodes: DataFrame,
    radius: int,
    threshold: float,
) -> DataFrame:
    """Return cross-cluster ``MATCH_SCHEMA`` rows, filtered by Hamming distance, then exact cosine."""
    cell_key = struct(*cells.CELL).alias("seat")
    columns = ["item", "crowd", "keys", "table", "passive", "probe", "target"]
    schema = (
        "group long, cell long, table int, item long, "
        "passive boolean, probe boolean, target boolean"
    )
    retrieve = partial(_retrieve_candidates, radius=radius)
    candidates = map_groups(
        assignments.select(*cells.CELL, cell_key, *columns),
        cells.CELL,
        retrieve,
        schema,
    )
    with_vectors = candidates.join(encoded, "item").join(
        nodes.select("item", "vector"), "item"
    )
    rerank = partial(_rerank_candidates, radius=radius, threshold=threshold)
    with_vectors = with_vectors.select(*cells.CELL, *columns, "vector", "copies")
    return map_groups(with_vectors, cells.CELL, rerank, MATCH_SCHEMA)


@dataclass(frozen=True)
class _Cell:
    """A cell's rows and the cross-cluster candidate pairs that first collide in its table."""

    seats: pa.RecordBatch
    probes: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, batches: Batches, radius: int) -> "_Cell":
        members = pa.concat_batches(list(batches))
        keys = _to_matrix(members["keys"])
        table_index = members["table"][0].as_py()
        cluster_ids = members["crowd"].to_numpy()
        probe_indices, target_indices = (
            np.flatnonzero(members[role]) for role in ("probe", "target")
        )
        distances = np.zeros((len(probe_indices), len(target_indices)), np.uint16)
        for probe_keys, target_keys in zip(
            keys[probe_indices].T, keys[target_indices].T.copy()
        ):
            distances += np.bitwise_count(probe_keys[:, None] ^ target_keys)
        is_cross_cluster = (
            cluster_ids[probe_indices, None] != cluster_ids[target_indices]
        )
        candidate_rows, candidate_columns = np.nonzero(
            (distances <= radius) & is_cross_cluster
        )
        probes = probe_indices[candidate_rows]
        targets = target_indices[candidate_columns]
        for earlier_keys in keys.T[: table_index if len(probes) else 0]:
            keys_differ = earlier_keys[probes] != earlier_keys[targets]
            probes = probes[keys_differ]
            targets = targets[keys_differ]
        return cls(members, probes, targets)


def _retrieve_candidates(batches: Batches, radius: int) -> Iterator[tuple]:
    """Yield the rows that appear in a candidate pair, flagged as probe, target or both."""
    cell = _Cell.of(batches, radius)
    probes = set(np.unique(cell.probes).tolist())
    targets = set(np.unique(cell.targets).tolist())
    cell_fields = (
        *cell.seats["seat"][0].as_py().values(),
        cell.seats["table"][0].as_py(),
    )
    for index in probes | targets:
        item_id, is_target_only = (
            cell.seats[name][index].as_py() for name in ("item", "passive")
        )
        yield *cell_fields, item_id, is_target_only, index in probes, index in targets


def _rerank_candidates(
    batches: Batches, radius: int, threshold: float
) -> Iterator[tuple]:
    cell = _Cell.of(batches, radius)
    unit_vectors = _to_unit_vectors(cell.seats["vector"])
    item_ids, copies, cluster_ids = (
        cell.seats[name].to_numpy() for name in ("item", "copies", "crowd")
    )
    is_match = (unit_vectors @ unit_vectors.T)[cell.probes, cell.targets] >= threshold
    probes = cell.probes[is_match]
    targets = cell.targets[is_match]
    match_counts = np.zeros(len(item_ids), np.int64)
    np.add.at(match_counts, probes, copies[targets])
    is_target_only = np.asarray(cell.seats["passive"])[targets]
    np.add.at(match_counts, targets[is_target_only], copies[probes[is_target_only]])
    union_find = UnionFind(len(item_ids))
    union_find.unite(probes, targets)
    matched = np.union1d(probes, targets)
    match_columns = (
        item_ids[matched],
        match_counts[matched],
        cluster_ids[matched],
        cluster_ids[union_find.roots(matched)],
    )
    yield from zip(*(column.tolist() for column in match_columns))
