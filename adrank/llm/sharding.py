"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows are sorted around the ring, so each arc maps to a contiguous range of positions. Overflow is
resolved from per-arc row counts alone, and each row then looks up its shard by position. Executors
run only built-in Spark expressions.
"""

import math
from collections.abc import Mapping
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

from adrank.llm.frames import (
    pack_passthrough_columns,
    find_interval_index,
    join_aggregate,
    long_array_literal,
    named,
    get_shuffle_partitions,
)
from adrank.operators.ordering import with_position

RING_START = -(2**63)


class RingRange(NamedTuple):
    """A contiguous range of ring positions assigned to one shard."""

    start: int
    rows: int
    shard: int


class HashRing:
    """A ring of virtual nodes. Each arc ends at a node, whose shard is the arc's home shard."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard and one virtual node")
        nodes = sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        self.shards = num_shards
        self.arc_starts = [RING_START, *(point for point, _ in nodes)]
        # The arc after the last node wraps around to the first node.
        self.homes = [shard for _, shard in [*nodes, nodes[0]]]

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        if slack:
            return [math.ceil((1 + slack) * num_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def fill(self, arc_counts: Mapping[int, int], slack: float) -> list[RingRange]:
        """Assign each arc to its home shard, forwarding overflow one node at a time until it fits.

        Arc indices may continue into additional laps of the ring. Earlier laps take priority.
        """
        remaining_capacity = self.capacities(sum(arc_counts.values()), slack)
        arcs = sorted(arc_counts)
        starts = accumulate((arc_counts[arc] for arc in arcs), initial=1)
        pending = [(arc, start, arc_counts[arc]) for arc, start in zip(arcs, starts)]
        ranges = []
        while pending:
            current_round, pending = pending, []
            for node, start, num_rows in current_round:
                shard = self.homes[node % len(self.homes)]
                if num_assigned := min(num_rows, remaining_capacity[shard]):
                    remaining_capacity[shard] -= num_assigned
                    ranges.append(RingRange(start, num_assigned, shard))
                if num_assigned < num_rows:
                    pending.append(
                        (node + 1, start + num_assigned, num_rows - num_assigned)
                    )
        return sorted(ranges)


def _hash_virtual_node(shard: int, node: int) -> int:
    digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, a dense zero-based ``slot`` within it, and the key's hashed ``home_shard``.

    Shard size is capped at 1 + ``slack`` times the mean, rounded up; without slack, sizes differ by
    at most one. Rows whose home shard is full overflow clockwise to the next node with capacity.
    Adding a shard reassigns its share of the rows, plus a few percent whose overflow changes.

    Rows with equal keys are adjacent and ordered by id. Unless the key is the id, these groups are
    assigned before single rows, so they are split only if groups alone exceed a shard's capacity.
    Keys with more rows than one shard can hold are supported.

    Null keys and ids are treated as ordinary values, and duplicate rows get separate slots. Input
    columns with the added names are replaced, and empty input yields empty output. All columns are
    shuffled, so drop unneeded ones first.
    """
    if slack < 0:
        raise ValueError(f"slack cannot be negative: {slack}")
    ring = HashRing(num_shards, virtual_nodes)
    keyed_df = df.select(
        xxhash64(named(key_column)).alias("point"),
        named(id_column).alias("id"),
        pack_passthrough_columns(df, "shard", "slot", "home_shard"),
    )
    lap = lit(0)
    if key_column != id_column:
        duplicate_keys_df = keyed_df.groupBy("point").count().filter(col("count") > 1)
        keyed_df = join_aggregate(keyed_df, duplicate_keys_df, "point", "left")
        lap = isnull("count").cast("int")
    sort_columns = [col("lap"), col("point"), col("id")]
    ordered_df = with_position(
        keyed_df.withColumn("lap", lap), sort_columns, get_shuffle_partitions(df)
    )
    ring_df = ordered_df.withColumn(
        "arc", find_interval_index(col("point"), ring.arc_starts)
    )
    global_arc_index = col("lap") * len(ring.homes) + col("arc")
    arc_counts = dict(ring_df.groupBy(global_arc_index).count().collect())
    ranges = ring.fill(arc_counts, slack) or [RingRange(1, 0, 0)]

    shard_sizes, slot_offsets = [0] * num_shards, []
    for ring_range in ranges:
        slot_offsets.append(shard_sizes[ring_range.shard] - ring_range.start)
        shard_sizes[ring_range.shard] += ring_range.rows
    starts, _, shard_ids = zip(*ranges)
    return ring_df.withColumn(
        "stretch", find_interval_index(col("position"), starts)
    ).select(
        "row.*",
        long_array_literal(shard_ids)[col("stretch")].cast("int").alias("shard"),
        (col("position") + long_array_literal(slot_offsets)[col("stretch")]).alias(
            "slot"
        ),
        long_array_literal(ring.homes)[col("arc")].cast("int").alias("home_shard"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
