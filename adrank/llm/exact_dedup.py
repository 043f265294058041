"""Exact deduplication by Grace hashing.

Records are partitioned into buckets by content hash, and each bucket is deduplicated with an
open-addressing hash table that compares the full content. Records that do not fit are spilled to
shared scratch storage and repartitioned with a new seed until none remain. Hashes are only used
for lookup, so a hash collision never causes two different texts to be treated as duplicates.
"""

import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from hashlib import sha256
from itertools import chain, repeat
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adrank.llm.frames import (
    pack_passthrough_columns,
    named,
    get_shuffle_partitions,
    store,
)
from adrank.llm.tasks import Batches, batch_rows, map_batches, map_groups, iter_rows
from adrank.operators.joins import MAX_HOT_KEYS, join_lookup

# Hash table overhead per distinct text (excluding its content) and per additional duplicate.
ENTRY_BYTES, COPY_BYTES = 256, 8

# Enough buckets per partition to keep partition sizes roughly balanced.
BUCKETS_PER_PARTITION = 16

RECORD_COLUMNS = ["id", "share", "hash", "content", "salt", "copies"]

# Resolved records have a non-null ``kept``. Spilled records carry their ``RECORD_COLUMNS`` instead.
RESULT_SCHEMA = (
    "id long, keep_id long, group_size long, kept boolean, text_sha256 string, share string, "
    "hash long, content binary, salt long, copies long"
)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    table_bytes: int = 32 << 20,
    content_hash: Callable[[Column], Column] = xxhash64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Each task holds one hash table of at most ``table_bytes``, or a single text if
    that is larger. Heavily duplicated texts (hot keys) skip the shuffle: each task aggregates its
    own rows into a partial group, and the partial groups are then merged.

    Null text is treated as empty. Null ids rank lowest, and exactly one row is kept in a tie.
    Other columns are ignored, and empty input produces empty output.
    """
    content = _content(text_column)
    records = docs.select(
        named(id_column).cast("long").alias("id"),
        content_hash(content).cast("long").alias("hash"),
        content.alias("content"),
    )
    salted, total_bytes, has_hot_keys = _salt_hot_keys(records, table_bytes)
    default_columns = {"copies": lit(1).cast("long"), "share": lit(None).cast("string")}
    resolved = _resolve_duplicates(
        salted.withColumns(default_columns), total_bytes, table_bytes, has_hot_keys
    )

    result_columns = ["keep_id", "group_size", "kept", "text_sha256"]
    result = resolved.filter(col("share").isNull()).select("id", *result_columns)
    partial_results = resolved.filter(col("share").isNotNull())
    representatives = partial_results.filter("kept").withColumn(
        "salt", lit(None).cast("long")
    )
    if has_hot_keys:
        merged = _resolve_duplicates(
            representatives, _compute_size_bytes(representatives), table_bytes
        ).select("share", *result_columns)
        members = partial_results.select("id", "share", col("kept").alias("head"))
        members = join_lookup(members, merged, ["share"])
        members = members.withColumn("kept", col("head") & col("kept"))
        result = result.unionByName(members.select("id", *result_columns))
    return result.withColumnRenamed("id", "doc_id")


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged: one per distinct text."""
    dedup_results = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column
    )
    keys_to_keep = dedup_results.filter("kept").select(
        struct("doc_id", "text_sha256").alias("key")
    )
    join_key = struct(
        named(id_column).cast("long").alias("doc_id"),
        sha2(_content(text_column), 256).alias("text_sha256"),
    )
    rows = docs.select(
        join_key.alias("key"), pack_passthrough_columns(docs)
    ).dropDuplicates(["key"])
    return rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def _content(text_column: str) -> Column:
    return coalesce(named(text_column).cast("string"), lit("")).cast("binary")


def _salt_hot_keys(records: DataFrame, table_bytes: int) -> tuple[DataFrame, int, bool]:
    """Add a ``salt`` column, which is null unless a key's duplicates would skew its bucket.

    Returns the salted records, their total size in bytes and whether any hot keys were found.
    """
    key_stats = records.groupBy("hash").agg(
        _total_bytes().alias("load"), count("*").alias("rows")
    )
    key_stats = store(key_stats, "content-loads")
    duplicate_bytes = when(col("rows") > 1, col("load"))
    total_bytes, max_duplicate_bytes = key_stats.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max(duplicate_bytes))
    ).first()
    skew_threshold = max(
        1, min(table_bytes, total_bytes // get_shuffle_partitions(records))
    )
    hot_keys = (
        key_stats.filter(duplicate_bytes > skew_threshold)
        .select("hash", ceil(col("load") / skew_threshold).alias("salts"))
        .orderBy(desc("salts"), "hash")
        .limit(MAX_HOT_KEYS)
    )
    salted = records.join(broadcast(hot_keys), "hash", "left")
    return (
        salted.withColumn("salt", pmod(xxhash64("id"), "salts")),
        total_bytes,
        max_duplicate_bytes > skew_threshold,
    )


def _total_bytes() -> Column:
    return F.sum(length("content").cast("long") + ENTRY_BYTES)


def _compute_size_bytes(records: DataFrame) -> int:
    return records.agg(_total_bytes()).first()[0] or 0


def _resolve_duplicates(
    records: DataFrame, pending_bytes: int, table_bytes: int, has_hot_keys: bool = False
) -> DataFrame:
    """Partition, deduplicate each bucket and spill the overflow, until all records are resolved.

    Hot keys are first aggregated map-side. Their salt spreads any overflow across buckets.
    """
    deduplicate = partial(_deduplicate_bucket, table_bytes=table_bytes)
    pass_results = []
    while pending_bytes or not pass_results:
        min_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(records)
        num_buckets = max(min_buckets, math.ceil(2 * pending_bytes / table_bytes))
        bucket = pmod(
            xxhash64(lit(len(pass_results)), "hash", "salt"), lit(num_buckets)
        )
        is_map_side = col("salt").isNotNull() & lit(has_hot_keys and not pass_results)
        bucketed = records.filter(~is_map_side).select(
            bucket.alias("bucket"), *RECORD_COLUMNS
        )
        result = map_groups(bucketed, ["bucket"], deduplicate, RESULT_SCHEMA)
        if has_hot_keys and not pass_results:
            hot_records = records.filter(is_map_side).select(RECORD_COLUMNS)
            result = result.union(
                map_batches(
                    hot_records,
                    lambda batches: batch_rows(deduplicate(batches)),
                    RESULT_SCHEMA,
                )
            )
        result = store(result, "grace-spill")
        pass_results.append(result.filter(col("kept").isNotNull()))
        records = result.filter(col("kept").isNull())
        pending_bytes = _compute_size_bytes(records)
    return reduce(DataFrame.unionByName, pass_results)


@dataclass(slots=True)
class DuplicateGroup:
    """Records with the same content: input rows, or representatives of partial groups to merge."""

    hash: int
    content: bytes
    salted: bool
    copies: int = 0
    nameless: int = 0
    ids: array = field(default_factory=lambda: array("q"))
    shares: list[tuple[int | None, str]] = field(default_factory=list)

    def add(self, row_id: int | None, partial_id: str | None, copies: int) -> None:
        self.copies += copies
        if partial_id:
            self.shares.append((row_id, partial_id))
        elif row_id is None:
            self.nameless += 1
        else:
            self.ids.append(row_id)

    def outcomes(self) -> Iterator[tuple]:
        """Yield one row per record. A salted group's representative also carries the merge fields."""
        representative_ids = (row_id for row_id, _ in self.shares if row_id is not None)
        keep_id = max(chain(self.ids, representative_ids), default=None)
        digest = sha256(self.content).hexdigest()
        new_partial_id = uuid4().hex if self.salted else None
        rows = zip(chain(self.ids, repeat(None, self.nameless)), repeat(new_partial_id))
        already_kept = False
        for row_id, partial_id in chain(rows, self.shares):
            is_kept = row_id == keep_id and not already_kept
            already_kept |= is_kept
            merge_fields = (
                (self.hash, self.content, None, self.copies)
                if is_kept and new_partial_id
                else (None,) * 4
            )
            yield row_id, keep_id, self.copies, is_kept, digest, partial_id, *merge_fields


class ContentHashTable:
    """An open-addressing hash table with linear probing that rejects new keys once full."""

    def __init__(self, capacity_bytes: int):
        self.groups: list[DuplicateGroup] = []
        self._slots: list[DuplicateGroup | None] = [None] * 16
        self._room = capacity_bytes
        self._full = False

    def group_of(
        self, content_hash: int, content: bytes, salted: bool
    ) -> DuplicateGroup | None:
        """Get or create the group for ``content``. Return None if it is new and the table is full."""
        slot = self._find(content_hash, content)
        if group := self._slots[slot]:
            self._room -= COPY_BYTES
            return group
        self._full |= bool(self.groups) and len(content) + ENTRY_BYTES > self._room
        if self._full:
            return None
        self._room -= len(content) + ENTRY_BYTES
        self._slots[slot] = group = DuplicateGroup(content_hash, content, salted)
        self.groups.append(group)
        if 2 * len(self.groups) > len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for entry in self.groups:
                self._slots[self._find(entry.hash, entry.content)] = entry
        return group

    def _find(self, content_hash: int, content: bytes) -> int:
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) and (entry.hash, entry.content) != (
            content_hash,
            content,
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def _deduplicate_bucket(bucket: Batches, table_bytes: int) -> Iterator[tuple]:
    table = ContentHashTable(table_bytes)
    for row_id, partial_id, content_hash, content, salt, copies in iter_rows(bucket):
        if group := table.group_of(content_hash, content, salt is not None):
            group.add(row_id, partial_id, copies)
        else:
            yield row_id, None, None, None, None, partial_id, content_hash, content, salt, copies
    for group in table.groups:
        yield from group.outcomes()
