"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with the
same word count. A golden-ratio sequence, mapped through the sources' cumulative proportions,
assigns a source to every slot of the mix, and a source's n-th slot receives its n-th block. This
keeps both the whole mix and any contiguous range within a few blocks of the target proportions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from adrank.llm.frames import (
    pack_passthrough_columns,
    find_interval_index,
    long_array_literal,
    named,
    get_shuffle_partitions,
    store,
)
from adrank.llm.tasks import make_column_udf
from adrank.llm.words import Words
from adrank.operators.ordering import with_running_totals

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Each source has a configured weight, so a higher cardinality than this is treated as an error.
MAX_SOURCES = 100_000

# Each epoch of a source is sorted in 2 ** BAND_BITS independent ranges.
BAND_BITS = 10

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that holds only ids and counts; ``documents`` joins the texts back in."""

    _docs: DataFrame
    _identity: list[Column]
    _sizes: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return each document span (``first_word``, ``words``) and its ``slot`` and ``offset``."""
        return self._pieces.select(
            "slot", "offset", "source", "epoch", "doc_id", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        words_taken = self._pieces.groupBy("number").agg(F.sum("words").alias("taken"))
        return self._sizes.join(words_taken, "number", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self, total_order: bool = False) -> DataFrame:
        """Return the input rows, once for each epoch in which they are sampled.

        Each partition is a random subset of the mix in schedule order. ``total_order`` sorts
        globally, at the cost of a second shuffle of all texts. Texts are never truncated: the
        document at which a source reaches its target is included if at least half of it is used.
        """
        sampled = self._pieces.filter(
            (col("first_word") == 0) & (2 * col("used") >= col("size"))
        )
        join_key = struct("doc_id", "source", "version").alias("key")
        rows = self._docs.select(
            *self._identity, pack_passthrough_columns(self._docs)
        ).select(join_key, "row")
        # Duplicate rows were scheduled individually, so deduplicate the key to avoid join fan-out.
        scheduled = sampled.select(join_key, "slot", "offset").join(
            rows.dropDuplicates(["key"]), "key"
        )
        sort = scheduled.orderBy if total_order else scheduled.sortWithinPartitions
        return sort("slot", "offset").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    most_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, splitting words on ASCII whitespace.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function
    that returns weights for the sources sorted by code point, nulls last. Each source is capped at
    ``most_epochs`` times its word count; any shortfall is redistributed by weight, up to the other
    sources' caps. Every source meets its target to within one word, so its last block may be short.

    Null is treated as a regular source. Null or empty texts have no words and are never sampled,
    and long texts span multiple blocks. Rows with null or duplicate ids are counted individually.
    Other columns are passed through, and empty input yields an empty mix. The result is
    deterministic for a given input and seed.
    """
    if budget < 0 or most_epochs <= 0 or block_words < 1:
        raise ValueError(
            "the budget cannot be negative, and epochs and blocks must be positive"
        )
    spark = docs.sparkSession
    key_columns = [
        named(id_column).alias("doc_id"),
        named(source_column).cast("string").alias("source"),
        xxhash64(named(text_column)).alias("version"),
    ]
    count_words = make_column_udf(
        spark, lambda texts: pa.array(Words.of(texts).per_text()), "long"
    )
    doc_sizes = docs.select(*key_columns, count_words(named(text_column)).alias("size"))
    doc_sizes = store(
        doc_sizes.withColumn("number", monotonically_increasing_id()), "sizes"
    )

    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    limits = [most_epochs * size for size in sizes]
    targets = allocate_by_weight(budget * sum(sizes), source_weights, limits)
    quotas = [
        min(round(target), math.floor(limit)) for target, limit in zip(targets, limits)
    ]
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "index": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "quota": pa.array(quotas, pa.int64()),
        }
    )
    same_source = col("source").eqNullSafe(col("name"))
    docs_with_quotas = doc_sizes.join(
        broadcast(spark.createDataFrame(sources)), same_source
    ).drop("name")
    slots = _slots(docs, [-(-quota // block_words) for quota in quotas])
    spans = _build_blocks(docs_with_quotas, block_words, seed).join(
        slots, ["index", "block"]
    )
    return MixPlan(docs, key_columns, docs_with_quotas, spans)


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a limit proportionally."""
    if len(weights) != len(limits) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight of at least 0")
    active_indices = [index for index, weight in enumerate(weights) if weight]
    active_indices.sort(key=lambda index: limits[index] / weights[index])
    remaining_weights = list(
        accumulate(weights[index] for index in reversed(active_indices))
    )
    allocations = [0.0] * len(weights)
    for index in active_indices:
        allocations[index] = float(
            min(limits[index], total * weights[index] / remaining_weights.pop())
        )
        total -= allocations[index]
    return allocations


def find_golden_stride(num_slots: int) -> int:
    """Find the lowest-discrepancy stride near ``num_slots`` / phi that is coprime to ``num_slots``.

    Smaller terms in the continued fraction of stride / num_slots mean lower discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * INVERSE_GOLDEN_RATIO)
    candidates = [
        stride
        for stride in range(max(1, ideal - 500), ideal + 500)
        if math.gcd(stride, num_slots) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], list[int]]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return [row["source"] for row in rows], [row["size"] for row in rows]


def _slots(docs: DataFrame, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a source ``index`` and a ``block``, its rank within that source.

    The points lie on a grid with one position per slot and hit each position once, so every
    source gets exactly the number of blocks given in ``block_counts``.
    """
    num_slots = sum(block_counts)
    grid_size = max(num_slots, 1)
    point = pmod(
        col("slot").cast("decimal(18,0)") * find_golden_stride(grid_size),
        lit(grid_size),
    )
    assignments = (
        docs.sparkSession.range(num_slots, numPartitions=get_shuffle_partitions(docs))
        .select(col("id").alias("slot"), lit(1).alias("one"))
        .withColumn("point", point.cast("long"))
        .withColumn(
            "index",
            find_interval_index(
                col("point"), list(accumulate(block_counts, initial=0))
            ),
        )
    )
    # Scale the band count with source size; otherwise small sources would have mostly empty bands.
    band_widths = [
        max(1, grid_size // max(1, math.isqrt(count))) for count in [*block_counts, 0]
    ]
    band = floor(col("slot") / long_array_literal(band_widths)[col("index")])
    ranked = with_running_totals(assignments, ["index"], "slot", band, {"rank": "one"})
    return ranked.select("slot", "index", (col("rank") - 1).alias("block"))


def _build_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source."""
    size = col("size")
    quota = col("quota")
    start = col("start")
    epochs = sequence(lit(0), expr("(quota - 1) div source_size").cast("int"))
    sort_hash = xxhash64(lit(seed), "epoch", "doc_id", "version")
    shuffled = (
        docs_with_quotas.filter((size > 0) & (quota > 0))
        .withColumn("epoch", explode(epochs))
        .withColumn("order", struct(sort_hash.alias("draw"), "number"))
    )
    band = shiftright("order.draw", 64 - BAND_BITS)
    block, end = col("block"), start + col("used")
    blocks = sequence(floor(start / block_words), floor((end - 1) / block_words))
    span_start = greatest(start, block * block_words)
    return (
        with_running_totals(
            shuffled, ["index", "epoch"], "order", band, {"reach": "size"}
        )
        .withColumn("start", col("epoch") * col("source_size") + col("reach") - size)
        .filter(start < quota)
        .withColumn("used", least(size, quota - start))
        .withColumn("block", explode(blocks))
        .withColumn("offset", span_start - block * block_words)
        .withColumn("first_word", span_start - start)
        .withColumn("words", least(end, (block + 1) * block_words) - span_start)
    )
