"""Consensus product scores, computed with PageRank over all of an advertiser's stored lists.

Within each list, a product has an edge (a vote) to every product with a strictly higher score.
Edges are never materialized. A product's incoming contribution from a list is the cumulative sum
of the per-edge contributions of the products below it, so each iteration is linear in row count.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adrank.models import ModelFrames, union_model_scores
from adrank.operators.joins import join_lookup
from adrank.operators.ordering import magnitude_band, with_running_totals
from adrank.operators.rankings import MODEL_LIST_KEY
from adrank.schemas import DOUBLE, LONG, PRODUCT_KEY, TEXT, schema_of
from adrank.sources.scratch import materialize

DAMPING = 0.85

# Maximum rows per advertiser to process in a single task (a few hundred megabytes).
ROWS_PER_TASK = 2_000_000

CONSENSUS_SCHEMA = schema_of(
    advertiser_id=TEXT, product_id=TEXT, lists=LONG, score=DOUBLE
)

# This is the only Python code that runs on executors. Pickle it by value so they do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_consensus_ranking(
    lists: ModelFrames, iterations: int = 20, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the list count (``lists``) and PageRank ``score`` per advertiser and stored product.

    Scores sum to 1 per advertiser. Advertisers are independent, so after one shuffle each runs all
    its iterations in a single task. Advertisers with more than ``rows_per_task`` rows use a
    distributed implementation that gives the same result.
    """
    model_scores = union_model_scores(lists)
    entries = model_scores.groupBy(*MODEL_LIST_KEY, "product_id").agg(
        F.max("score").alias("value")
    )
    row_counts = model_scores.groupBy("advertiser_id").count()
    large_advertisers = row_counts.filter(col("count") > rows_per_task).select(
        "advertiser_id"
    )

    def score_with_arrow(df: DataFrame) -> DataFrame:
        def score_group(table: pa.Table) -> pa.Table:
            return _score_advertiser(table, iterations)

        return df.groupBy("advertiser_id").applyInArrow(score_group, CONSENSUS_SCHEMA)

    if large_advertisers.isEmpty():
        return score_with_arrow(entries)
    join_large = partial(
        join_lookup,
        entries,
        materialize(large_advertisers, "consensus"),
        ["advertiser_id"],
    )
    return score_with_arrow(join_large("left_anti")).unionByName(
        _score_distributed(join_large("left_semi"), iterations)
    )


def _score_advertiser(entries: pa.Table, iterations: int) -> pa.Table:
    products = entries["product_id"].combine_chunks().dictionary_encode()
    sort_keys = np.array(
        [
            entries["value"].fill_null(0.0),
            entries["value"].is_valid(),
            entries["date"].cast(pa.int32()),
            entries["model"].combine_chunks().dictionary_encode().indices,
        ],
        dtype=float,
    )
    # After sorting by list and ascending value, an entry's incoming edges come from the rows
    # between the start of its list and the start of its tie group.
    order = np.lexsort(sort_keys)
    product_idx = products.indices.to_numpy()[order]
    list_start, list_end = _find_run_bounds(sort_keys[2:, order])
    tie_start, tie_end = _find_run_bounds(sort_keys[:, order])

    num_products = len(products.dictionary)
    out_degree = np.bincount(product_idx, list_end - tie_end)
    scores = np.full(num_products, 1 / num_products)
    for _ in range(iterations):
        contribution = np.divide(
            scores, out_degree, out=np.zeros(num_products), where=out_degree > 0
        )
        prefix_sums = np.concatenate([[0.0], contribution[product_idx].cumsum()])
        incoming = np.bincount(
            product_idx, prefix_sums[tie_start] - prefix_sums[list_start]
        )
        scores = (1 - DAMPING) / num_products + DAMPING * (
            incoming + scores[out_degree == 0].sum() / num_products
        )

    advertiser_ids = pa.repeat(entries["advertiser_id"][0], num_products)
    return pa.table(
        [advertiser_ids, products.dictionary, np.bincount(product_idx), scores],
        CONSENSUS_SCHEMA.names,
    )


def _find_run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each column of ``keys``, the [start, end) bounds of its run of equal columns."""
    run_ids = np.concatenate([[0], (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum()])
    return np.searchsorted(run_ids, run_ids, "left"), np.searchsorted(
        run_ids, run_ids, "right"
    )


def _score_distributed(entries: DataFrame, iterations: int) -> DataFrame:
    # Wrap the value in a struct to get a null-safe join key that sorts nulls first.
    level = struct(
        isnotnull("value").alias("known"), zeroifnull("value").alias("value")
    )
    entries = materialize(entries.withColumn("level", level).drop("value"), "consensus")

    list_lengths = entries.groupBy(*MODEL_LIST_KEY).agg(count("*").alias("length"))
    ranked_entries = _with_level_totals(entries.withColumn("amount", lit(1)))
    out_degree = col("length") - col("below") - col("tied")
    nodes = materialize(
        join_lookup(ranked_entries, list_lengths, MODEL_LIST_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("lists"), F.sum(out_degree).alias("votes")),
        "consensus",
    )
    node_counts = nodes.groupBy("advertiser_id").agg(count("*").alias("size"))
    scores = join_lookup(nodes, node_counts, ["advertiser_id"]).withColumn(
        "score", 1 / col("size")
    )

    contribution = zeroifnull(try_divide("score", "votes"))
    dangling_mass = F.sum(when(col("votes") == 0, col("score")).otherwise(0.0))
    base_score = (1 - DAMPING + DAMPING * col("unspent")) / col("size")
    for _ in range(iterations):
        outgoing = entries.join(
            scores.withColumn("amount", contribution), list(PRODUCT_KEY)
        )
        incoming = (
            _with_level_totals(outgoing)
            .groupBy(*PRODUCT_KEY, "lists", "votes", "size")
            .agg(F.sum("below").alias("received"))
        )
        dangling_totals = scores.groupBy("advertiser_id").agg(
            dangling_mass.alias("unspent")
        )
        scores = materialize(
            join_lookup(incoming, dangling_totals, ["advertiser_id"])
            .withColumn("score", base_score + DAMPING * col("received"))
            .drop("received", "unspent"),
            "consensus",
        )
    return scores.select(*CONSENSUS_SCHEMA.names)


def _with_level_totals(entries: DataFrame) -> DataFrame:
    """Add per-list sums of ``amount`` at (``tied``) and below (``below``) each entry's score level.

    Most entries in a list are tied, so aggregate by level before computing the running total.
    """
    level_key = [*MODEL_LIST_KEY, "level"]
    bucket = when(col("level.known"), magnitude_band(col("level.value"))).otherwise(
        -math.inf
    )
    level_totals = entries.groupBy(*level_key).agg(F.sum("amount").alias("tied"))
    running_totals = with_running_totals(
        level_totals, MODEL_LIST_KEY, "level", bucket, {"through": "tied"}
    )
    total_below = (col("through") - col("tied")).alias("below")
    return join_lookup(
        entries, running_totals.select(*level_key, "tied", total_below), level_key
    )
