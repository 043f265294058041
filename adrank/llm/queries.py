"""Queries that run the corpus operators on a data folder with their standard settings.

The folder contains the ``documents``, ``labels``, ``conversations`` and ``embeddings`` tables, each
at ``<folder>/<name>.parquet``. Vocabulary files are looked up in ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from adrank.llm import bpe
from adrank.llm.chat import render_perspectives
from adrank.llm.embedding_dedup import find_similar_vectors
from adrank.llm.exact_dedup import find_exact_duplicates
from adrank.llm.line_dedup import dedup_lines
from adrank.llm.mixing import MixPlan, Source, mix_sources
from adrank.llm.near_dedup import find_near_duplicates
from adrank.llm.sharding import assign_shards
from adrank.llm.token_counts import count_tokens
from adrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

LINE_SIMILARITY = 0.8
DOCUMENT_SIMILARITY = 0.85
VECTOR_SIMILARITY = 0.9
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MOST_EPOCHS = 2
TOXIC_SCORE = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~held_out())
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    def cycle_weights(sources: Sequence[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, cycle_weights, budget=MIX_BUDGET, most_epochs=MOST_EPOCHS)


def _content() -> Column:
    return coalesce("text", lit(""))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    return render_perspectives(read_table(spark, sf_dir, "conversations"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus from each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, LINE_SIMILARITY).withColumn(
        "n_removed", size("removed_lines")
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, DOCUMENT_SIMILARITY).drop("text_hash")


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of shards balanced by row count, keyed by text to co-locate duplicates.

    A row's assignment depends on the other rows, so its shard on a larger ring is left null.
    """
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(_content()).cast("long") + 1).alias("size"),
        crc32(_content()).alias("text_crc32"),
        xxhash64(_content()).alias("text_hash"),
    )
    return assign_shards(manifest, SHARDS, key_column="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, sf_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, sf_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, RANK_FILE), RANK_FILE).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    return [
        (length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster."""
    return find_similar_vectors(
        read_table(spark, sf_dir, "embeddings"), VECTOR_SIMILARITY
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_bytes = octet_length(_content()).cast("long").alias("n_bytes")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", n_bytes, "text")
    counts = count_tokens(docs, COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
