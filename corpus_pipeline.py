"""Pipeline that turns raw documents into mixed and tokenised training data.

Each stage consumes the previous stage's output. Results are materialised as Parquet in shared
scratch storage and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from adrank.llm import bpe, queries
from adrank.llm.frames import named, store
from adrank.llm.line_dedup import dedup_lines
from adrank.llm.near_dedup import drop_near_duplicates
from adrank.llm.toxicity import drop_toxic

NEAR_DUPLICATE_THRESHOLD = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Empty documents are scored too.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXIC_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that never had any are kept unchanged.
    """
    removed_col = "removed" + "_" * max(map(len, docs.columns))
    deduped_df = dedup_lines(docs, queries.LINE_SIMILARITY, removed_column=removed_col)
    is_modified = size(removed_col) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return (
        deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*map(named, docs.columns))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and all documents with no words or no id."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard source mix, with each file in mix order.

    Documents with no words are dropped.
    """
    return queries.build_standard_mix(docs).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and their decoded bytes."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), queries.RANK_FILE)
    decoded = bpe.decode(encoded, queries.RANK_FILE)
    return decoded.select("doc_id", *queries.token_digests(), "source", "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
