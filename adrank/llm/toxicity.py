"""Toxicity classification by comparing compressed sizes under toxic and non-toxic dictionaries.

Insults are a small fraction of a toxic text, so with dictionaries built on frequency alone, noise
outweighs the signal. Each zstandard dictionary is instead trained against the other class and holds
only discriminative words. Every word is hashed to an eight-byte code before compression, so short
and long insults save the same number of bytes and partial word matches save none.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from adrank.llm.frames import named, store, sanitize_text
from adrank.llm.set_sketch import hash_shingles
from adrank.llm.tasks import Batches, make_column_udf, map_batches
from adrank.llm.words import (
    NON_ALPHANUMERIC_TABLE,
    Words,
    positions_within_runs,
    run_start_offsets,
)
from adrank.operators.ordering import top_k

WINDOW_WORDS = 16

# zstandard stores a block uncompressed unless it shrinks enough. Zero padding ensures that it does.
PADDING_CODES = 4

FOLDS = 5

# Shingle size used to detect near-duplicate training examples.
MINHASH_SHINGLE_WORDS = 5

# Thresholds for adding a word to a dictionary: the minimum ratio of its frequency in its own class
# to that in the other, and the minimum log-likelihood ratio against equal frequencies.
LEAST_CONTRAST, LEAST_EVIDENCE = 20, 8.0

# Candidates for the bytes a window must save to count as a hit for a class. Calibration picks one.
MARGINS = (1, 2, 3, 4, 6, 8, 12)

# An intercept plus, per class: a hit indicator, log hit count, and log window count if any hit.
NUM_FEATURES = 7

RIDGE_PENALTY = 0.1

# Raw dictionary contents, as (non-toxic, toxic).
Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, the hit margin in bytes, and logistic regression coefficients."""

    dictionaries: Dictionaries
    margin: int
    coefficients: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, self.dictionaries, [self.margin])[:, 0]
        return pa.array(_logistic(features @ np.array(self.coefficients)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    dictionary_words: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Near-duplicates count as one example; otherwise every word of a widely copied insult would look
    toxic. The margin and coefficients are calibrated by cross-validation on texts held out from the
    dictionaries. Only word codes and a few features per example are collected to the driver.

    Null ids and labels are ignored. An id with both labels is toxic, and one with several texts
    uses the lexicographically greatest. If no feature separates the classes, every text scores
    about the fraction of toxic examples, or 0.5 if there are no examples.
    """
    labels_df = labels.select(
        named(id_column).alias("id"), named(label_column).alias("label")
    )
    sampled_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg(F.max(col("label").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    minhash_udf = make_column_udf(docs.sparkSession, _compute_minhashes, "long")
    examples_df = (
        texts.join(broadcast(sampled_df), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("family", minhash_udf("text"))
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod("family", lit(FOLDS)).cast("int"))
    )
    examples_df = store(examples_df, "toxicity-examples")

    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        examples_df, dictionary_words
    )
    featurize = partial(_extract_out_of_fold_features, without_fold=fold_dictionaries)
    rows = sorted(
        map_batches(examples_df, featurize, "toxic boolean, evidence binary").collect()
    )
    targets = np.array([row["toxic"] for row in rows], float)
    features = np.frombuffer(b"".join(row["evidence"] for row in rows))
    features = features.reshape(len(rows), len(MARGINS), NUM_FEATURES)
    fits = [
        (*_calibrate(features[:, i], targets), margin)
        for i, margin in enumerate(MARGINS)
    ]
    _, coefficients, margin = min(fits)
    return ToxicityModel(final_dictionaries, margin, coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the text is toxic. Requires no shuffle.

    The score depends only on the text and uses all of its windows. Null and empty texts score like
    texts with no discriminative words. All rows and other columns are preserved.
    """
    return docs.withColumn("score", _score_column(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.filter(_score_column(docs, model, text_column) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    return make_column_udf(docs.sparkSession, model.scores, "double")(
        sanitize_text(text_column)
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    minhashes = [
        int(hashes[0]) >> 1 if len(hashes) else 0
        for hashes in hash_shingles(texts, MINHASH_SHINGLE_WORDS)
    ]
    return pa.array(minhashes, pa.int64())


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hash codes, ignoring case and punctuation, and the word count per text."""
    words = Words.of(pc.utf8_lower(texts), NON_ALPHANUMERIC_TABLE)
    return words.hashes().view(np.int64), words.per_text()


def _extract_distinct_codes(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        codes, word_counts = _encode_words(batch["text"])
        distinct_codes = [
            np.unique(text_codes)
            for text_codes in np.split(codes, np.cumsum(word_counts)[:-1])
        ]
        yield distinct_codes, batch["toxic"], batch["fold"]


def _train_dictionaries(
    examples_df: DataFrame, dictionary_words: int
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    codes_df = map_batches(
        examples_df,
        _extract_distinct_codes,
        "codes array<long>, toxic boolean, fold int",
    )
    fold_class_pairs = [
        (held_out, toxic) for held_out in range(FOLDS + 1) for toxic in (False, True)
    ]
    column_names = {
        pair: f"texts_{index}" for index, pair in enumerate(fold_class_pairs)
    }
    count_exprs = [
        count_if((col("fold") != held_out) & (col("toxic") == toxic)).alias(name)
        for (held_out, toxic), name in column_names.items()
    ]
    doc_frequencies = codes_df.select(
        explode("codes").alias("code"), "toxic", "fold"
    ).groupBy("code")
    doc_frequencies = store(doc_frequencies.agg(*count_exprs), "toxicity-words")
    totals = dict(
        zip(
            fold_class_pairs,
            doc_frequencies.agg(*map(F.sum, column_names.values())).first(),
        )
    )

    def build_candidate(held_out: int, toxic: bool) -> Column:
        class_total, other_total = (
            totals[held_out, label] or 0 for label in (toxic, not toxic)
        )
        return struct(
            lit(held_out).alias("left_out"),
            lit(toxic).alias("toxic"),
            col(column_names[held_out, toxic]).alias("own"),
            col(column_names[held_out, not toxic]).alias("other"),
            lit((class_total + 1) / (class_total + other_total + 2)).alias("expected"),
        )

    class_count = col("own")
    other_count = col("other")
    expected_share = col("expected")
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (class_count + other_count) / share)
        ).otherwise(0.0)
        for observed, share in (
            (class_count, expected_share),
            (other_count, 1 - expected_share),
        )
    )
    discriminative_df = (
        doc_frequencies.select(
            "code",
            inline(array(*[build_candidate(*pair) for pair in fold_class_pairs])),
        )
        .filter(
            class_count * (1 - expected_share)
            >= LEAST_CONTRAST * other_count * expected_share
        )
        .withColumn("evidence", log_likelihood_ratio)
        .filter(col("evidence") >= LEAST_EVIDENCE)
    )
    sort_columns = [desc("evidence"), col("code")]
    top_words_df = top_k(
        discriminative_df, ["left_out", "toxic"], sort_columns, dictionary_words
    )
    selected_codes = {pair: [] for pair in fold_class_pairs}
    for held_out, toxic, code in sorted(
        top_words_df.select("left_out", "toxic", "code").collect()
    ):
        selected_codes[held_out, toxic].append(code)
    contents = [
        np.array(selected_codes[pair], "<i8").tobytes() for pair in fold_class_pairs
    ]
    return list(zip(contents[::2], contents[1::2]))


@lru_cache(maxsize=2 * (FOLDS + 1))
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=max(17, len(content).bit_length() + 1),
        hash_log=max(10, len(content).bit_length() + 5),
        min_match=5,
    )
    # Pad both ends because zstandard does not index a dictionary's first and last few bytes.
    padding = b"\x01" * 16
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def compute_window_savings(
    texts: pa.Array, dictionaries: Dictionaries
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's byte savings (non-toxic minus toxic compressed size) and text index."""
    codes, word_counts = _encode_words(texts)
    window_counts = -(-word_counts // WINDOW_WORDS)
    positions = np.repeat(
        run_start_offsets(window_counts) * WINDOW_WORDS, word_counts
    ) + positions_within_runs(word_counts)
    windows = np.zeros((window_counts.sum(), WINDOW_WORDS + PADDING_CODES), "<i8")
    windows[np.divmod(positions, WINDOW_WORDS)] = codes
    window_bytes = (
        windows.view(f"V{windows.itemsize * windows.shape[1]}").ravel().tolist()
    )
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(content).compress, window_bytes)), np.int64
        )
        for content in dictionaries
    )
    return non_toxic_sizes - toxic_sizes, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _extract_features(
    texts: pa.Array, dictionaries: Dictionaries, margins: Sequence[int]
) -> np.ndarray:
    savings, text_indices = compute_window_savings(texts, dictionaries)
    log_window_counts = np.log1p(np.bincount(text_indices, minlength=len(texts)))
    features_by_margin = []
    for margin in margins:
        features = [np.ones(len(texts))]
        for class_savings in (savings, -savings):
            hit_counts = np.bincount(
                text_indices[class_savings >= margin], minlength=len(texts)
            )
            features += [
                hit_counts > 0,
                np.log1p(hit_counts),
                (hit_counts > 0) * log_window_counts,
            ]
        features_by_margin.append(np.stack(features, axis=1))
    return np.stack(features_by_margin, axis=1)


def _extract_out_of_fold_features(
    batches: Batches, without_fold: Sequence[Dictionaries]
) -> Iterator[tuple]:
    for batch in batches:
        for fold, dictionaries in enumerate(without_fold):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            if held_out.num_rows:
                features = _extract_features(held_out["text"], dictionaries, MARGINS)
                yield held_out["toxic"], [
                    text_features.tobytes() for text_features in features
                ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit ridge logistic regression by damped Newton steps and return the loss and coefficients."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + RIDGE_PENALTY / 2 * weights @ weights

    weights, step = np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)
    while np.abs(step).max() > 1e-7:
        probs = _logistic(features @ weights)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return float(loss(weights)), tuple(weights.tolist())
