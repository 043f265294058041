import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from adrank.llm import queries
from adrank.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    compute_window_savings,
)
from tests.llm.corpus import (
    documents,
    random_words,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset, column, data_dir, get_physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"

# The texts and their rude and polite words are synthetic test data.
RUDE = ["oaf", "nincompoop", "Tölpel"]
POLITE = ["kindly", "thanks"]


def make_synthetic_text(rng, toxic):
    words = random_words(rng, rng.randrange(20, 300), 500)
    for _ in range(2):
        words[rng.randrange(len(words))] = rng.choice(
            RUDE if toxic else POLITE + ["w1"] * 4
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(9)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    rows = [(doc_id, make_synthetic_text(rng, toxic)) for doc_id, toxic in labels]
    rows += [(300, None), (301, ""), (None, "no id"), rows[0]]
    labels += [(300, 0), (301, None), (None, 1), (0, 0), (999, 1)]
    return with_conflicting_columns(documents(spark, rows), "toxic", "label"), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_each_dictionary_compresses_windows_of_its_own_class_better(model):
    texts = pa.array(["w1 w2 OAF! w3", "w1 w2 w3", "w1 thanks, w3", "TÖLPEL"])
    savings, _ = compute_window_savings(texts, model.dictionaries)
    assert min(savings[0], savings[3], -savings[2]) >= model.margin and savings[1] == 0


def test_classifies_unseen_texts_without_shuffle(spark, model):
    rng = random.Random(10)
    docs = documents(
        spark, [(doc_id, make_synthetic_text(rng, doc_id % 2)) for doc_id in range(200)]
    )
    non_toxic_df = drop_toxic(docs, model, 0.7)
    assert sorted(column(non_toxic_df, "doc_id")) == list(range(0, 200, 2))
    assert "Exchange" not in get_physical_plan(non_toxic_df)


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(11), 200_000, 500))
    rows = [(1, None), (2, ""), (None, "!?"), (3, long_text), (4, "oaf"), (4, "oaf")]
    rows.append((5, long_text + " you oaf" * 2000))
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns == drop_toxic(docs, model, 0.7).columns
    predictions = row_multiset(
        scored_df.select("doc_id", (col("score") >= 0.7).alias("toxic"))
    )
    assert predictions == Counter((doc_id, doc_id in (4, 5)) for doc_id, _ in rows)


def test_benign_words_in_duplicated_toxic_text_score_low(spark, training):
    docs, labels = training
    benign_text = " ".join(f"rare{i}" for i in range(300))
    duplicates = [(1000 + i, f"{benign_text} oaf {i}") for i in range(60)]
    duplicate_labels = table(
        spark, [(doc_id, 1) for doc_id, _ in duplicates], LABELS_SCHEMA
    )
    docs = docs.select("doc_id", "text").union(documents(spark, duplicates))
    model = fit_toxicity(docs, labels.union(duplicate_labels))
    assert model.scores(pa.array([benign_text]))[0].as_py() < 0.1


def test_model_does_not_depend_on_partitioning(training, model):
    docs, labels = training
    assert fit_toxicity(docs.repartition(5), labels.repartition(2)) == model


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.3)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, low, high):
    docs = documents(spark, [(1, "some text"), (2, "other text"), (3, None)])
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    (score,) = set(column(score_toxicity(docs, model), "score"))
    assert low <= score <= high
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("scale, least_recall", [("sf0.01", 0.5), ("sf0.1", 0.85)])
def test_held_out_accuracy(spark, scale, least_recall):
    labels = dict(sample_rows(data_dir(scale), "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for row in queries.toxicity_scores(spark, data_dir(scale)).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        confusion_matrix[labels.get(row.doc_id), row.predicted] += row.held_out
    assert confusion_matrix[1, 1] >= least_recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
