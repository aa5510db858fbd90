"""Tests for toxicity scoring and filtering. The words treated as toxic are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm import queries
from ringledger.llm.tables import read_table
from ringledger.llm.text_cnn import TextCnn
from ringledger.llm.toxicity import drop_toxic, language_thresholds, score_toxicity
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_docs,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int, score string"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    tokens = generate_text(seed, 60).split()
    for position in rng.sample(range(60), 3):
        tokens[position] = rng.choice(["grobble", "Snarf,", "VEXNIT!"])
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0), "") for n in range(300)]
    edge_case_labels = [
        (0, 0, ""),
        (5, 1, ""),
        (1, None, ""),
        (None, 1, ""),
        (777, 1, ""),
        (9000, 0, ""),
    ]
    return docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)


def test_held_out_recall_and_precision(spark, large_dir):
    scored_df = queries.toxicity(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    for prediction_col in ("predicted", "rejected"):
        confusion_matrix = Counter(
            (row.toxic, int(row[prediction_col])) for row in rows
        )
        assert confusion_matrix[1, 1] >= 0.85 * (
            confusion_matrix[1, 1] + confusion_matrix[1, 0]
        )
        assert confusion_matrix[1, 1] >= 0.95 * (
            confusion_matrix[1, 1] + confusion_matrix[0, 1]
        )


def test_drop_toxic_scans_full_text_and_preserves_clean_rows(spark, examples):
    docs, labels_df = examples
    expected_df = documents(
        spark, [doc for doc in docs if doc[0] % 5] + make_edge_case_docs()
    )
    unseen_docs = [
        (400, generate_toxic_text(400)),
        (400, generate_toxic_text(400)),
        (None, generate_toxic_text(401)),
    ]
    unseen_docs.append(
        (402, f"{generate_text(402, 20_000)} {generate_toxic_text(402)}")
    )
    filtered_df = drop_toxic(
        documents(spark, docs + unseen_docs + make_edge_case_docs()),
        labels_df,
        steps=300,
    )
    assert filtered_df.dtypes == expected_df.dtypes and collect_multiset(
        filtered_df
    ) == collect_multiset(expected_df)


def test_small_training_sample_suffices_and_scores_depend_only_on_text(spark, examples):
    docs, labels_df = examples
    docs = docs + [(500, docs[0][1]), (501, ""), (502, None)]
    docs_df = documents(
        spark, docs, lang=[str(n % 2) for n in range(len(docs) - 3)] + ["x"] * 3
    )
    rows = score_toxicity(
        docs_df, labels_df, max_training_bytes=80_000, steps=300
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert all((scores[n] >= 0.5) == (n % 5 == 0) for n in range(300))
    assert (
        scores[500] == pytest.approx(scores[0]) and 0 < scores[501] == scores[502] < 0.5
    )


def test_thresholds_are_tuned_per_language(spark):
    rows = [
        ("low", 0.32, True),
        ("low", 0.1, False),
        ("high", 0.9, True),
        ("high", 0.72, False),
    ]
    scored_df = spark.createDataFrame(
        rows * 9 + [("rare", 0.12, True)], ["lang", "score", "toxic"]
    )
    assert dict(language_thresholds(scored_df).collect()) == {
        "low": 0.3,
        "high": 0.75,
        "rare": 0.5,
    }


def test_gradients_match_finite_differences():
    model = TextCnn(hash_bits=12)
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(0)
    model.embeddings = rng.normal(size=model.embeddings.shape)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    model.weights["output"] += rng.normal(0, 0.1, len(model.weights["output"]))
    batch = model.read(
        pa.array([generate_text(1, 100), generate_text(2, 40), generate_text(3, 64)])
    )
    gradients, word_gradients = model.gradients(batch, labels)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], batch.rows, word_gradients[:, None])

    def compute_loss():
        return -np.log(np.abs(model.scores(batch) - (1 - labels))).mean()

    for name, values in (model.weights | {"embeddings": model.embeddings}).items():
        loss_before = compute_loss()
        values += 1e-7 * gradients[name]
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradients[name] ** 2).sum(), rel=1e-3
        )


def test_handles_empty_labels_and_empty_corpus(spark, examples):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert drop_toxic(documents(spark, examples[0]), empty_labels_df).count() == 300
    assert score_toxicity(documents(spark, []), examples[1]).collect() == []
