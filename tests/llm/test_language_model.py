import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringledger.llm import queries
from ringledger.llm.gru import END_TOKEN_ID, Gru
from ringledger.llm.language_model import score_documents
from ringledger.llm.learning import Adam
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_docs,
    generate_text,
    read_docs,
    words,
)


def assert_valid_counts(rows, docs, is_held_out):
    tokenized_docs = [(doc_id, [*words(lower(text)), None]) for doc_id, text in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.fixture
def model():
    model = Gru(np.array([50, 30, 9, 8, 3, 2, 1]), 4, 3)
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(size=values.shape) for name, values in model.weights.items()
    }
    return model


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_valid_counts(
        rows,
        read_docs(sample_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)


def test_scores_edge_cases_when_most_word_counts_require_a_join(spark):
    docs = [
        (n, generate_text(n, 50, 30) + " " + "Long" * 40) for n in range(30)
    ] + make_edge_case_docs()
    scored_df = score_documents(
        documents(spark, docs), F.col("doc_id") % 2 == 1, max_frequent_words=9
    )
    assert_valid_counts(
        scored_df.collect(), docs, lambda doc_id: doc_id is not None and doc_id % 2 == 1
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    docs = [(1, "a b"), (2, None)]
    scored_df = score_documents(documents(spark, docs), F.lit(True))
    assert_valid_counts(scored_df.collect(), docs, lambda doc_id: True)
    assert score_documents(documents(spark, [])).collect() == []


def test_gradients_match_finite_differences(model):
    targets = np.array(
        [[3, 6, END_TOKEN_ID, 2, 5, 1, END_TOKEN_ID], [1, 1, 4, 5, 2, 6, END_TOKEN_ID]]
    )
    gradients, _ = model.gradients(
        np.roll(targets, 1, 1).T, targets.T, np.zeros((2, 4))
    )

    def compute_loss():
        return (
            -model.log_likelihoods(targets.ravel(), np.array([0, 3, 7, 14])).sum() / 14
        )

    for name, values in model.weights.items():
        loss_before = compute_loss()
        direction = np.random.default_rng(1).normal(size=values.shape)
        values += 1e-7 * direction
        directional_derivative = (gradients[name] * direction).sum()
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            directional_derivative, rel=1e-3
        )


def test_scores_are_independent_of_windowing_and_batching(model):
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, 7, size), END_TOKEN_ID)
        for size in (3000, 0, 9000, 17, 3000)
    ]
    batched_scores = model.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    individual_scores = [
        model.log_likelihoods(doc, np.array([0, len(doc)]))[0] for doc in docs
    ]
    assert batched_scores == pytest.approx(individual_scores, rel=1e-12)


def test_hidden_state_retains_context_within_a_document():
    model = Gru(np.ones(6), 8, 2)
    docs = np.array([[1, 3, 3, 3, 4, END_TOKEN_ID], [2, 3, 3, 3, 5, END_TOKEN_ID]])
    token_stream = docs[np.random.default_rng(3).integers(2, size=8000)].ravel()
    model.learn(token_stream, Adam(model.weights), 0.03, lanes=8, steps=12)
    probabilities = np.exp(model.log_likelihoods(docs.ravel(), np.array([0, 6, 12])))
    assert 0.95 < probabilities.sum() <= 1
