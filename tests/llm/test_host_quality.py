from collections import Counter

import pytest

from ringledger.llm import queries
from ringledger.llm.host_quality import evaluate_document_quality
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_docs,
    generate_text,
    read_docs,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    quality_df = queries.host_quality(spark, sample_dir)
    assert collect_multiset(quality_df.select(BASE_COLUMNS)) == Counter(
        brute_force_quality_metrics(*doc) for doc in read_docs(sample_dir)
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_edge_cases_without_host_are_evaluated_on_text_only(spark):
    docs = [
        (1, "a " * 9),
        (2, "a " * 8),
        (3, "x #\n \nx #\n \nx #\r\n"),
        *make_edge_case_docs(),
    ]
    quality_df = evaluate_document_quality(documents(spark, docs))
    assert collect_multiset(quality_df.select(BASE_COLUMNS)) == Counter(
        brute_force_quality_metrics(*doc) for doc in docs
    )
    assert quality_df.filter("kept = base_failed OR host_rate IS NOT NULL").isEmpty()


def test_rejects_host_only_with_sufficient_evidence(spark):
    host_stats = {f"good{n}.example": (2 + n % 3, 40) for n in range(30)}
    host_stats |= {"https://WWW.Spam.example:80/a": (80, 100), "small.example": (2, 3)}
    outcomes = [
        (host, n < n_failed)
        for host, (n_failed, total) in host_stats.items()
        for n in range(total)
    ]
    docs = [
        (n, generate_text(n, 5 if should_fail else 30))
        for n, (_, should_fail) in enumerate(outcomes)
    ]
    quality_df = evaluate_document_quality(
        documents(spark, docs, source=[host for host, _ in outcomes])
    )
    passing_by_host = {
        row.host: row for row in quality_df.filter("NOT base_failed").collect()
    }
    assert {host for host, row in passing_by_host.items() if not row.kept} == {
        "spam.example"
    }
    assert passing_by_host["spam.example"].host_rate == pytest.approx(0.8, abs=0.05)
    assert 0.1 < passing_by_host["small.example"].host_rate < 0.5


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []
