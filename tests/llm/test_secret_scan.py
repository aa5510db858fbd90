"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ringledger.llm import queries
from ringledger.llm.randomness import (
    ALPHABETS,
    select_significant_tests,
    with_randomness_tests,
)
from ringledger.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, make_edge_case_docs, read_docs

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def brute_force_secret_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, sample_dir).collect()
    }
    for doc_id, text in read_docs(sample_dir):
        spans, row = brute_force_secret_spans(text), rows_by_id.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_pattern_boundaries_and_edge_cases_match_brute_force(spark):
    texts = [
        "\U0001f600é TOKEN = 'abcdef' secret:abcde ſecret=abcdefgh",
        'password=token:abcdefgh api_key": "' + "0a" * 12,
        f"AKIA{'A' * 15} AKIA{'1' * 30} {'f' * 23} {'f' * 24}",
        "token=abcdef " * 3000,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, texts[2]), *make_edge_case_docs()]
    actual = Counter(
        (
            row.doc_id,
            *(finding[:3] for finding in row.findings if finding.kind != "random"),
        )
        for row in find_secrets(documents(spark, docs)).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_secret_spans(text or "")) for doc_id, text in docs
    )


def test_flags_random_keys_but_not_ordinary_strings(spark):
    rng = random.Random(1)
    encodings = ["upper_hex", "base32", "base62", "base64"] * 15
    keys = ["".join(rng.choices(ALPHABETS[name], k=64)) for name in encodings]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "some_rather_long_variable_name",
        "usr/local/share/applications/defaults",
        "ABABABABABABABABABABAB12",
        "0123456789ABCDEF0123456789ABCDEF0123456789ABCDEF",
        "donaudampfschifffahrtsgesellschaft",
    ]
    docs = [
        (doc_id, f"see {token} here") for doc_id, token in enumerate(keys + non_secrets)
    ]
    flagged_ids = {
        row.doc_id
        for row in find_secrets(documents(spark, docs)).collect()
        if row.findings
    }
    assert flagged_ids <= set(range(len(keys))) and len(flagged_ids) >= 0.95 * len(keys)


def test_computes_token_randomness_statistics(spark):
    row = with_randomness_tests(spark.sql("SELECT '00ff1a' AS token")).first()
    centered_values = [value - 7.5 for value in (0, 0, 15, 15, 1, 10)]
    covariance = sum(a * b for a, b in zip(centered_values, centered_values[1:])) / 5
    assert (row.encoding, row.runs) == ("hex", 4)
    assert row.chi_squared == pytest.approx(10 * 16 / 6 - 6)
    assert row.serial_correlation == pytest.approx(covariance / (255 / 12))


def test_significance_is_evaluated_per_stratum(spark):
    p_values = [
        ("few", 0.004),
        ("few", 0.9),
        ("many", 0.004),
        ("many", 1e-9),
        *[("many", 0.5)] * 50,
    ]
    significant_df = select_significant_tests(
        spark.createDataFrame(p_values, "band string, p double"), "p", ["band"], 0.02
    )
    assert sorted(significant_df.collect()) == [("few", 0.004), ("many", 1e-9)]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
