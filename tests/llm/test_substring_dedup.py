import hashlib
from collections import Counter

import pytest

from ringledger.llm import queries
from ringledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    collect_multiset,
    sort_by_id,
    documents,
    make_edge_case_docs,
    generate_text,
    read_docs,
    words,
)


def brute_force_substring_dedup(docs, ngram_size):
    seen = set()
    for doc_id, text in sort_by_id(docs):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - ngram_size + 1):
            ngram = tuple(tokens[start : start + ngram_size])
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduped_text


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = Counter(
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in brute_force_substring_dedup(
            read_docs(sample_dir), 20
        )
    )
    assert collect_multiset(queries.substring_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("fingerprint_bits", [56, 6])
def test_handles_branching_paths_and_edge_cases_despite_hash_collisions(
    spark, fingerprint_bits
):
    docs = [(seed, generate_text(seed, 120, vocabulary=3)) for seed in range(12)]
    docs += [(20, "again " * 200), (-3, "again\nagain  again\tagain again")]
    docs += [
        doc
        for doc in make_edge_case_docs()
        if fingerprint_bits > 6 or len(words(doc[1])) < 100
    ]
    rows = remove_duplicate_substrings(
        documents(spark, docs), 5, fingerprint_bits, tile_edges=7
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in rows
    )
    assert actual == Counter(brute_force_substring_dedup(docs, 5))


def test_preserves_whitespace_of_retained_words(spark):
    docs = [(1, "a b c"), (2, "x\n\ny  a b\tc z\n"), (3, None)]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, docs), 3).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3)] == [
        "a b c",
        "x\n\ny  z\n",
        None,
    ]
    assert rows_by_id[2].removed == [(2, 5)]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
