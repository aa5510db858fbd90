import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.decontamination import (
    SHARD_BYTES,
    decontaminate,
    find_contamination,
)
from ringledger.llm.suffix_automaton import SuffixAutomaton
from ringledger.llm.tables import read_table
from tests.llm.corpus import (
    collect_multiset,
    documents,
    lower,
    make_edge_case_docs,
    generate_text,
    read_docs,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(docs, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - ngram_size, 0) + 1 if tokens else 0):
            item_ids_by_ngram[tokens[start : start + ngram_size]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + length]]
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            read_docs(sample_dir), items, 10
        )
    )
    assert (
        collect_multiset(
            queries.benchmark_contamination(spark, sample_dir).drop("longest_match")
        )
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 150])
def test_matches_overlapping_and_edge_case_items_regardless_of_sharding(
    spark, shard_bytes
):
    items = [(n, generate_text(n, 3 + n, vocabulary=4)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (22, "ONE"),
        (None, "w0, W0; w1"),
        (9, "w3 w3"),
    ]
    docs = [
        (n, generate_text(100 + n, 80, vocabulary=4)) for n in range(20)
    ] + make_edge_case_docs()
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, docs), benchmark_df, 5, shard_bytes=shard_bytes
    )
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result_df.collect()
    )
    assert actual == Counter(brute_force_contamination(docs, items, 5))


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "red green blue"), (2, "left right")], ITEMS_SCHEMA
    )
    docs = [
        (1, "é\U0001f600 a b c: Red, GREEN blue! d e f red green blue g"),
        (2, "just red green blue"),
        (3, "a b c left red green blue right"),
    ]
    cleaned_df = decontaminate(
        documents(spark, docs + make_edge_case_docs()), benchmark_df
    )
    expected_df = documents(
        spark, [(1, "é\U0001f600 a b c: ! d e f  g"), *make_edge_case_docs()]
    )
    assert cleaned_df.dtypes == expected_df.dtypes and collect_multiset(
        cleaned_df
    ) == collect_multiset(expected_df)


@given(st.lists(st.text("abc", min_size=1), max_size=4), st.text("abcd"))
def test_suffix_automaton_finds_longest_match_and_contained_items(items, text):
    automaton = SuffixAutomaton([(item, item, len(item)) for item in items])
    substrings = [
        text[start:stop] for stop in range(len(text) + 1) for start in range(stop)
    ]
    longest, _, contained_items = automaton.scan(text)
    assert longest == max(
        (len(s) for s in substrings if any(s in item for item in items)), default=0
    )
    assert contained_items == {item for item in items if item in text}


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert decontaminate(documents(spark, [(1, "a")]), empty_benchmark_df).count() == 1
    assert find_contamination(documents(spark, []), empty_benchmark_df).collect() == []
