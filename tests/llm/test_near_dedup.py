import random
from collections import Counter

import pytest

from ringledger.llm import queries
from ringledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    collect_multiset,
    sort_by_id,
    documents,
    lower,
    make_edge_case_docs,
    generate_text,
    read_docs,
    words,
)


def shingles(text):
    tokens = words(lower(text))
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {""}


def brute_force_near_dedup(docs):
    docs = sort_by_id(docs)
    shingle_sets, roots = [shingles(text) for _, text in docs], list(range(len(docs)))
    for i, doc_shingles in enumerate(shingle_sets):
        for j in range(i):
            n_shared = len(doc_shingles & shingle_sets[j])
            if n_shared and 100 * n_shared >= 75 * (
                len(doc_shingles) + len(shingle_sets[j]) - n_shared
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return Counter(
        (docs[index][0], len(shingle_sets[index]), docs[root][0], index == root)
        for index, root in enumerate(roots)
    )


def apply_random_edits(text, seed, n_edits):
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert collect_multiset(
        queries.near_dedup(spark, sample_dir)
    ) == brute_force_near_dedup(read_docs(sample_dir))


@pytest.mark.parametrize("tile_rows", [1024, 24])
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(spark, tile_rows):
    chain_tokens = generate_text(1, 700).split()
    base_text = generate_text(2, 150)
    shared_prefix = generate_text(3, 80)
    texts = [" ".join(chain_tokens[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        apply_random_edits(base_text, seed, 1 + seed % 7) for seed in range(150)
    ] + [base_text.upper()] * 40
    texts += [
        f"{shared_prefix} {generate_text(100 + seed, 8 + seed // 2)}"
        for seed in range(80)
    ]
    for seed in range(20):
        tokens = generate_text(300 + seed, 104).split()
        texts += [" ".join(tokens), " ".join(tokens[: 78 + seed % 2])]
    texts += ["a b", "A  b", "a b c", "a b c d e", "É", "é"]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, docs), tile_rows=tile_rows)
    assert collect_multiset(result_df) == brute_force_near_dedup(docs)


def test_drops_only_duplicates_from_edge_case_rows(spark):
    docs = make_edge_case_docs() + [(None, "one"), (1, None), (2, "")]
    deduped_df = drop_near_duplicates(documents(spark, docs))
    expected_df = documents(spark, list(set(docs) - {(None, "one")}))
    assert deduped_df.dtypes == expected_df.dtypes and collect_multiset(
        deduped_df
    ) == collect_multiset(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
