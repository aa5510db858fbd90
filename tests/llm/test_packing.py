import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringledger.llm import queries
from ringledger.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_documents,
)
from ringledger.llm.tokenization import DEFAULT_TOKENIZER, Encoder, token_sizes
from tests.llm.corpus import documents, make_edge_case_docs, read_docs


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), token_sizes(tokenizer.to_str()))


def check_packing(pieces, docs, tokenizer, capacity):
    """Assert that every token is packed exactly once, with no gaps.

    Return the number of sequences used in excess of the theoretical minimum.
    """
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])
            ] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces)
        == expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, tokenizer):
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    assert check_packing(pieces, read_docs(sample_dir), tokenizer, 2048) <= 3


def test_packs_edge_case_and_equal_length_documents(spark, tokenizer):
    docs = (
        [(n, " a" * n) for n in (62, 63, 64, 127, 128)]
        + [(7, "same length")] * 200
        + make_edge_case_docs()
    )
    packed_df = pack_documents(documents(spark, docs), capacity=64)
    pieces = packed_df.collect()
    assert check_packing(pieces, docs, tokenizer, 64) <= 1
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_fit_combination_maximizes_used_capacity(lengths, capacity):
    selected = find_best_fit_combination(Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    "!",
    "<|endoftext|>",
]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_segment_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
