"""Tests for chat formatting. All turns are synthetic, including those that imitate markers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm.chat import MARKERS, TURN_END, ChatTemplate, format_conversations
from ringledger.llm.tokenization import broadcast_tokenizer
from tests.llm.corpus import generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, section string"
FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    "<",
    "\\",
    "|im_end|>",
    " ",
    "\n",
    "a",
    "\U0001f600",
    "é",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def template(spark):
    return ChatTemplate(broadcast_tokenizer(spark).value)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.just("assistant") | TEXTS, TEXTS), min_size=1, max_size=4))
def test_turns_and_loss_spans_round_trip_through_encoding(template, turns):
    encoded = template.encode(turns, ["assistant"], learn_end=False)
    ids = np.array(encoded["ids"])
    assert (
        template.decode(ids) == encoded["formatted"]
        and template.read_turns(ids) == turns
    )
    assistant_texts = [text for role, text in turns if role == "assistant" and text]
    assert template.read_loss(ids, encoded["loss_mask"]) == assistant_texts


def test_learn_end_includes_end_marker_in_loss_mask(template):
    encoded = template.encode(
        [("user", "a"), ("assistant", "b")], ["assistant"], learn_end=True
    )
    assert template.read_loss(np.array(encoded["ids"]), encoded["loss_mask"]) == [
        "b" + TURN_END
    ]


@pytest.mark.parametrize("limits", [{}, {"section_turns": 2, "part_chars": 50}])
def test_edge_cases_encode_identically_with_and_without_chunking(
    spark, template, limits
):
    conversations = {
        1: [
            (-1, "user", "a"),
            (2, "assistant", "b"),
            (2, "assistant", "b"),
            (2, "user", "a"),
        ],
        2: [
            (0, None, None),
            (5, "assistant", generate_text(1, 40_000)),
            (None, "user", "last"),
        ],
        3: [(None, "assistant", "")],
        None: [(0, "user", "whose?"), (None, "assistant", " nobody's\n")],
    }
    rows = [
        (conv_id, *turn, "extra")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    parts = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), **limits
    ).collect()
    assert len(parts) == (8 if limits else 4)
    for conv_id, turns in conversations.items():
        conv_parts = sorted(
            (part for part in parts if part.conv_id == conv_id), key=lambda p: p[1:3]
        )
        expected = template.encode(
            [(r or "", t or "") for _, r, t in turns], ["assistant"], False
        )
        assert [token for part in conv_parts for token in part.ids] == expected["ids"]
        assert [flag for part in conv_parts for flag in part.loss_mask] == expected[
            "loss_mask"
        ].tolist()


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
