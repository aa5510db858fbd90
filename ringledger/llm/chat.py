"""Conversation formatting for training, with loss masks aligned by token offsets.

Each conversation is rendered as a single string and tokenized once. The character spans of turns
that contribute to the loss are then mapped to tokens by binary search. A turn is rendered as

    <|im_start|>role<|im_sep|>text<|im_end|>

Each marker is a separate token, so no token crosses the boundary of a turn's text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm import arrays
from ringledger.llm.columns import text_or_empty
from ringledger.llm.tables import shuffle_partitions
from ringledger.llm.tokenization import load_tokenizer, broadcast_tokenizer

TURN_START, ROLE_END, TURN_END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_BATCH_CHARS = 2**20
_FORMATTED_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "section", "part"], pa.int64())
    | {
        "formatted": pa.string(),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)

Turn = tuple[str, str]


class ChatTemplate:
    """Encodes and decodes conversations using a tokenizer extended with `MARKERS`.

    Special tokens that appear literally in a text are escaped with a backslash after their first
    character. A backslash is added even if some are already there, so escaping is reversible.
    """

    def __init__(self, tokenizer_definition: str):
        self._tokenizer = load_tokenizer(tokenizer_definition)
        self._tokenizer.add_special_tokens(list(MARKERS))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        lookarounds = [
            (
                f"(?<={re.escape(token.content[0])})",
                rf"(?=\\*{re.escape(token.content[1:])})",
            )
            for token in added_tokens
            if token.special
        ]
        self._gaps = re.compile(
            "|".join(before + after for before, after in lookarounds)
        )
        self._escapes = re.compile(
            "|".join(rf"{before}\\{after}" for before, after in lookarounds)
        )

    def escape(self, text: str) -> str:
        return self._gaps.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escapes.sub("", text)

    def encode(
        self, turns: Iterable[Turn], loss_roles: Sequence[str], learn_end: bool
    ) -> dict:
        formatted, loss_spans = "", []
        for role, text in turns:
            formatted += TURN_START + self.escape(role) + ROLE_END
            start = len(formatted)
            formatted += self.escape(text) + TURN_END
            if role in loss_roles:
                loss_spans.append(
                    (start, len(formatted) - (0 if learn_end else len(TURN_END)))
                )
        encoding = self._tokenizer.encode(formatted, add_special_tokens=False)
        token_starts, token_stops = np.reshape(encoding.offsets, (-1, 2)).T
        starts, stops = np.reshape(loss_spans, (-1, 2)).T
        first_tokens = np.searchsorted(token_starts, starts)
        mask = np.zeros(len(encoding), bool)
        mask[
            arrays.concat_ranges(
                first_tokens,
                np.searchsorted(token_stops, stops, "right") - first_tokens,
            )
        ] = True
        return {"formatted": formatted, "ids": encoding.ids, "loss_mask": mask}

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def read_turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token IDs into ``(role, text)`` pairs, splitting on the marker tokens."""
        marker_positions = np.flatnonzero(
            np.isin(ids, [self._tokenizer.token_to_id(m) for m in MARKERS])
        )
        return [
            (
                self._read(ids[start + 1 : separator]),
                self._read(ids[separator + 1 : end]),
            )
            for start, separator, end in marker_positions.reshape(-1, 3)
        ]

    def read_loss(self, ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode each contiguous run of tokens where ``loss_mask`` is true."""
        return [self._read(ids[start:stop]) for start, stop in arrays.runs(loss_mask)]

    def _read(self, ids: np.ndarray) -> str:
        return self.unescape(self.decode(ids))


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    learn_end: bool = False,
    tokenizer_path: str | None = None,
    section_turns: int = 4096,
    part_chars: int = 2**20,
) -> DataFrame:
    """Return the ``formatted`` text, token ``ids`` and ``loss_mask`` for each ``conv_id``.

    The mask selects the text of ``loss_roles`` turns, plus their end markers if ``learn_end`` is
    set. To keep a single task from holding a huge conversation, every ``section_turns`` turn
    numbers form a ``section`` with its own row, and a new ``part`` starts at the first turn after
    ``part_chars`` characters. Concatenating the tokens in section and part order gives the tokens
    of the full conversation.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty strings, duplicate rows become repeated turns, and rows with a null
    ``conv_id`` form one conversation.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(tokenizer_broadcast.value)
        rows = []
        n_chars = 0
        for part_key, part_turns in _split_into_parts(batches, part_chars):
            rows.append(part_key | template.encode(part_turns, loss_roles, learn_end))
            n_chars += len(rows[-1]["formatted"])
            if n_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, _FORMATTED_SCHEMA)
                rows, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FORMATTED_SCHEMA)

    return (
        _assign_sections(turns, section_turns)
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(encode_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Assign each turn a ``section``. A null ``turn`` goes in its conversation's last section."""
    sectioned = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.expr(f"greatest(turn, 0) DIV {section_turns}").alias("section"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    last_sections = sectioned.groupBy(F.col("conv_id").alias("of")).agg(
        F.max("section").alias("section")
    )
    unnumbered = (
        sectioned.where("turn IS NULL")
        .drop("section")
        .join(last_sections, F.expr("conv_id <=> of"))
    )
    return sectioned.where("turn IS NOT NULL").unionByName(unnumbered.drop("of"))


def _split_into_parts(
    batches: Iterator[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[dict, list[Turn]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conv_id, section), section_rows in groupby(
        rows, lambda row: (row["conv_id"], row["section"])
    ):
        part_key = {"conv_id": conv_id, "section": section, "part": 0}
        turns = []
        n_chars = 0
        for row in section_rows:
            if n_chars >= part_chars:
                yield part_key, turns
                part_key = part_key | {"part": part_key["part"] + 1}
                turns = []
                n_chars = 0
            turns.append((row["role"], row["text"]))
            n_chars += sum(map(len, turns[-1] + MARKERS))
        yield part_key, turns
