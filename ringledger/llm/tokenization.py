"""Load a tokenizer on the executors and encode texts in batches."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ringledger.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_TOKENIZER_BYTES = 64 * 2**20
_MAX_CACHE_SIZE = 180_000
_SEGMENTS_PER_CALL = 256

# True for bytes that cannot start a whitespace character in UTF-8.
_STARTS_WORD = np.array(
    [b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, by default the byte-level one in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded since each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_sizes(tokenizer_json: str) -> np.ndarray | None:
    """Return token byte lengths for plain byte-level BPE that splits before words, otherwise None."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        (pre_tokenizer.get("type"), spec["model"].get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or spec["model"].get("continuing_subword_prefix")
        or spec["model"].get("end_of_word_suffix")
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in spec["model"]["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.uint16
    )


class Encoder:
    """Encode texts to the same token IDs as the tokenizer, without adding special tokens.

    When `token_sizes` provides ``sizes``, no token spans the boundary before a word's leading space.
    Texts are then split at those boundaries, and only uncached segments are tokenized.
    """

    def __init__(self, tokenizer_json: str, sizes: np.ndarray | None):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._sizes = sizes
        self._known = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        if self._sizes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        segments, text_starts = _segments(arrays.to_utf8_bytes(texts))
        cache_indices = self._learn(segments)
        token_counts = np.diff(self._bounds)[cache_indices]
        ids = self._ids[arrays.concat_ranges(self._bounds[cache_indices], token_counts)]
        return np.split(ids, arrays.sizes_to_offsets(token_counts)[text_starts[1:]])

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Tokenize and cache new segments, and return the cache index of every input segment."""
        num_cached = min(len(self._known), _MAX_CACHE_SIZE)
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._known[:num_cached], segments])
        )
        self._known, new_segments = encoded.dictionary, encoded.dictionary[num_cached:]
        new_ids = []
        for run in _merge_segments(new_segments):
            new_ids += self._tokenizer.encode_batch_fast(
                [run], add_special_tokens=False
            )[0].ids
        ids = np.array(new_ids, np.uint32)
        cache_end = self._bounds[num_cached]
        byte_ends = np.cumsum(pc.binary_length(new_segments).to_numpy())
        token_ends = np.searchsorted(
            arrays.sizes_to_offsets(self._sizes[ids]), byte_ends
        )
        self._ids = np.concatenate([self._ids[:cache_end], ids])
        self._bounds = np.concatenate(
            [self._bounds[: num_cached + 1], cache_end + token_ends]
        )
        return encoded.indices.to_numpy()[num_cached:]


def _merge_segments(segments: pa.Array) -> list[str]:
    """Concatenate segments where no token can span the boundary, to reduce tokenizer call overhead."""
    can_merge = pc.match_substring_regex(segments, r"^ [\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    can_merge[::_SEGMENTS_PER_CALL] = False
    runs = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(~can_merge), len(can_merge)), segments
    )
    return pc.binary_join(runs, pa.scalar("", segments.type)).to_pylist()


def _segments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space; return the segments and each text's first segment index."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data[:-1] == 32)
    is_boundary[spaces[_STARTS_WORD[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(segment_offsets), pa.py_buffer(joined)
    segments = pa.LargeStringArray.from_buffers(len(segment_offsets) - 1, *buffers)
    return segments, np.searchsorted(segment_offsets, text_offsets[:-1])
