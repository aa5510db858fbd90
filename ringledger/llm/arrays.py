"""Executor-side array utilities: text chunking, word encoding, hashing and record packing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 4 * 2**20

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to spaces.
WORD_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches evenly into up to about ``target_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1)
        split_points = np.linspace(0, ends[-1], -(-ends[-1] // target_bytes) + 1)
        bounds = np.unique(np.searchsorted(ends, split_points, side="right"))
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)
            # Arrow would otherwise retain the chunk's memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table, which must only change ASCII. Nulls become empty strings."""
    return pa.array(
        [text.translate(table) for text in to_utf8_bytes(texts)], pa.binary()
    ).view(pa.string())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(mask: np.ndarray) -> np.ndarray:
    """Return a matrix with one ``[start, stop)`` row per run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def merge_ranges(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index at which its value first occurs."""
    codes = pc.dictionary_encode(pa.array(values)).indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Results are indexed by window start."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[shift : shift + len(windows)]
    return mix64(windows)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words.filter(is_word))
    bounds = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def pack_by_bucket(
    buckets: np.ndarray, *fields: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Pack records of 64-bit fields into one compressed block per bucket.

    This is far smaller than shuffling one row per record. Bytes of equal significance are stored
    together, so unused bytes compress to almost nothing.
    """
    if not len(buckets):
        return
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        records = np.stack([field[indices].view(np.int64) for field in fields])
        byte_planes = (
            records.view(np.uint8).reshape(len(fields), -1, 8).transpose(0, 2, 1)
        )
        yield int(buckets[indices[0]]), compressor.compress(
            np.ascontiguousarray(byte_planes)
        )


def unpack_blocks(blocks: Iterable[bytes], n_fields: int) -> np.ndarray:
    """Decode `pack_by_bucket` blocks into a matrix with one row per field."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((n_fields, 0), np.int64)]
    for block in blocks:
        byte_planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            n_fields, 8, -1
        )
        records = np.empty((n_fields, byte_planes.shape[2], 8), np.uint8)
        for byte_index in range(8):
            records[:, :, byte_index] = byte_planes[:, byte_index]
        parts.append(records.view(np.int64)[:, :, 0])
    return np.concatenate(parts, axis=1)
