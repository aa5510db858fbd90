"""Per-task steps of near-duplicate detection: MinHash signatures and matching within a cell."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ringledger.llm import arrays

_SHINGLE_BATCH_SIZE = 1024


class MinHash(NamedTuple):
    """MinHash over ``width``-word shingles, with a Jaccard threshold of ``min_percent``."""

    width: int
    min_percent: int
    n_coordinates: int
    miss_rate: float

    @property
    def min_matches(self) -> int:
        """Matching coordinates to require for a false negative rate of at most ``miss_rate``."""
        n, p = self.n_coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def sketches(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the size, digest and MinHash signature of each text's shingle set."""
        words, starts, bounds = self._shingles(texts)
        word_hashes = np.append(arrays.hash_strings(words.vocabulary), np.uint64(0))
        hashes = arrays.window_hashes(word_hashes[words.codes], self.width)[starts]
        # Multiplying by an odd number is a permutation of the 64-bit integers.
        factors = (
            arrays.mix64(np.arange(1, self.n_coordinates + 1, dtype=np.uint64))[:, None]
            | 1
        )
        signatures = np.full((len(texts), self.n_coordinates), np.iinfo(np.uint64).max)
        sizes, digests = [], []
        for signature, shingles in zip(signatures, np.split(hashes, bounds[1:-1])):
            shingles.sort()
            distinct = np.append(
                shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]
            )
            for start in range(0, len(distinct), _SHINGLE_BATCH_SIZE):
                permuted = factors * distinct[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(1), out=signature)
            sizes.append(len(distinct))
            digests.append(xxhash.xxh3_128_digest(distinct))
        offsets = np.arange(len(texts) + 1) * self.n_coordinates
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(digests),
            "signature": pa.ListArray.from_arrays(
                offsets, signatures.view(np.int64).ravel()
            ),
        }

    def links(self, cell: pa.Table) -> pa.Table:
        """Link each ``component`` in a cell to the smallest one reachable through similar texts.

        A row's candidates are the union of the posting lists in its ``prefix``, excluding rows it
        is already connected to. Its longer lists are not merged; the remaining collisions are
        counted from the signatures. Candidates with enough collisions are verified by exact
        Jaccard similarity.
        """
        cell = cell.sort_by("component")
        signatures = (
            pc.list_flatten(cell["signature"]).to_numpy().reshape(cell.num_rows, -1)
        )
        sizes, bitsets = zip(*self._shingle_sets(cell["text"].combine_chunks()))
        components = cell["component"].to_numpy()
        roots = np.searchsorted(components, components)
        postings = defaultdict(int)
        for row, prefix in enumerate(cell["prefix"].to_numpy()):
            candidate_bits, row_bit = 0, 1 << row
            for token in prefix.tolist():
                candidate_bits |= postings[token]
                postings[token] |= row_bit
            candidates = _bitset_to_indices(candidate_bits)
            candidates = candidates[roots[candidates] != roots[row]]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            pending = candidates[collisions >= self.min_matches].tolist()
            while pending:
                other = pending.pop()
                overlap = (bitsets[row] & bitsets[other]).bit_count()
                if 100 * overlap >= self.min_percent * (
                    sizes[row] + sizes[other] - overlap
                ):
                    min_root, max_root = sorted(roots[[row, other]])
                    roots[roots == max_root] = min_root
                    pending = np.extract(roots[pending] != min_root, pending).tolist()
        nodes, first_indices = np.unique(components, return_index=True)
        edges = pa.table({"node": nodes, "root": components[roots[first_indices]]})
        return edges.filter(roots[first_indices] != first_indices)

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[arrays.TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the words (short texts padded), shingle starts and per-text shingle offsets."""
        words = arrays.split_words(pc.ascii_lower(texts))
        padding = np.where(words.sizes > 0, np.maximum(self.width - words.sizes, 0), 0)
        codes = np.insert(
            words.codes, words.bounds[1:].repeat(padding), len(words.vocabulary)
        )
        words = arrays.TokenizedTexts(
            codes, arrays.sizes_to_offsets(words.sizes + padding), words.vocabulary
        )
        counts = np.maximum(words.sizes - self.width + 1, 0)
        return (
            words,
            arrays.concat_ranges(words.bounds[:-1], counts),
            arrays.sizes_to_offsets(counts),
        )

    def _shingle_sets(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield each text's distinct shingle count and a bitset of those repeated in ``texts``.

        Shingles are compared by value rather than by hash.
        """
        words, starts, bounds = self._shingles(texts)
        pa.default_memory_pool().release_unused()
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, self.width)[
            starts
        ]
        shingle_type = pa.binary(windows.itemsize * self.width)
        shingles = pa.Array.from_buffers(
            shingle_type, len(starts), [None, pa.py_buffer(windows)]
        )
        codes = pc.dictionary_encode(shingles).indices.to_numpy()
        is_repeated = np.bincount(codes) > 1
        bit_positions = np.cumsum(is_repeated)
        for text_codes in map(np.unique, np.split(codes, bounds[1:-1])):
            flags = np.zeros(bit_positions[-1] + 1, bool)
            flags[bit_positions[text_codes[is_repeated[text_codes]]]] = True
            yield len(text_codes), int.from_bytes(np.packbits(flags), "little")


def _bitset_to_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
