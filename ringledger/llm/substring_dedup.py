"""Deduplicate substrings by compacting the De Bruijn graph of the corpus.

Every window of k words is an edge, and a document is a walk along those edges.

1. Shuffle edges by fingerprint and label each duplicate with the position of an earlier
   occurrence, its source. Edges are deduplicated within each document chunk before the shuffle.
2. Compact labelled edges into paths. A path ends where the document diverges from its source.
   Tasks compact fixed-size tiles of a document, and joins merge the fragments across tiles.
3. Verify each path by comparing the SHA-256 of its words with that of its source. Mismatched
   paths are rechecked window by window, so fingerprint collisions do not affect the result.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm import arrays
from ringledger.llm.tables import keyed, shuffle_partitions, stored

_BLOCK_SCHEMA = "bucket long, labelled boolean, records binary"
_DIAGONAL_KEYS = ["row_key", "source_key", "shift"]
_SPAN_COLUMNS = ["row_key", "start", "stop"]
_BUCKET_TEXT_BYTES = 6 * 2**20
_SPANS_PER_ROW = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = 20,
    fingerprint_bits: int = 56,
    tile_edges: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts earlier in the
    same document. Windows are compared on the original input. Returns, for each row, ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining ``text``, with the
    whitespace of retained words preserved.

    Null text stays null and has no words. Texts shorter than a window are unchanged. Rows with a
    null id are ordered last. Among duplicate rows, one is treated as the original and the rest as
    copies. ``fingerprint_bits`` and ``tile_edges`` affect only performance.
    """
    keyed_docs = keyed(docs).select("row_key", "doc_id", "text")
    texts = keyed_docs.drop("doc_id")
    fragments = stored(
        _find_path_fragments(texts, window_size, fingerprint_bits, tile_edges),
        "fragments",
    )
    paths = stored(_merge_fragments(fragments), "paths")
    spans_by_doc = _verify_paths(paths, texts, window_size).groupBy("row_key")
    return keyed_docs.join(
        spans_by_doc.agg(F.collect_list(F.array("start", "stop")).alias("spans")),
        "row_key",
        "left",
    ).mapInArrow(
        lambda batches: (
            _remove_duplicate_spans(chunk, window_size)
            for chunk in arrays.chunks(batches)
        ),
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, stop: long>>, text string",
    )


def _find_path_fragments(
    texts: DataFrame, window_size: int, fingerprint_bits: int, tile_edges: int
) -> DataFrame:
    """Find edge ranges ``[start, stop)`` that match ``source_key`` at a word offset of ``shift``."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(texts.sparkSession), text_bytes // _BUCKET_TEXT_BYTES
    )
    graph = _Graph(window_size, fingerprint_bits, tile_edges, n_buckets)
    return (
        texts.sortWithinPartitions("row_key")
        .mapInArrow(graph.edges, _BLOCK_SCHEMA)
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda blocks: graph.label(blocks), _BLOCK_SCHEMA)
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _merge_consecutive_edges,
            "row_key long, source_key long, shift long, start long, stop long",
        )
    )


class _Graph:
    """Fingerprints edges and partitions them into buckets, first by fingerprint, then by tile."""

    def __init__(
        self, window_size: int, fingerprint_bits: int, tile_edges: int, n_buckets: int
    ):
        self.window = window_size
        self.mask = np.uint64(2**fingerprint_bits - 1)
        self.tile_edges = tile_edges
        self.n_buckets = np.uint64(n_buckets)

    def edges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's duplicate edges, labelled locally, followed by its distinct edges."""
        for chunk in arrays.chunks(batches):
            words = arrays.split_words(chunk["text"])
            edge_counts = np.maximum(words.sizes - self.window + 1, 0)
            offsets = arrays.concat_ranges(words.bounds[:-1], edge_counts)
            keys = np.repeat(chunk["row_key"].to_numpy(), edge_counts)
            starts = offsets - np.repeat(words.bounds[:-1], edge_counts)
            word_hashes = arrays.hash_strings(words.vocabulary)[words.codes]
            fingerprints = (
                arrays.window_hashes(word_hashes, self.window)[offsets] & self.mask
            )

            source_indices = arrays.first_occurrence_indices(fingerprints)
            candidate_indices = np.flatnonzero(
                source_indices != np.arange(len(source_indices))
            )
            candidate_offsets, source_offsets = (
                offsets[candidate_indices],
                offsets[source_indices[candidate_indices]],
            )
            is_duplicate = np.zeros(len(fingerprints), bool)
            is_duplicate[candidate_indices] = np.logical_and.reduce(
                [
                    words.codes[candidate_offsets + i]
                    == words.codes[source_offsets + i]
                    for i in range(self.window)
                ]
            )
            yield self._labelled(
                keys, starts, np.flatnonzero(is_duplicate), source_indices
            )
            fingerprints = fingerprints[~is_duplicate]
            keys = keys[~is_duplicate]
            starts = starts[~is_duplicate]
            yield _pack_blocks(
                fingerprints % self.n_buckets, False, fingerprints, keys, starts
            )

    def label(self, blocks: pa.Table) -> pa.Table:
        """Label each duplicate edge in a bucket with the position of its first occurrence."""
        unlabelled = blocks["records"].filter(pc.invert(blocks["labelled"]))
        fingerprints, keys, starts = arrays.unpack_blocks(unlabelled.to_pylist(), 3)
        edge_ids = arrays.first_occurrence_indices(fingerprints)
        repeated = np.flatnonzero(np.bincount(edge_ids)[edge_ids] > 1)
        repeated = repeated[np.lexsort((starts[repeated], keys[repeated]))]
        source_indices = arrays.first_occurrence_indices(fingerprints[repeated])
        duplicate_indices = np.flatnonzero(
            source_indices != np.arange(len(source_indices))
        )
        newly_labelled = pa.table(
            self._labelled(
                keys[repeated], starts[repeated], duplicate_indices, source_indices
            )
        )
        return pa.concat_tables(
            [
                newly_labelled,
                blocks.filter(blocks["labelled"]).cast(newly_labelled.schema),
            ]
        )

    def _labelled(
        self,
        keys: np.ndarray,
        starts: np.ndarray,
        duplicate_indices: np.ndarray,
        source_indices: np.ndarray,
    ) -> pa.RecordBatch:
        key = keys[duplicate_indices]
        start = starts[duplicate_indices]
        source = source_indices[duplicate_indices]
        tiles = arrays.mix64(key.view(np.uint64)) + (start // self.tile_edges).view(
            np.uint64
        )
        shift = starts[source] - start
        return _pack_blocks(
            tiles % self.n_buckets, True, key, keys[source], shift, start
        )


def _pack_blocks(
    buckets: np.ndarray, labelled: bool, *fields: np.ndarray
) -> pa.RecordBatch:
    packed = dict(arrays.pack_by_bucket(buckets, *fields))
    return pa.record_batch(
        {
            "bucket": pa.array(packed.keys(), pa.int64()),
            "labelled": pa.repeat(labelled, len(packed)),
            "records": pa.array(packed.values(), pa.binary()),
        }
    )


def _merge_consecutive_edges(blocks: pa.Table) -> pa.Table:
    """Merge edges that are consecutive in both their document and their source."""
    edges = arrays.unpack_blocks(blocks["records"].to_pylist(), 4)
    edges = edges[:, np.lexsort((edges[3], edges[0]))]
    is_boundary = (np.diff(edges) != np.array([[0], [0], [0], [1]])).any(axis=0)
    run_starts = np.flatnonzero(np.append(True, is_boundary))
    stops = edges[3, run_starts] + np.diff(run_starts, append=edges.shape[1])
    return pa.table([*edges[:, run_starts], stops], [*_DIAGONAL_KEYS, "start", "stop"])


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent fragments with the same document, source and shift into complete paths.

    Shared endpoints are dropped, then the n-th remaining start is paired with the n-th stop.
    """
    starts = fragments.select(*_DIAGONAL_KEYS, F.col("start").alias("node"), "start")
    stops = fragments.select(*_DIAGONAL_KEYS, F.col("stop").alias("node"), "stop")
    diagonal_window = Window.partitionBy(*_DIAGONAL_KEYS).orderBy("node")
    return (
        starts.join(stops, [*_DIAGONAL_KEYS, "node"], "full")
        .filter("start IS NULL OR stop IS NULL")
        .withColumn("path", F.count("start").over(diagonal_window))
        .groupBy(*_DIAGONAL_KEYS, "path")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("path")
    )


def _verify_paths(paths: DataFrame, texts: DataFrame, window_size: int) -> DataFrame:
    """Return the edge ranges confirmed by SHA-256 to duplicate earlier text."""
    digests = _compute_path_digests(paths, texts, window_size)
    source_digests = digests.toDF(
        "source_key", "source_start", "source_stop", "source_digest"
    )
    compared = stored(
        paths.selectExpr(
            "*", "start + shift AS source_start", "stop + shift AS source_stop"
        )
        .join(digests, _SPAN_COLUMNS)
        .join(source_digests, ["source_key", "source_start", "source_stop"])
        .selectExpr(*paths.columns, "digest = source_digest AS holds"),
        "compared-paths",
    )
    verified = compared.filter("holds").select(*_SPAN_COLUMNS)
    mismatched = compared.filter("NOT holds")
    if mismatched.isEmpty():
        return verified
    edges = mismatched.selectExpr(
        *_DIAGONAL_KEYS, "explode(sequence(start, stop - 1)) AS start"
    )
    edge_digests = _compute_path_digests(
        edges.withColumn("stop", F.col("start") + 1), texts, window_size
    )
    originals = edge_digests.groupBy("digest").agg(
        F.min(F.struct(*_SPAN_COLUMNS)).alias("span")
    )
    return verified.union(
        edge_digests.join(originals.select("span.*"), _SPAN_COLUMNS, "anti").select(
            *_SPAN_COLUMNS
        )
    )


def _compute_path_digests(
    paths: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Compute SHA-256 digests of the words in each path and in its source span."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            digests = []
            for text, spans in zip(
                arrays.to_utf8_bytes(chunk["text"]), chunk["spans"].to_pylist()
            ):
                words = text.split()
                for start, stop in spans:
                    passage = b" ".join(words[start : stop + window_size - 1])
                    digests.append(hashlib.sha256(passage).digest())
            keys = chunk["row_key"].take(pc.list_parent_indices(chunk["spans"]))
            starts, stops = (
                chunk["spans"].flatten().flatten().to_numpy().reshape(-1, 2).T
            )
            yield pa.record_batch(
                [keys, starts, stops, digests], [*_SPAN_COLUMNS, "digest"]
            )

    stack_expr = (
        "stack(2, row_key, start, stop, source_key, start + shift, stop + shift)"
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy("start", "stop")
    )
    span_groups = (
        paths.selectExpr(f"{stack_expr} AS (row_key, start, stop)")
        .distinct()
        .withColumn("portion", F.floor(row_number / _SPANS_PER_ROW))
        .groupBy("row_key", "portion")
        .agg(F.collect_list(F.array("start", "stop")).alias("spans"))
    )
    schema = "row_key long, start long, stop long, digest binary"
    return stored(
        texts.join(span_groups, "row_key").mapInArrow(hash_spans, schema),
        "span-digests",
    )


def _remove_duplicate_spans(chunk: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    n_words, removed, texts = [], [], []
    for text, spans in zip(
        arrays.to_utf8_bytes(chunk["text"]), chunk["spans"].to_pylist()
    ):
        data = np.frombuffer(text, np.uint8)
        word_starts = arrays.runs((data != 32) & ((data < 9) | (data > 13)))[:, 0]
        ranges = arrays.merge_ranges(
            (start, stop + window_size - 1) for start, stop in spans or ()
        )
        if ranges:
            byte_offsets = [
                0,
                *np.append(word_starts, len(text))[np.ravel(ranges)],
                len(text),
            ]
            text = b"".join(
                text[start:stop]
                for start, stop in zip(byte_offsets[::2], byte_offsets[1::2])
            )
        n_words.append(len(word_starts))
        removed.append(ranges)
        texts.append(text)
    range_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": n_words,
            "n_removed": [
                sum(stop - start for start, stop in ranges) for ranges in removed
            ],
            "removed": pa.array(removed, pa.list_(range_type)),
            "text": pc.if_else(
                chunk["text"].is_null(), None, pa.array(texts, pa.string())
            ),
        }
    )
