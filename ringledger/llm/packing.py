"""Pack tokenized documents into sequences using minimum bin slack (Gupta and Ho, 1999).

Planning only needs a histogram of piece lengths, which has at most ``capacity`` rows for any
corpus, so a single plan covers all documents. Each piece is then assigned to a slot by its rank
among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ringledger.frames import from_records
from ringledger.llm import arrays
from ringledger.llm.tables import shuffle_partitions, stored
from ringledger.llm.tokenization import Encoder, broadcast_tokenizer, token_sizes

# Smaller than the default to leave memory for the tokenizer and its word cache.
_CHUNK_BYTES = 3 * 2**19
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack each document's tokens, followed by ``eos_id``, into sequences of at most ``capacity``.

    Only documents that exceed ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Returns one row per piece with ``doc_id``, ``piece``, its ``start`` in
    the document, ``length``, ``ids`` (little-endian uint32), the checksum ``ids_crc32``, and its
    position as ``sequence_id`` and ``offset``, both contiguous from 0.

    Null or empty text yields only the end token. Every row is packed, regardless of its ID.
    """
    pieces = stored(
        _tokenize_and_split(docs, capacity, eos_id, tokenizer_path), "pieces"
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    schema = StructType([StructField(name, LongType()) for name in _SLOT_FIELDS])
    slots = from_records(
        docs.sparkSession, list(_plan_slots(length_counts, capacity)), schema
    )
    return (
        _rank_pieces_by_length(pieces)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine `pack_documents` output into each sequence's ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of piece lengths, each with the number of bins that use it.

    Each bin gets the longest remaining piece plus the combination that best fills the rest. That
    combination stays optimal until its pieces run out, so all such bins are allocated at once.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = Counter([longest]) + find_best_fit_combination(
            remaining, capacity - longest
        )
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece lengths that best fill ``capacity``, preferring those listed first.

    Solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if some subset of the pieces
    seen so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += 1
            target -= length
    return selected


def _plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks and the start position for each length in each combination."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in combination.items():
            first_rank = next_rank[length]
            next_rank[length] += n_bins * copies
            yield dict(
                zip(
                    _SLOT_FIELDS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        sequence_id,
                        copies,
                        offset,
                    ),
                )
            )
            offset += length * copies
        sequence_id += n_bins


def _tokenize_and_split(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_path: str | None
) -> DataFrame:
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    sizes = token_sizes(tokenizer_bc.value)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bc.value, sizes)
        for chunk in arrays.chunks(batches, _CHUNK_BYTES):
            pieces = []
            for row, token_ids in enumerate(encoder.encode(chunk["text"])):
                id_bytes = token_ids.astype("<u4").tobytes() + eos_id.to_bytes(
                    4, "little"
                )
                stops = range(
                    len(token_ids) % capacity + 1, len(token_ids) + 2, capacity
                )
                for piece, stop in enumerate(stops):
                    start = max(stop - capacity, 0)
                    pieces.append(
                        (
                            row,
                            piece,
                            start,
                            stop - start,
                            id_bytes[4 * start : 4 * stop],
                        )
                    )
            row_indices, piece_indices, *rest = map(list, zip(*pieces))
            columns = [
                chunk["doc_id"].take(row_indices),
                np.array(piece_indices, np.int32),
                *rest,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return (
        docs.selectExpr("CAST(doc_id AS LONG)", "CAST(text AS STRING)")
        .mapInArrow(
            split_documents,
            "doc_id long, piece int, start long, length long, ids binary",
        )
        .withColumn("ids_crc32", F.crc32("ids"))
    )


def _rank_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharded because lengths may be heavily skewed.

    Ranks depend on each piece's file and row index, so they are deterministic across task retries.
    """
    n_shards = shuffle_partitions(pieces.sparkSession)
    sharded = pieces.selectExpr(
        "*", "xxhash64(_metadata.file_name) AS file", "_metadata.row_index AS line"
    ).withColumn("shard", F.pmod(F.xxhash64("file", "line"), F.lit(n_shards)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", (running_count - F.col("count")).alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("file", "line")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
