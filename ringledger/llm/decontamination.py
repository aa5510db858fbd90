"""Benchmark contamination detection and removal, using a suffix automaton of the test items.

Texts are compared word by word: A-Z are lowercased, and non-alphanumeric ASCII characters are
delimiters. Each document is streamed once through the automaton, which tracks the longest match
ending at each word. A match is a hit when it reaches either the length threshold (``window``
words) or the coverage threshold (``item_coverage`` of its item).

To bound the broadcast size, the benchmark is split into shards of about ``shard_bytes`` of text.
The corpus is scanned once per shard.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import arrays
from ringledger.llm.columns import let, map_adjacent_pairs, total
from ringledger.llm.suffix_automaton import SuffixAutomaton
from ringledger.llm.tables import keyed, restored, stored, exclude_rows
from ringledger.operators.joins import broadcast_if_small

_SPAN_FIELDS = "first_word", "stop_word", "start", "stop"
SHARD_BYTES = 2 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's overlap with the ``item_id`` and ``text`` rows of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a hit), ``longest_match``, the
    distinct ``item_ids`` as sorted strings, and the contaminated ``spans`` as word ranges and
    code-point ranges. Null texts and items have no words and match nothing. An item with a null ID
    still produces hits but is omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    return _find_matches(
        keyed(docs), benchmark, window, item_coverage, shard_bytes
    ).drop("row_key")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove contaminated spans from the text of ``docs``, preserving all columns.

    A document is dropped if more than ``max_hit_ratio`` of its words are contaminated, or if
    removing a span creates a new hit. Clean rows, including those with a null text, are returned
    unchanged and are not deduplicated.
    """
    keyed_docs = keyed(docs)
    match_args = window, item_coverage, shard_bytes
    contaminated = _find_matches(keyed_docs, benchmark, *match_args).filter("n_hit > 0")
    hits = stored(
        contaminated.select("row_key", "n_words", "n_hit", "spans"), "contaminated"
    )
    repairable = hits.filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    cleaned = stored(
        keyed_docs.join(broadcast_if_small(repairable), "row_key")
        .withColumn("text", _remove_spans(F.col("text"), F.col("spans")))
        .select(*keyed_docs.columns),
        "decontaminated",
    )
    still_contaminated = _find_matches(cleaned, benchmark, *match_args).filter(
        "n_hit > 0"
    )
    return restored(
        exclude_rows(keyed_docs, hits).union(exclude_rows(cleaned, still_contaminated)),
        docs,
    )


def _find_matches(
    keyed_docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    item_coverage: float,
    shard_bytes: int,
) -> DataFrame:
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be positive, and item_coverage above 0 and at most 1"
        )
    items = (
        benchmark.selectExpr("CAST(item_id AS STRING)", "text")
        .filter("text != ''")
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    shard_results = [
        _scan_shard(keyed_docs, items.filter(shard_id == shard), window, item_coverage)
        for shard in range(n_shards)
    ]
    results = (
        shard_results[0]
        if n_shards == 1
        else _merge_shard_results(reduce(DataFrame.union, shard_results))
    )
    n_hit = total(F.transform("spans", lambda span: span.stop_word - span.first_word))
    return results.select(
        "row_key",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "longest_match",
        "item_ids",
        "spans",
    )


def _scan_shard(
    keyed_docs: DataFrame, items: DataFrame, window: int, item_coverage: float
) -> DataFrame:
    """Broadcast one benchmark shard and scan every document with its suffix automaton."""
    shard_broadcast = keyed_docs.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items.collect()]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(
            [
                (item_id, words, min(window, math.ceil(item_coverage * len(words))))
                for item_id, text in shard_broadcast.value
                if (
                    words := text.encode()
                    .translate(arrays.WORD_NORMALIZATION_TABLE)
                    .split()
                )
            ]
        )
        return (_scan_chunk(chunk, automaton) for chunk in arrays.chunks(batches))

    span_ddl = ", ".join(f"{name}: long" for name in _SPAN_FIELDS)
    schema = (
        "row_key long, doc_id long, n_words long, longest_match long, "
        f"item_ids array<string>, spans array<struct<{span_ddl}>>"
    )
    results = stored(
        keyed_docs.select("row_key", "doc_id", "text").mapInArrow(
            scan_partition, schema
        ),
        "hits",
    )
    shard_broadcast.unpersist()
    return results


def _scan_chunk(chunk: pa.RecordBatch, automaton: SuffixAutomaton) -> pa.RecordBatch:
    results = []
    for text in arrays.to_utf8_bytes(chunk["text"]):
        normalized = text.translate(arrays.WORD_NORMALIZATION_TABLE)
        words = normalized.split()
        longest_match, spans, item_ids = automaton.scan(words)
        spans_with_offsets = (
            _add_char_offsets(normalized, arrays.merge_ranges(spans)) if spans else []
        )
        results.append(
            (len(words), longest_match, sorted(item_ids - {None}), spans_with_offsets)
        )
    n_words, longest_match, item_ids, spans = zip(*results)
    span_type = pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))
    return pa.record_batch(
        {
            "row_key": chunk["row_key"],
            "doc_id": chunk["doc_id"],
            "n_words": n_words,
            "longest_match": longest_match,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(span_type)),
        }
    )


def _add_char_offsets(
    normalized: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Append the start and stop code-point offsets to each word range."""
    data = np.frombuffer(normalized, np.uint8)
    word_offsets = arrays.runs(data[(data & 0xC0) != 0x80] != 32)
    return [
        (first, stop, word_offsets[first, 0], word_offsets[stop - 1, 1])
        for first, stop in spans
    ]


def _merge_shard_results(shard_results: DataFrame) -> DataFrame:
    """Aggregate per-shard results into one row per document."""
    return shard_results.groupBy("row_key", "doc_id", "n_words").agg(
        F.max("longest_match").alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        let(F.flatten(F.collect_list("spans")), _merge_spans).alias("spans"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and stops sorted independently, a gap is any start greater than the previous stop.
    """

    def make_span(first: Column, last: Column) -> Column:
        values = first.first_word, last.stop_word, first.start, last.stop
        return F.struct(
            *(value.alias(name) for value, name in zip(values, _SPAN_FIELDS))
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        def is_gap(before: Column, after: Column) -> Column:
            return F.coalesce(before.stop_word < after.first_word, F.lit(True))

        first_spans = F.filter(
            sorted_spans, lambda span, i: is_gap(F.get(sorted_spans, i - 1), span)
        )
        last_spans = F.filter(
            sorted_spans, lambda span, i: is_gap(span, F.get(sorted_spans, i + 1))
        )
        return F.zip_with(first_spans, last_spans, make_span)

    sorted_by_stop = F.array_sort(
        spans, lambda a, b: F.signum(a.stop_word - b.stop_word).cast("int")
    )
    return let(F.zip_with(F.sort_array(spans), sorted_by_stop, make_span), merge_sorted)


def _remove_spans(text: Column, spans: Column) -> Column:
    gap_texts = map_adjacent_pairs(
        spans, lambda a, b: F.substring(text, a.stop + 1, b.start - a.stop)
    )
    return F.concat(
        F.left(text, spans[0].start),
        F.array_join(gap_texts, ""),
        F.substr(text, F.element_at(spans, -1).stop + 1),
    )
