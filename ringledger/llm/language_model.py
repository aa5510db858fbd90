"""Score documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end token.

1. Count all training tokens. The most frequent words (the shortlist) each get their own token ID.
   The rest share one ID per suffix hash bucket and split its probability in proportion to their
   add-one smoothed counts.
2. Warm up the model on a sample. Each task then trains a replica on its partition of the full
   training set, and the replica weights are averaged.
3. Score the documents using a size-limited, in-memory lexicon of frequent word counts. Counts for
   all other words are added with a join.
"""

import copy
import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import arrays
from ringledger.llm.gru import END_TOKEN_ID, Gru
from ringledger.llm.learning import Adam
from ringledger.llm.tables import keyed, stored
from ringledger.operators.joins import lookup

# Words are never empty, so the empty string is a safe end-of-document marker.
_END_WORD = ""
_N_ENDINGS, _ENDING_LETTERS = 32, 2
_MAX_FREQUENT_BYTES = 64
_CHUNK_BYTES = 8 * 2**20
_WARM_UP_TOKENS = 1_000_000


class _Lexicon(NamedTuple):
    """The end token followed by the frequent words in descending order of count.

    The first ``shortlist`` entries have their own token IDs.
    """

    words: pa.Array
    counts: np.ndarray
    shortlist: int

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if absent) and its token ID."""
        ranks = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        in_shortlist = (ranks >= 0) & (ranks < self.shortlist)
        return ranks, np.where(
            in_shortlist, ranks, self.shortlist + _suffix_ids(vocabulary)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    hidden_size: int = 16,
    shortlist_size: int = 2048,
    n_classes: int = 24,
    backprop_steps: int = 16,
    max_frequent_words: int = 500_000,
) -> DataFrame:
    """Train on the rows not matching ``held_out``, a predicate on ``doc_id``, and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from an add-one
    smoothed unigram model, and ``score`` from the GRU. ``max_frequent_words`` limits the size of
    the broadcast lexicon.

    Null or empty text yields only the end token. Duplicate rows are trained on and scored once per
    occurrence. With no training rows, all words are unknown and all token IDs are equally likely.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    keyed_docs = keyed(docs).select(
        "row_key", "doc_id", is_held_out.alias("held_out"), "text"
    )
    train_docs = keyed_docs.filter("NOT held_out")
    counts = stored(_count_words(train_docs), "word-counts")
    is_frequent = _frequent_word_filter(counts, max_frequent_words)
    lexicon = _build_lexicon(counts.filter(is_frequent), shortlist_size)
    n_tokens, n_distinct, smoothed_counts = _compute_symbol_counts(counts, lexicon)

    model = Gru(smoothed_counts, hidden_size, n_classes)
    sample_modulus = n_tokens // _WARM_UP_TOKENS + 1
    sample = train_docs.filter(F.xxhash64("row_key") % sample_modulus == 0).repartition(
        1
    )
    _train(
        model, lexicon, sample.sortWithinPartitions("row_key"), 0.01, 32, backprop_steps
    )
    _train(model, lexicon, train_docs, 0.003, 256, backprop_steps)

    scored = stored(
        _score_with_lexicon(keyed_docs, model, lexicon, smoothed_counts), "scores"
    )
    rare_words = scored.select("row_key", F.explode("other_words").alias("word"))
    rare_word_stats = (
        lookup(rare_words, counts.filter(~is_frequent), ["word"])
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_other"),
            F.sum(F.log10(F.col("count") + 1)).alias("other_logs"),
        )
    )
    rare_log_counts = F.coalesce("other_logs", F.lit(0.0))
    log_normalizer = F.col("n_tokens") * math.log10(n_tokens + n_distinct + 1)
    return scored.join(rare_word_stats, "row_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + rare_log_counts - log_normalizer).alias("base_score"),
        (F.col("model_logs") + rare_log_counts).alias("score"),
    )


def _tokenize(chunk: pa.RecordBatch) -> arrays.TokenizedTexts:
    words = arrays.split_words(pc.ascii_lower(chunk["text"]))
    return arrays.TokenizedTexts(
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        arrays.sizes_to_offsets(words.sizes + 1),
        pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([_END_WORD])]),
    )


def _suffix_ids(words: pa.Array) -> np.ndarray:
    suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -_ENDING_LETTERS))
    buckets = [
        zlib.crc32(suffix) % _N_ENDINGS
        for suffix in arrays.to_utf8_bytes(suffixes.dictionary)
    ]
    return np.array(buckets, np.int32)[suffixes.indices.to_numpy()]


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_tokenize, arrays.chunks(batches, _CHUNK_BYTES)):
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _frequent_word_filter(counts: DataFrame, max_words: int) -> Column:
    """Build a predicate matching the end token and at most ``max_words`` frequent words.

    The frequency cutoff comes from a log-scale histogram of the counts.
    """
    level = F.when(
        F.octet_length("word") <= _MAX_FREQUENT_BYTES, F.floor(8 * F.log2("count"))
    )
    histogram = counts.groupBy(level.alias("level")).count().dropna().collect()
    min_level, remaining = math.inf, max_words
    for value, n_words in sorted(histogram, reverse=True):
        remaining -= n_words
        min_level = value if remaining >= 0 else min_level
    return (F.col("word") == _END_WORD) | (level >= min_level).eqNullSafe(True)


def _build_lexicon(frequent_words: DataFrame, shortlist_size: int) -> _Lexicon:
    table = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    n_end_tokens = pc.sum(
        table.filter(pc.field("word") == _END_WORD)["count"], min_count=0
    ).as_py()
    table = table.filter(pc.field("word") != _END_WORD)
    words = pa.concat_arrays(
        [pa.array([_END_WORD]), *table["word"].cast(pa.string()).chunks]
    )
    counts = np.insert(table["count"].to_numpy(), END_TOKEN_ID, n_end_tokens)
    return _Lexicon(words, counts, min(shortlist_size + 1, len(words)))


def _compute_symbol_counts(
    counts: DataFrame, lexicon: _Lexicon
) -> tuple[int, int, np.ndarray]:
    """Return the total and distinct token counts, and the add-one counts summed per token ID.

    Each suffix bucket also reserves one count for an unknown word.
    """
    suffix_id = (
        F.crc32(F.right("word", F.lit(_ENDING_LETTERS)).cast("binary")) % _N_ENDINGS
    )
    totals = np.zeros((_N_ENDINGS, 2), np.int64)
    for bucket, *stats in (
        counts.groupBy(suffix_id).agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[bucket] = stats
    smoothed = lexicon.counts[: lexicon.shortlist] + 1
    shortlist_totals = np.bincount(
        _suffix_ids(lexicon.words[: lexicon.shortlist]),
        smoothed * (smoothed > 1),
        _N_ENDINGS,
    )
    return *totals.sum(0).tolist(), np.append(
        smoothed, totals.sum(1) - shortlist_totals + 1
    )


def _train(
    model: Gru,
    lexicon: _Lexicon,
    docs: DataFrame,
    lr: float,
    batch_size: int,
    backprop_steps: int,
) -> None:
    """Train a replica per partition and update ``model`` to their token-weighted average."""
    shortlist_slice = slice(lexicon.shortlist)
    words = pa.array(lexicon.words[shortlist_slice].to_pylist())
    shortlist_lexicon = _Lexicon(
        words, lexicon.counts[shortlist_slice], lexicon.shortlist
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = copy.deepcopy(model), 0
        optimizer = Adam(replica.weights)
        for tokens in map(_tokenize, arrays.chunks(batches, _CHUNK_BYTES)):
            token_ids = shortlist_lexicon.look_up(tokens.vocabulary)[1][tokens.codes]
            replica.learn(token_ids, optimizer, lr, batch_size, backprop_steps)
            n_tokens += len(token_ids)
        if n_tokens:
            weights = replica.flattened()
            columns = np.arange(len(weights)), weights, np.full(len(weights), n_tokens)
            yield pa.record_batch(list(columns), ["place", "value", "tokens"])

    mean_weights = (
        docs.select("text")
        .mapInArrow(train_partition, "place long, value float, tokens long")
        .groupBy("place")
        .agg(F.expr("sum(double(value) * tokens) / sum(tokens) AS value"))
        .toArrow()
    )
    if mean_weights.num_rows:
        model.assign(mean_weights.sort_by("place")["value"].to_numpy())


def _score_with_lexicon(
    docs: DataFrame, model: Gru, lexicon: _Lexicon, smoothed_counts: np.ndarray
) -> DataFrame:
    """Compute partial scores per document, treating words outside the lexicon as unknown.

    Those words are returned in ``other_words`` so that their counts can be joined in later.
    """

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize(chunk)
        ranks, token_ids = lexicon.look_up(tokens.vocabulary)
        counts = np.where(ranks >= 0, lexicon.counts[ranks], 0)
        in_bucket_probs = np.where(
            token_ids < lexicon.shortlist, 1, (counts + 1) / smoothed_counts[token_ids]
        )
        gru_log_probs = model.log_likelihoods(
            token_ids[tokens.codes], tokens.bounds
        ) / math.log(10)

        def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[tokens.codes], tokens.bounds[:-1])

        rare_words = tokens.vocabulary.take(tokens.codes[(ranks < 0)[tokens.codes]])
        return pa.record_batch(
            {
                **{name: chunk[name] for name in ("row_key", "doc_id", "held_out")},
                "n_tokens": tokens.sizes,
                "n_known": sum_per_doc(counts > 0),
                "count_logs": sum_per_doc(np.log10(counts + 1)),
                "model_logs": gru_log_probs + sum_per_doc(np.log10(in_bucket_probs)),
                "other_words": pa.ListArray.from_arrays(
                    arrays.sizes_to_offsets(sum_per_doc(ranks < 0)), rare_words
                ),
            }
        )

    return docs.mapInArrow(
        lambda batches: map(score_chunk, arrays.chunks(batches, _CHUNK_BYTES)),
        "row_key long, doc_id long, held_out boolean, n_tokens long, n_known long, "
        "count_logs double, model_logs double, other_words array<string>",
    )
