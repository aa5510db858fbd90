"""Score toxicity with a convolutional classifier and filter documents by per-language thresholds.

The classifier is trained on a size-limited sample of the labelled documents, using only their text.
Documents are scored without truncation. All labelled documents outside the training sample are then
used to calibrate the thresholds.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.frames import from_records
from ringledger.llm import arrays
from ringledger.llm.tables import keyed, restored, stored, exclude_rows
from ringledger.llm.text_cnn import TextCnn, Texts
from ringledger.operators.joins import broadcast_if_small, lookup

MAX_TRAINING_BYTES = 24 * 2**20
_MIN_ROW_BYTES = 1024
# Hold out one in this many labelled documents, so that small corpora also have calibration data.
_HOLDOUT_FOLDS = 10
_THRESHOLDS = [step / 20 for step in range(1, 20)]
_DEFAULT_THRESHOLD = 0.5
# Penalty, in misclassifications, per unit of distance from the default threshold.
_ERRORS_PER_SHIFT = 5.0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``lang``, ``threshold`` and ``rejected`` for each row.

    ``docs`` requires ``lang``, and ``labels`` requires ``doc_id`` and ``toxic``. Null labels are
    ignored, and a document with multiple labels is toxic if any is true. Training runs for ``steps``
    batches on at most ``max_training_bytes`` of untruncated text. Without examples of both classes,
    every text is scored with the smoothed fraction of toxic examples.

    Null text is scored as an empty string. Identical texts get identical scores. The threshold
    defaults to 0.5 if the language is null or has no labels outside the training sample.
    """
    return _classify_documents(
        keyed(docs), docs, labels, max_training_bytes, steps
    ).drop("row_key")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 1000,
) -> DataFrame:
    """Drop the rows that `score_toxicity` rejects, preserving all columns."""
    keyed_docs = keyed(docs)
    classified = _classify_documents(
        keyed_docs, docs, labels, max_training_bytes, steps
    )
    return restored(exclude_rows(keyed_docs, classified.filter("rejected")), docs)


def language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that best separates the ``toxic`` rows for each ``lang``."""
    costs = (
        F.struct(
            F.count_if((F.col("score") >= threshold) != F.col("toxic"))
            + _ERRORS_PER_SHIFT * abs(threshold - _DEFAULT_THRESHOLD),
            F.lit(threshold).alias("threshold"),
        )
        for threshold in _THRESHOLDS
    )
    return scored.groupBy("lang").agg(F.least(*costs)["threshold"].alias("threshold"))


def _classify_documents(
    keyed_docs: DataFrame,
    docs: DataFrame,
    labels: DataFrame,
    max_bytes: int,
    steps: int,
) -> DataFrame:
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sample, oversampling_ratio = _sample_balanced_labels(
        keyed_docs, doc_labels, max_bytes
    )
    model = _fit_classifier(keyed_docs.join(F.broadcast(sample), "doc_id"), steps)
    model.weights["bias"] -= math.log(oversampling_ratio)

    lang = F.col(f"others.c{docs.columns.index('lang')}").cast("string").alias("lang")
    scored = stored(
        _predict_scores(keyed_docs.select("row_key", "doc_id", lang, "text"), model),
        "toxicity",
    )
    holdout = doc_labels.join(F.broadcast(sample), "doc_id", "anti")
    thresholds = stored(
        language_thresholds(lookup(scored, holdout, ["doc_id"])), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(_DEFAULT_THRESHOLD))
    return lookup(scored, broadcast_if_small(thresholds), ["lang"], "left").select(
        "row_key",
        "doc_id",
        "score",
        "lang",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def _sample_balanced_labels(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return training labels (half the byte budget per class) and the toxic oversampling ratio."""
    row_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES))
    eligible = stored(
        docs.groupBy("doc_id")
        .agg(F.sum(row_bytes).alias("bytes"))
        .join(labels.filter(F.xxhash64("doc_id") % _HOLDOUT_FOLDS != 0), "doc_id"),
        "labelled",
    )
    class_counts = dict(eligible.groupBy("toxic").count().collect())
    records = []
    sampling_rates = {False: 1.0, True: 1.0}
    for toxic, class_count in class_counts.items():
        remaining_bytes = max_bytes // 2
        previous_count = len(records)
        candidates = eligible.filter(F.col("toxic") == toxic).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        for row in candidates.take(remaining_bytes // _MIN_ROW_BYTES):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                records.append(row.asDict())
        sampling_rates[toxic] = (len(records) - previous_count + 1) / (class_count + 1)
    sample = from_records(docs.sparkSession, records, eligible.drop("bytes").schema)
    return sample, sampling_rates[True] / sampling_rates[False]


def _fit_classifier(examples: DataFrame, steps: int) -> TextCnn:
    table = examples.select("doc_id", "text", "toxic").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    model = TextCnn()
    encoded_chunks = (
        model.read(chunk["text"]) for chunk in arrays.chunks(table.to_batches())
    )
    texts = reduce(
        Texts.followed_by, encoded_chunks, model.read(pa.array([], pa.string()))
    )
    model.fit(texts, table["toxic"].to_numpy().astype(int), steps)
    return model


def _predict_scores(docs: DataFrame, model: TextCnn) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(model.read(batch["text"]))
        return batch.drop_columns("text").append_column("score", pa.array(scores))

    return docs.mapInArrow(
        lambda batches: map(score_batch, arrays.chunks(batches)),
        "row_key long, doc_id long, lang string, score double",
    )
