"""Queries that run the operators on a data directory's tables, with digests in place of text."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.columns import SPACE, text_or_empty
from ringledger.llm.decontamination import find_contamination
from ringledger.llm.host_quality import evaluate_document_quality
from ringledger.llm.language_model import score_documents
from ringledger.llm.near_dedup import find_near_duplicates
from ringledger.llm.packing import pack_documents
from ringledger.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from ringledger.llm.substring_dedup import remove_duplicate_substrings
from ringledger.llm.surrogates import replace_personal_data
from ringledger.llm.tables import in_fold, read_table
from ringledger.llm.toxicity import score_toxicity

KEY_VARIABLE = "RINGLEDGER_SURROGATE_KEY"
# Folds held out from training, as (number of folds, fold index).
_TOXICITY_FOLD, _LANGUAGE_FOLD = (5, 0), (7, 2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the fold held out for evaluating the toxicity classifier."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))


def get_surrogate_key() -> bytes:
    """Read the key from the environment, or warn and fall back to a public trial key."""
    if not os.environ.get(KEY_VARIABLE):
        warnings.warn(
            f"{KEY_VARIABLE} is not set, so anyone can test guesses against surrogates"
        )
    return (os.environ.get(KEY_VARIABLE) or "public trial key").encode()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:stop``, with counts and a pattern-match digest."""

    def count_findings(kind: str) -> Column:
        matching = F.filter("findings", lambda finding: finding.kind == kind)
        return F.size(matching).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.stop)
        )
        return F.array_join(spans, ",")

    pattern_findings = F.filter("findings", lambda finding: finding.kind != RANDOM_KIND)
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        F.sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings(RANDOM_KIND),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether document and host filtering keep it."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_rate",
        "host_rejected",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 and at its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        in_fold(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    replaced = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key()
    )
    return replaced.select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 75% over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and recurrent models of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(*_LANGUAGE_FOLD)
    )
