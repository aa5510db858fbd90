"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory that
contains the ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
schema. Nulls, empty texts and extra columns are handled as documented by each operator, and empty
input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm.decontamination import decontaminate
from ringledger.llm.near_dedup import drop_near_duplicates
from ringledger.llm.packing import pack_documents
from ringledger.llm.queries import get_surrogate_key, training_labels
from ringledger.llm.surrogates import pseudonymise
from ringledger.llm.tables import read_table, stored
from ringledger.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped."""
    return pseudonymise(docs, get_surrogate_key())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
