"""Helpers to read corpus tables, assign unique row keys and materialize intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.files import materialize
from ringledger.operators.joins import broadcast_if_small

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: the executor and Python hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7500k",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows below ``spark.checkpoint.dir`` and let Spark drop the shuffles that led to them.

    The table outlives any executor, and a job needs the disk of its largest step, not of all.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, an ``others`` struct of non-text columns, and a ``row_key``.

    Keys are unique and increase with ``doc_id``, nulls last, with ties broken by a hash of the
    text. If all ids are unique and non-null, they are used as the keys at no extra cost.
    """
    positional_docs = docs.toDF(*(f"c{index}" for index in range(len(docs.columns))))
    doc_id_col, text_col = (
        f"c{docs.columns.index(name)}" for name in ("doc_id", "text")
    )
    df = positional_docs.select(
        F.col(doc_id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*(name for name in positional_docs.columns if name != text_col)).alias(
            "others"
        ),
    )
    if df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return df.withColumn("row_key", F.col("doc_id"))
    sorted_docs = df.withColumn("row_key", F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "row_key"
    )
    return stored(
        sorted_docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed"
    )


def restored(keyed_docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Undo `keyed`, restoring the columns of ``original_docs`` but keeping the current ``text``."""
    source_columns = (
        "text" if name == "text" else f"others.c{index}"
        for index, name in enumerate(original_docs.columns)
    )
    return keyed_docs.select(*source_columns).toDF(*original_docs.columns)


def exclude_rows(keyed_docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `keyed` rows against ``excluded`` on ``row_key``.

    Small key sets are broadcast to avoid shuffling the text.
    """
    excluded_keys = stored(excluded.select("row_key"), "keys")
    return keyed_docs.join(broadcast_if_small(excluded_keys), "row_key", "anti")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
