"""Spark session setup for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches and passes repeat the same plans, whose generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size, memory and partition counts are left to the caller."""
    builder = SparkSession.builder.appName("ringledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
