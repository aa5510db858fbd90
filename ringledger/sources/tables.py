"""Readers for the data directory, where each declared table holds the rows of all sites.

A table is plain Parquet at ``<name>.parquet``. The logs and the report history can also be managed
by this library's jobs under ``<name>``, in which case they are read from there.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger.days import DayRange
from ringledger.files import SharedPath
from ringledger.operators.dialer import REPORT_INPUTS, Dialer
from ringledger.operators.logs import union_logs
from ringledger.operators.statuses import flags_by_status
from ringledger.schemas import (
    DATE,
    LOG_TIMESTAMP_COLUMNS,
    TABLE_SCHEMAS,
    conform_to_schema,
    extend_schema,
    subset_schema,
)
from ringledger.sinks.central import CentralTable
from ringledger.sinks.published import SiteDayTable, is_published


def open_central_table(spark: SparkSession, data_dir: str) -> CentralTable:
    """Open the central report table, with ``report_history.parquet`` as its history if present."""
    path = f"{data_dir}/report_history"
    if SharedPath(spark, f"{path}.parquet").exists():
        return CentralTable(spark, path, _read_parquet(spark, f"{path}.parquet"))
    return CentralTable(spark, path)


def open_log_table(spark: SparkSession, data_dir: str, name: str) -> SiteDayTable:
    """Open the ingested ``call_log`` or ``agent_log``, partitioned by ``log_date`` and site."""
    return SiteDayTable(
        spark, f"{data_dir}/{name}", extend_schema(TABLE_SCHEMAS[name], log_date=DATE)
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Read a table with its declared schema, failing fast on missing or incompatible columns.

    If given, only ``columns`` are required and returned, and log tables are filtered to ``days``.
    """
    path = f"{data_dir}/{name}"
    if name in LOG_TIMESTAMP_COLUMNS and is_published(spark, path):
        log_table = open_log_table(spark, data_dir, name)
        df = log_table.read(log_table.days_within(days) if days else None)
    elif name == "report_history" and is_published(spark, path):
        df = open_central_table(spark, data_dir).read()
    else:
        df = _read_parquet(spark, f"{path}.parquet")
    schema = subset_schema(TABLE_SCHEMAS[name], columns or TABLE_SCHEMAS[name].names)
    if not days or name not in LOG_TIMESTAMP_COLUMNS:
        return conform_to_schema(df, schema, name)
    # Spark has no Parquet predicate pushdown for TIMESTAMP_NTZ; only partition pruning saves I/O.
    if "log_date" in df.columns:
        df = df.filter(days.condition("log_date"))
    return conform_to_schema(df, schema, name).filter(
        days.condition(LOG_TIMESTAMP_COLUMNS[name])
    )


def read_dialer(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> Dialer:
    """Read the five dialer tables with the columns required by the daily report."""
    return Dialer(
        **{
            name: read_table(spark, data_dir, name, ("call_center", *columns), days)
            for name, columns in REPORT_INPUTS.items()
        }
    )


def read_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the call log and the agent log."""
    return union_logs(
        read_table(spark, data_dir, "call_log"),
        read_table(spark, data_dir, "agent_log"),
    )


def read_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flags for each site's status codes from the system and campaign status tables."""
    return flags_by_status(
        read_table(spark, data_dir, "system_statuses"),
        read_table(
            spark, data_dir, "campaign_statuses", ("call_center", "status", "sale")
        ),
    )


def read_system_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the system status flags, which are enough to identify human-answered calls."""
    return flags_by_status(read_table(spark, data_dir, "system_statuses"))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    # Reading with the declared schema would silently fill missing columns with nulls.
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    return spark.read.schema(
        _get_cached_schema(spark, path, location.modified_at())
    ).parquet(path)


@lru_cache(maxsize=256)
def _get_cached_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Infer a table's schema, cached by modification time because inference runs a Spark job."""
    return spark.read.parquet(path).schema
