"""Incremental ingestion of all active sites' log files into two central log tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.frames import from_records, empty_dataframe
from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.operators.logs import LOG_NAME
from ringledger.operators.sites import active_sites
from ringledger.schemas import LOG_TIMESTAMP_COLUMNS
from ringledger.sources.site_folders import DELIVERY, delivered_files, read_files
from ringledger.sources.tables import open_log_table, read_combined_logs


def ingest_site_logs(registry: DataFrame, sites_root: str, data_dir: str) -> None:
    """Append rows from the active sites' new files to ``data_dir``, tagged with their site.

    The manifest of ingested files is committed atomically with their rows. As a result, no file is
    parsed twice, reruns and interruptions create no duplicates, and sites may keep or delete old
    files. Delivered files must be immutable: a file with the same name but a different size or
    modification time is treated as new.
    """
    spark = registry.sparkSession
    sites = [site.call_center for site in active_sites(registry)]
    for log_name, time_column in LOG_TIMESTAMP_COLUMNS.items():
        log_table = open_log_table(spark, data_dir, log_name)
        if not log_table.version:
            log_table.publish([])
        manifest = empty_dataframe(spark, DELIVERY)
        if "taken" in log_table.notes:
            manifest = spark.read.schema(DELIVERY).parquet(
                f"{log_table.path}/{log_table.notes['taken']}"
            )
        source_files = delivered_files(spark, sites_root, log_name, sites)
        new_files = [
            file.asDict()
            for file in source_files.join(manifest, DELIVERY.names, "anti").collect()
        ]
        if not new_files:
            continue
        # A file covers one site and few days, so each task writes few partitions without a shuffle.
        df = read_files(
            spark, sites_root, log_name, [file["path"] for file in new_files]
        )
        staged = log_table.stage(df.withColumn("log_date", F.to_date(time_column)))
        manifest_path = f"_taken/{uuid.uuid4().hex}"
        manifest = manifest.union(from_records(spark, new_files, DELIVERY))
        manifest.hint("rebalance").write.parquet(f"{log_table.path}/{manifest_path}")
        log_table.publish(staged, taken=manifest_path)


def log_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per log, site and day, for reconciliation with the sites' own totals."""
    status_totals = (
        read_combined_logs(spark, data_dir)
        .groupBy(
            *aliased_columns(log_name=LOG_NAME), "call_center", "log_date", "status"
        )
        .agg(
            *aliased_columns(
                row_count="count(*)",
                null_agents="count_if(agent_id IS NULL)",
                total_sec="sum(IF(is_call, length_in_sec, talk_sec))",
                last_time="max(logged_at)",
            )
        )
    )
    return status_totals.groupBy("log_name", "call_center", "log_date").agg(
        *sum_columns("row_count", "null_agents"),
        *aliased_columns(
            status_spellings="count(status)",
            total_sec="sum(total_sec)",
            last_time="max(last_time)",
        ),
    )
