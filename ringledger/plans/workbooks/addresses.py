"""Parse and build dialer URLs. No HTTP requests are made."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.days import DayRange
from ringledger.files import create_scratch_dir
from ringledger.functions.expressions import aliased_columns
from ringledger.functions.urls import ExportPage, extract_host
from ringledger.jobs.export_queue import ExportQueue
from ringledger.operators.sites import active_rows
from ringledger.periods import FIRST_DAY, LAST_DAY
from ringledger.sources.tables import read_table


def site_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each manually entered URL in the registry and export requests."""
    registry_urls, request_urls = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{table}' AS source_table", f"{key} AS row_id", "site_url"
        )
        for table, key in (
            ("site_registry", "sheet_row"),
            ("export_requests", "request_id"),
        )
    )
    return (
        registry_urls.unionByName(request_urls)
        .withColumn("host", extract_host("site_url"))
        .selectExpr("source_table", "row_id", "host", "host IS NOT NULL AS has_host")
    )


def report_url_manifest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    page: str = "report.php",
    first_param: str = "",
    extra_params: Sequence[str] = (),
) -> DataFrame:
    """Build the export URL for each active site and day, listing campaigns with calls that day."""
    campaigns = (
        read_table(spark, data_dir, "call_log", days=DayRange(first_day, last_day))
        .selectExpr("call_center", "to_date(call_date) AS log_date", "campaign_id")
        .distinct()
        .groupBy("call_center", "log_date")
        .agg(
            *aliased_columns(
                groups="sort_array(collect_list('group[]=' || campaign_id))"
            )
        )
    )
    export_page = ExportPage(page, first_param, further_arguments=extra_params)
    return (
        active_rows(read_table(spark, data_dir, "site_registry"))
        .withColumn("host", extract_host("site_url"))
        .filter("host IS NOT NULL")
        .withColumn(
            "log_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(campaigns, ["call_center", "log_date"], "left")
        .withColumn("url", export_page.url("host", "log_date", "groups"))
        .select("sheet_row", "call_center", "log_date", "url")
    )


def export_request_queue(
    spark: SparkSession,
    data_dir: str,
    page: str = "report.php",
    first_param: str = "",
    time_params: Sequence[str] = ("query_time=00:00:00", "end_time=23:59:59"),
    extra_params: Sequence[str] = ("users[]=--ALL--", "file_download=1"),
    path: str | None = None,
) -> DataFrame:
    """Queue each distinct export URL under ``path`` and return the outcome of every request."""
    queue = ExportQueue(spark, path or create_scratch_dir(spark, "export-queue"))
    queue.refresh(
        read_table(spark, data_dir, "export_requests"),
        read_table(spark, data_dir, "dialer_users"),
        ExportPage(page, first_param, time_params, extra_params),
    )
    return queue.read()
