"""Monthly workbooks and their daily tabs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import create_scratch_dir
from ringledger.functions.labels import (
    parse_tab_title,
    reported_day,
    tab_title,
    workbook_title,
)
from ringledger.operators.ordering import with_position
from ringledger.sinks.workbooks import WorkbookSink
from ringledger.sources.tables import read_table

logger = logging.getLogger(__name__)


def monthly_report_export(
    spark: SparkSession,
    data_dir: str,
    base_title: str = "Agents",
    path: str | None = None,
) -> DataFrame:
    """Export the central table as monthly CSV workbooks under ``path``, and list their tabs."""
    sink = WorkbookSink(spark, path or create_scratch_dir(spark, "workbooks"))
    sink.export(read_table(spark, data_dir, "report_history"), base_title)
    logger.info("the current tabs are %s", sink.locations())
    return sink.contents()


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each workbook's dated tabs, newest first. Undated tabs have ``kept`` set to false."""
    tabs = read_table(spark, data_dir, "report_tabs").withColumn(
        "snapshot_date", parse_tab_title("title")
    )
    dated_tabs = tabs.filter("snapshot_date IS NOT NULL").selectExpr(
        "*", "-unix_date(snapshot_date) AS age", "shiftright(tab_index, 16) AS stretch"
    )
    indexed_tabs = with_position(
        dated_tabs, ["workbook_id"], ["age", "stretch"], "tab_index, tab_id"
    )
    undated_tabs = tabs.filter("snapshot_date IS NULL")
    return indexed_tabs.unionByName(undated_tabs, allowMissingColumns=True).selectExpr(
        "tab_id",
        "workbook_id",
        "title",
        "snapshot_date IS NOT NULL AS kept",
        "snapshot_date",
        "int(position) AS new_index",
    )


def report_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each export request's tab and workbook titles from the day before its run date."""
    return (
        read_table(spark, data_dir, "export_requests")
        .withColumn("log_date", reported_day("run_date"))
        .withColumns(
            {
                "day_label": tab_title("log_date"),
                "workbook_title": workbook_title("base_title", "log_date"),
            }
        )
        .selectExpr(
            "request_id",
            "log_date IS NOT NULL AS is_valid",
            "log_date",
            "day_label",
            "workbook_title",
        )
    )
