"""Recomputing the report from ingested logs for multiple days at once."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.days import DayRange
from ringledger.operators.dialer import Dialer
from ringledger.operators.directory import agent_attribute
from ringledger.operators.report import daily_report
from ringledger.operators.sites import active_sites
from ringledger.schemas import REPORT
from ringledger.sinks.central import CentralTable
from ringledger.sinks.published import SiteDayTable


def report_table(spark: SparkSession, path: str) -> SiteDayTable:
    """Open the report table, partitioned by day and site, with one row per agent-day and no ids."""
    return SiteDayTable(spark, path, REPORT)


def backfill(
    dialer: Dialer,
    registry: DataFrame,
    table: SiteDayTable,
    days: DayRange = DayRange(),
) -> None:
    """Write the report for every active site, overwriting all partitions in the date range."""
    sites = [site.call_center for site in active_sites(registry)]
    report = daily_report(dialer.on(days).at(sites))
    # Range partitioning balances tasks, limits output folders per task and splits only big site-days.
    num_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    staged = table.stage(
        report.repartitionByRange(num_partitions, "log_date", "call_center", "agent_id")
    )
    table.publish(staged, table.folders_of(table.days_within(days)))


def upsert(dialer: Dialer, central: CentralTable) -> None:
    """Upsert recomputed metrics into the central table, using each agent's minimum ``full_name``."""
    agent_names = agent_attribute(dialer.dialer_users, "full_name")
    central.merge(daily_report(dialer, agent_names))
