"""Intermediate report steps, for tracing how each metric is derived.

These plans share their expressions with the report. They cover every day in the logs unless they
take a date, and return normalized logins wherever they join or group on them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringledger.days import DayRange
from ringledger.operators import report
from ringledger.operators.directory import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    agent_names,
    normalize_agent_rows,
)
from ringledger.operators.joins import salted_lookup
from ringledger.operators.logs import LOG_NAME, union_logs
from ringledger.operators.statuses import filter_by_flag, filter_by_status
from ringledger.periods import REPORT_DATE
from ringledger.schemas import CALL_LOG, REPORT, conform_to_schema, subset_schema
from ringledger.sources.tables import read_dialer, read_flags, read_table


def previous_day_window(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE + timedelta(days=1)
) -> DataFrame:
    """Return the rows of both logs in the reporting window, the day before ``run_date``."""
    dialer = read_dialer(spark, data_dir, DayRange.of(run_date - timedelta(days=1)))
    return union_logs(dialer.call_log, dialer.agent_log).selectExpr(
        f"{LOG_NAME} AS log_name", "call_center", "agent_id", "logged_at", "status"
    )


def status_filter(spark: SparkSession, data_dir: str, code: str = "DROP") -> DataFrame:
    """Filter calls by status code, ignoring case and padding."""
    return filter_by_status(read_table(spark, data_dir, "call_log"), code)


def status_semi_join(
    spark: SparkSession, data_dir: str, flag: str = "is_human"
) -> DataFrame:
    """Return calls whose status has ``flag`` (``is_human`` or ``is_sale``) set for their site."""
    calls = read_table(spark, data_dir, "call_log")
    return filter_by_flag(calls, read_flags(spark, data_dir), flag).select(
        *CALL_LOG.names
    )


def agent_directory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join events to the agent directory, returning one row per event and agent name."""
    events = normalize_agent_rows(read_table(spark, data_dir, "agent_log"))
    names = agent_names(read_table(spark, data_dir, "dialer_users"))
    joined = salted_lookup(events, names, AGENT_KEYS, row_id="event_id")
    return joined.select(*AGENT_KEYS, "full_name", "event_id", "event_time")


def active_agent_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's report roster: agents in the directory with an agent-log row that day."""
    return report.roster(
        read_table(spark, data_dir, "agent_log"),
        read_table(spark, data_dir, "dialer_users"),
    )


def total_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per agent and day, regardless of status."""
    return _compute_call_metric(spark, data_dir, "total_calls")


def human_answered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per agent and day whose status the system list flags as human-answered."""
    return _compute_call_metric(spark, data_dir, "human_answered_calls")


def drop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped calls per agent and day."""
    return _compute_call_metric(spark, data_dir, "drop_calls")


def adc_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls to disconnected numbers per agent and day."""
    return _compute_call_metric(spark, data_dir, "adc_calls")


def booked_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per agent and day whose status any of the site's lists flags as a sale."""
    return _compute_event_metric(spark, data_dir, "booked_calls")


def answering_machine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answering machine events per agent and day."""
    return _compute_event_metric(spark, data_dir, "answering_machine_calls")


def average_wait_sec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wait per agent and day; null if no wait was recorded."""
    return _compute_event_metric(spark, data_dir, "average_wait_sec")


def total_dialer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dialer hours per agent and day; null if any duration column is null for the whole day."""
    return _compute_event_metric(spark, data_dir, "total_dialer_time")


def metrics_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with all eight metrics, leaving missing values null."""
    dialer = read_dialer(spark, data_dir)
    joined = (
        report.with_time_metrics(report.event_totals(dialer))
        .join(report.call_totals(dialer), AGENT_DAY_KEYS, "left")
        .join(agent_names(dialer.dialer_users), AGENT_KEYS)
    )
    return conform_to_schema(joined, REPORT, "figures")


def zero_filled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight metrics in one row per reported agent-day, with nulls filled with 0."""
    return _conform_to_report_schema(
        report.reported_agent_days(read_dialer(spark, data_dir))
    )


def _compute_call_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    totals = report.call_totals(read_dialer(spark, data_dir))
    return _conform_to_report_schema(totals.select(*AGENT_DAY_KEYS, metric))


def _compute_event_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    totals = report.event_totals(read_dialer(spark, data_dir))
    return _conform_to_report_schema(
        report.with_time_metrics(totals).select(*AGENT_DAY_KEYS, metric)
    )


def _conform_to_report_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, subset_schema(REPORT, df.columns), "figures")
