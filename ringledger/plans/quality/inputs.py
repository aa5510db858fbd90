"""Data quality issues in the dialer tables that make the report drop, duplicate or miscount rows."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import create_scratch_dir
from ringledger.functions.codes import IS_DROP, normalize_code
from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.jobs.validation import ValidatedLog
from ringledger.operators.directory import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    normalize_agent_rows,
    listed_agents,
)
from ringledger.operators.statuses import STATUS_KEYS
from ringledger.sources.tables import read_combined_logs, read_flags, read_table


def agent_log_validation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write valid and quarantined agent events under ``path`` and return the quarantined rows."""
    validated_log = ValidatedLog(spark, path or create_scratch_dir(spark, "validated"))
    validated_log.refresh(
        read_table(spark, data_dir, "agent_log"),
        read_table(spark, data_dir, "dialer_users"),
    )
    return validated_log.quarantine().select(
        "call_center", "event_id", "agent_id", "event_time", "reasons", "copies"
    )


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins that are missing or duplicated in the directory, with their activity counts."""
    directory_counts = (
        normalize_agent_rows(read_table(spark, data_dir, "dialer_users"))
        .groupBy(*AGENT_KEYS)
        .agg(
            *aliased_columns(
                directory_rows="count(*)",
                distinct_names="count(DISTINCT struct(full_name))",
            )
        )
    )
    activity_counts = (
        normalize_agent_rows(read_table(spark, data_dir, "agent_log"))
        .groupBy(*AGENT_KEYS)
        .agg(
            *aliased_columns(
                log_rows="count(*)", days_affected="count(DISTINCT to_date(event_time))"
            )
        )
    )
    conflict_type_expr = """CASE WHEN directory_rows = 0 THEN 'missing'
                      WHEN distinct_names > 1 THEN 'several_names'
                      ELSE 'repeated' END AS problem"""
    return (
        directory_counts.join(activity_counts, AGENT_KEYS, "full")
        .fillna(0)
        .filter("directory_rows != 1")
        .selectExpr(*AGENT_KEYS, conflict_type_expr, "* EXCEPT (call_center, agent_id)")
    )


def unknown_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged status codes that are undefined for their site and therefore never flagged."""
    return (
        read_combined_logs(spark, data_dir)
        .filter("status IS NOT NULL")
        .withColumn("status", normalize_code("status"))
        .join(read_flags(spark, data_dir), STATUS_KEYS, "left_anti")
        .groupBy(*STATUS_KEYS)
        .agg(
            *aliased_columns(
                call_rows="count_if(is_call)",
                event_rows="count_if(NOT is_call)",
                first_seen="min(logged_at)",
                last_seen="max(logged_at)",
            )
        )
    )


def call_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the call and agent logs by call, counting unmatched calls and status mismatches.

    If several events reference a call, the one with the lowest ``event_id`` is used.
    """
    per_call = (
        read_combined_logs(spark, data_dir)
        .filter("call_id IS NOT NULL")
        .withColumn("status", normalize_code("status"))
        .groupBy("call_id", "call_center")
        .agg(
            *aliased_columns(
                in_calls="bool_or(is_call)",
                in_events="bool_or(NOT is_call)",
                call_status="max(IF(is_call, status, NULL))",
                event_status="min_by(status, event_id)",
            )
        )
    )
    found_in_expr = (
        "IF(in_calls, IF(in_events, 'both', 'call_log_only'), 'agent_log_only')"
    )
    return (
        per_call.groupBy(
            "call_center",
            *aliased_columns(found_in=found_in_expr),
            "call_status",
            "event_status",
        )
        .agg(*aliased_columns(calls="count(*)"))
        .selectExpr(
            "*", "found_in = 'both' AND NOT call_status <=> event_status AS disagrees"
        )
    )


def unreported_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls included in the daily report and those excluded, by exclusion reason."""
    agent_days = (
        read_combined_logs(spark, data_dir)
        .withColumns(
            {"agent_id": normalize_code("agent_id"), "status": normalize_code("status")}
        )
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *aliased_columns(
                calls="count_if(is_call)",
                drop_calls=f"count_if(is_call AND {IS_DROP})",
                worked="bool_or(NOT is_call)",
            )
        )
        .filter("calls > 0")
    )
    report_status_expr = """CASE WHEN log_date IS NULL THEN 'no_time'
                   WHEN agent_id IS NULL THEN 'no_agent'
                   WHEN is_listed IS NULL THEN 'not_in_directory'
                   WHEN NOT worked THEN 'no_agent_activity'
                   ELSE 'reported' END"""
    return (
        agent_days.join(
            listed_agents(read_table(spark, data_dir, "dialer_users")),
            AGENT_KEYS,
            "left",
        )
        .groupBy("call_center", "log_date", *aliased_columns(fate=report_status_expr))
        .agg(*sum_columns("calls", "drop_calls"))
    )
