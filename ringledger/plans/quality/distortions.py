"""Measure errors in report metrics caused by not deduplicating or validating log rows."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import sound_duration
from ringledger.operators.directory import AGENT_DAY_KEYS, normalize_agent_rows
from ringledger.operators.intervals import covered_seconds
from ringledger.operators.logs import work_intervals
from ringledger.operators.statuses import with_flags
from ringledger.schemas import DURATION_COLUMNS
from ringledger.sources.tables import read_combined_logs, read_flags, read_table


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra rows caused by duplicate delivery for each affected agent-day.

    ``surplus_booked`` is the number of bookings for which commission would be paid in error.
    """
    logs = normalize_agent_rows(
        read_combined_logs(spark, data_dir).filter("logged_at IS NOT NULL")
    )
    duplicates = (
        logs.groupBy(*AGENT_DAY_KEYS, "status", "is_call", "call_id", "event_id")
        .agg(*aliased_columns(surplus="count(*) - 1"))
        .filter("surplus > 0")
    )
    return (
        with_flags(duplicates, read_flags(spark, data_dir))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *aliased_columns(
                surplus_calls="sum(IF(is_call, surplus, 0))",
                surplus_events="sum(IF(is_call, 0, surplus))",
                surplus_booked="sum(IF(is_sale AND NOT is_call, surplus, 0))",
            )
        )
    )


def dialer_time_audit(
    spark: SparkSession, data_dir: str, tolerance_sec: int = 900
) -> DataFrame:
    """Find agent-days where reported and wall-clock time differ by more than ``tolerance_sec``.

    Used for payroll checks. ``reported_sec`` is the basis of the report's hours: it includes
    negative and overflowed durations, and is 0 if any duration column is null for the whole day.
    ``sound_sec`` sums only valid durations. ``clock_sec`` also counts overlapping and duplicate
    intervals only once.
    """
    events = read_table(spark, data_dir, "agent_log").filter("event_time IS NOT NULL")
    dated_events = events.selectExpr("*", "to_date(event_time) AS log_date")
    reported_sec_expr = " + ".join(f"sum({column})" for column in DURATION_COLUMNS)
    totals = (
        normalize_agent_rows(dated_events)
        .withColumn("sound", sum(map(sound_duration, DURATION_COLUMNS)))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *aliased_columns(
                reported_sec=f"coalesce({reported_sec_expr}, 0)", sound_sec="sum(sound)"
            )
        )
    )
    return (
        totals.join(
            covered_seconds(work_intervals(dated_events), AGENT_DAY_KEYS),
            AGENT_DAY_KEYS,
            "left",
        )
        .selectExpr(*totals.columns, "coalesce(covered_sec, 0) AS clock_sec")
        .filter(f"abs(reported_sec - clock_sec) > {tolerance_sec:d}")
    )
