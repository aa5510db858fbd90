"""Shifts, staffing levels and dialer time breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.functions.times import slot_start, time_slot, week_start
from ringledger.operators.directory import AGENT_KEYS, agent_attribute
from ringledger.operators.intervals import merge_spans
from ringledger.operators.logs import distinct_events, work_intervals
from ringledger.schemas import DURATION_COLUMNS
from ringledger.sources.tables import read_table


def agent_shifts(
    spark: SparkSession, data_dir: str, max_break_sec: int = 1800
) -> DataFrame:
    """Sessionize each agent's events into shifts for attendance and payroll checks.

    A shift ends at a break longer than ``max_break_sec`` and can span midnight.
    """
    intervals = work_intervals(read_table(spark, data_dir, "agent_log"))
    deduplicated_intervals = distinct_events(
        intervals, "agent_id", "start_at", "end_at", "logged_sec"
    )
    spans = deduplicated_intervals.selectExpr("*", "1 AS event_count")
    shifts = merge_spans(
        spans, AGENT_KEYS, max_break_sec, ["event_count", "logged_sec"]
    )
    return shifts.withColumnsRenamed({"start_at": "shift_start", "end_at": "shift_end"})


def staffing_by_half_hour(
    spark: SparkSession, data_dir: str, slot_sec: int = 1800
) -> DataFrame:
    """Allocate agents' logged and talk time to time slots, to compare staffing with demand."""

    def sum_slot_overlap(start_expr: str, duration_expr: str) -> str:
        end_expr = f"least({start_expr} + {duration_expr}, (slot + 1) * {slot_sec:d})"
        return f"sum(greatest({end_expr} - greatest({start_expr}, slot * {slot_sec:d}), 0))"

    intervals = (
        work_intervals(read_table(spark, data_dir, "agent_log"))
        .withColumn("start", time_slot("event_time", 1))
        .selectExpr("*", "pause_sec + wait_sec AS before_talk_sec")
        .filter("logged_sec > 0")
    )
    slots_expr = (
        f"sequence(start DIV {slot_sec:d}, (start + logged_sec - 1) DIV {slot_sec:d})"
    )
    return (
        distinct_events(
            intervals, "agent_id", "start", "logged_sec", "before_talk_sec", "talk_sec"
        )
        .selectExpr("*", f"explode({slots_expr}) AS slot")
        .groupBy("call_center", "slot")
        .agg(
            *aliased_columns(
                agents="count(DISTINCT agent_id)",
                logged_sec=sum_slot_overlap("start", "logged_sec"),
                talk_sec=sum_slot_overlap("start + before_talk_sec", "talk_sec"),
            )
        )
        .withColumn("slot", slot_start("slot", slot_sec))
        .withColumnRenamed("slot", "slot_start")
    )


def group_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's weekly talk, wait, pause, wrap-up and dead time.

    ``occupancy`` is the share of unpaused time that was spent on calls instead of waiting.
    """
    weekly_agent_totals = (
        work_intervals(read_table(spark, data_dir, "agent_log"))
        .withColumn("week_start", week_start("event_time"))
        .groupBy(*AGENT_KEYS, "week_start")
        .agg(*sum_columns(*DURATION_COLUMNS))
    )
    teams = agent_attribute(read_table(spark, data_dir, "dialer_users"), "user_group")
    handle_time_expr = "talk_sec + dispo_sec + dead_sec"
    return (
        weekly_agent_totals.join(teams, AGENT_KEYS)
        .groupBy("call_center", "user_group", "week_start")
        .agg(*aliased_columns(agents="count(*)"), *sum_columns(*DURATION_COLUMNS))
        .selectExpr(
            "*",
            f"try_divide({handle_time_expr}, {handle_time_expr} + wait_sec) AS occupancy",
        )
    )


def approx_wait_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per site and campaign; the report has only the mean.

    Each estimate is an observed wait time with a relative rank error of at most 1/``accuracy``.
    """
    quantiles_expr = f"percentile_approx(wait_sec, array(0.5, 0.9, 0.99), {accuracy:d})"
    return (
        read_table(spark, data_dir, "agent_log")
        .filter("wait_sec IS NOT NULL")
        .groupBy("call_center", "campaign_id")
        .agg(
            *aliased_columns(
                waits="count(*)",
                p50_wait_sec=f"{quantiles_expr}[0]",
                p90_wait_sec=f"{quantiles_expr}[1]",
                p99_wait_sec=f"{quantiles_expr}[2]",
            )
        )
    )
