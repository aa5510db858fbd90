"""Dropped call analytics: drop rates, avoidable drops and follow-up contacts."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.codes import IS_DROP, normalize_code
from ringledger.functions.expressions import aliased_columns, over
from ringledger.functions.times import plus_seconds, seconds_between
from ringledger.operators.intervals import with_open_members
from ringledger.operators.logs import (
    CALL_KEYS,
    LEAD_KEYS,
    dated_lead_calls,
    distinct_calls,
    work_intervals,
)
from ringledger.operators.ordering import with_following_aggregates
from ringledger.operators.statuses import with_flags
from ringledger.sources.tables import read_system_flags, read_table


def rolling_drop_rate(
    spark: SparkSession, data_dir: str, limit_percent: int = 3
) -> DataFrame:
    """Compute each campaign's rolling 7-day drop rate over answered calls and flag limit breaches."""
    calls = read_table(spark, data_dir, "call_log").filter("call_date IS NOT NULL")
    dated_calls = calls.selectExpr("*", "to_date(call_date) AS log_date")
    deduped_calls = distinct_calls(dated_calls, "campaign_id", "log_date", "status")
    window_7d = over(["call_center", "campaign_id"], "log_date", "RANGE 6 PRECEDING")
    return (
        with_flags(deduped_calls, read_system_flags(spark, data_dir))
        .groupBy("call_center", "campaign_id", "log_date")
        .agg(
            *aliased_columns(
                drop_calls=f"count_if({IS_DROP})",
                answered=f"count_if(is_human OR {IS_DROP})",
            )
        )
        .selectExpr(
            "* EXCEPT (answered)",
            f"sum(drop_calls) {window_7d} AS drops_7d",
            f"sum(answered) {window_7d} AS answered_7d",
        )
        .selectExpr(
            "*",
            "try_divide(drops_7d, answered_7d) AS drop_rate_7d",
            f"100 * drops_7d > {limit_percent} * answered_7d AS over_limit",
        )
    )


def drops_with_waiting_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agents waiting at the time of each dropped call, to detect routing faults."""
    calls = read_table(spark, data_dir, "call_log").withColumn(
        "status", normalize_code("status")
    )
    dropped_calls = calls.filter(f"{IS_DROP} AND call_date IS NOT NULL")
    deduped_drops = distinct_calls(dropped_calls, "call_date", "campaign_id")
    wait_spans = (
        work_intervals(read_table(spark, data_dir, "agent_log"))
        .withColumn("start_at", plus_seconds("event_time", "pause_sec"))
        .withColumn("end_at", plus_seconds("start_at", "wait_sec"))
    )
    drops_with_counts = with_open_members(
        deduped_drops,
        "call_date",
        wait_spans,
        ["call_center"],
        member="agent_id",
        tag="campaign_id",
    )
    return drops_with_counts.drop("campaign_id").withColumnsRenamed(
        {"open_members": "waiting_agents", "open_with_tag": "same_campaign_agents"}
    )


def dropped_call_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped call with the lead's next successful contact, or nulls if there is none."""
    calls = dated_lead_calls(read_table(spark, data_dir, "call_log"))
    answered_calls = with_flags(calls, read_system_flags(spark, data_dir)).filter(
        f"is_human OR {IS_DROP}"
    )
    deduped_calls = distinct_calls(answered_calls, "lead_id", "call_date", "status")
    contact_expr = f"IF({IS_DROP}, NULL, struct(call_date, call_id, status))"
    return (
        with_following_aggregates(
            deduped_calls, LEAD_KEYS, "call_date", followup=("min", contact_expr)
        )
        .filter(IS_DROP)
        .withColumn("delay_sec", seconds_between("call_date", "followup.call_date"))
        .selectExpr(
            *CALL_KEYS,
            "lead_id",
            "call_date",
            "followup.call_id AS next_call_id",
            "followup.status AS next_status",
            "delay_sec",
        )
    )
