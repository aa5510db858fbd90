"""Shared preprocessing for the call log and the agent log.

A log row can be delivered more than once, producing exact duplicates. The daily report counts every
delivery; jobs that track calls over time deduplicate them.
"""

from pyspark.sql import DataFrame

from ringledger.functions.times import plus_seconds, sound_duration
from ringledger.operators.directory import normalize_agent_rows
from ringledger.schemas import DURATION_COLUMNS

CALL_KEYS = ["call_center", "call_id"]
EVENT_KEYS = ["call_center", "event_id"]
LEAD_KEYS = ["call_center", "lead_id"]

# SQL expression for the source log of a `union_logs` row.
LOG_NAME = "IF(is_call, 'call_log', 'agent_log')"


def distinct_calls(call_log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct call keys and ``columns``, deduplicating map-side before the shuffle."""
    return call_log.select(*CALL_KEYS, *columns).distinct()


def distinct_events(agent_log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct event keys and ``columns``, deduplicating map-side before the shuffle."""
    return agent_log.select(*EVENT_KEYS, *columns).distinct()


def dated_lead_calls(call_log: DataFrame) -> DataFrame:
    """Keep calls with a non-null ``lead_id`` and ``call_date``."""
    return call_log.filter("lead_id IS NOT NULL AND call_date IS NOT NULL")


def work_intervals(agent_log: DataFrame) -> DataFrame:
    """Convert events with an agent and a timestamp to intervals, setting invalid durations to 0.

    Each runs from ``start_at`` to ``end_at`` and lasts ``logged_sec``, the sum of its durations.
    """
    return (
        normalize_agent_rows(agent_log.filter("event_time IS NOT NULL"))
        .withColumns(
            {duration: sound_duration(duration) for duration in DURATION_COLUMNS}
        )
        .selectExpr(
            "*",
            "event_time AS start_at",
            f"{' + '.join(DURATION_COLUMNS)} AS logged_sec",
        )
        .withColumn("end_at", plus_seconds("start_at", "logged_sec"))
    )


def union_logs(call_log: DataFrame, agent_log: DataFrame) -> DataFrame:
    """Union both logs, adding ``is_call``, ``logged_at`` and ``log_date``.

    Aggregating the union takes one shuffle, whereas joining two aggregates would take more. Columns
    that exist in only one log are null in rows from the other.
    """
    calls = call_log.selectExpr("*", "true AS is_call", "call_date AS logged_at")
    events = agent_log.selectExpr("*", "false AS is_call", "event_time AS logged_at")
    return calls.unionByName(events, allowMissingColumns=True).selectExpr(
        "*", "to_date(logged_at) AS log_date"
    )
