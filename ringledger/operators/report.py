"""The daily report: eight metrics per agent and day worked.

Each log is scanned once and reduced to additive totals, so a high-volume site or login is partially
aggregated in every task before the shuffle. The two logs and the agent directory are joined only
after aggregation to one row per agent and day.
"""

from pyspark.sql import DataFrame

from ringledger.functions.codes import IS_DISCONNECTED, IS_DROP, IS_MACHINE
from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.operators.dialer import Dialer
from ringledger.operators.directory import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    agent_names,
    normalize_agent_rows,
    listed_agents,
)
from ringledger.operators.statuses import with_flags
from ringledger.schemas import (
    DURATION_COLUMNS,
    METRIC_COLUMNS,
    REPORT,
    conform_to_schema,
)

# The counts are not mutually exclusive: a dropped call may also be human-answered. Bookings and
# answering machines are outcomes recorded by the agent, so they come from the agent log.
CALL_TOTALS = {
    "total_calls": "count(*)",
    "human_answered_calls": "count_if(is_human)",
    "drop_calls": f"count_if({IS_DROP})",
    "adc_calls": f"count_if({IS_DISCONNECTED})",
}
EVENT_TOTALS = {
    "events": "count(*)",
    "booked_calls": "count_if(is_sale)",
    "answering_machine_calls": f"count_if({IS_MACHINE})",
    "waits": "count(wait_sec)",
    **{duration: f"sum({duration})" for duration in DURATION_COLUMNS},
}

# The same aggregates for the output of `union_logs`.
TOTALS = {
    **{name: f"{expr} FILTER (WHERE is_call)" for name, expr in CALL_TOTALS.items()},
    **{
        name: f"{expr} FILTER (WHERE NOT is_call)"
        for name, expr in EVENT_TOTALS.items()
    },
}


def daily_report(dialer: Dialer, names: DataFrame | None = None) -> DataFrame:
    """Build the report for every site and day in the logs.

    An agent is reported once per entry in ``names``, which defaults to all names in the directory.
    """
    if names is None:
        names = agent_names(dialer.dialer_users)
    # Group events by raw login first, then merge the few variants. Taking the minimum variant in
    # the first aggregation would force a sort aggregate over the log instead of a hash aggregate.
    events = _prepare_log(dialer.agent_log, "event_time", dialer.flags)
    agent_days = merge_login_variants(
        events.groupBy(*AGENT_DAY_KEYS).agg(*aliased_columns(**EVENT_TOTALS))
    )
    return format_report(
        agent_days.join(call_totals(dialer), AGENT_DAY_KEYS, "left").join(
            names, AGENT_KEYS
        )
    )


def reported_agent_days(dialer: Dialer) -> DataFrame:
    """Return the report metrics per agent and day, keyed by normalized login and without names."""
    totals = event_totals(dialer).join(call_totals(dialer), AGENT_DAY_KEYS, "left")
    reported = totals.join(listed_agents(dialer.dialer_users), AGENT_KEYS)
    return fill_missing_metrics(with_time_metrics(reported)).selectExpr(
        *AGENT_DAY_KEYS, *METRIC_COLUMNS
    )


def roster(agent_log: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Return one row per listed agent, name and day with agent-log activity."""
    agent_days = normalize_agent_rows(
        agent_log.filter("event_time IS NOT NULL")
    ).selectExpr(*AGENT_KEYS, "to_date(event_time) AS log_date")
    return agent_days.distinct().join(agent_names(dialer_users), AGENT_KEYS)


def call_totals(dialer: Dialer) -> DataFrame:
    """Compute `CALL_TOTALS` per normalized login and day."""
    calls = normalize_agent_rows(
        _prepare_log(dialer.call_log, "call_date", dialer.flags)
    )
    return calls.groupBy(*AGENT_DAY_KEYS).agg(*aliased_columns(**CALL_TOTALS))


def event_totals(dialer: Dialer) -> DataFrame:
    """Compute `EVENT_TOTALS` per normalized login and day."""
    events = normalize_agent_rows(
        _prepare_log(dialer.agent_log, "event_time", dialer.flags)
    )
    return events.groupBy(*AGENT_DAY_KEYS).agg(*aliased_columns(**EVENT_TOTALS))


def merge_login_variants(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up totals from raw login variants to the normalized login.

    ``spelling`` is the lexicographically smallest variant in that day's agent log.
    """
    variants = totals.selectExpr("*", "IF(events > 0, agent_id, NULL) AS spelling")
    total_cols = [name for name in TOTALS if name in totals.columns]
    return (
        normalize_agent_rows(variants)
        .groupBy(*AGENT_DAY_KEYS, *extra_keys)
        .agg(*aliased_columns(spelling="min(spelling)"), *sum_columns(*total_cols))
    )


def with_time_metrics(totals: DataFrame) -> DataFrame:
    """Add the average wait and the dialer hours as exact decimals, or null if unknown.

    The hours add five separate sums, so they are null if any one duration was never recorded.
    """
    return totals.selectExpr(
        "*",
        f"{_decimal_divide('wait_sec', 'waits')} AS average_wait_sec",
        f"{_decimal_divide(' + '.join(DURATION_COLUMNS), '3600')} AS total_dialer_time",
    )


def fill_missing_metrics(metrics: DataFrame) -> DataFrame:
    """Replace null metrics with 0. Null names are left unchanged."""
    return metrics.fillna(0, list(METRIC_COLUMNS))


def format_report(named_totals: DataFrame) -> DataFrame:
    """Return the twelve report columns for agent-days with at least one agent-log row."""
    metrics = fill_missing_metrics(with_time_metrics(named_totals.filter("events > 0")))
    report = metrics.drop("agent_id").withColumnRenamed("spelling", "agent_id")
    return conform_to_schema(report, REPORT, "report")


def _prepare_log(log: DataFrame, time_col: str, flags: DataFrame) -> DataFrame:
    valid_rows = log.filter(f"agent_id IS NOT NULL AND {time_col} IS NOT NULL")
    return with_flags(
        valid_rows.selectExpr("*", f"to_date({time_col}) AS log_date"), flags
    )


def _decimal_divide(dividend: str, divisor: str) -> str:
    """Build a decimal division rounded half-up to four places. Doubles would misround ties."""
    return f"round(try_divide(CAST({dividend} AS DECIMAL(20)), CAST({divisor} AS DECIMAL(20))), 4)"
