"""The daily report and its summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.days import DayRange
from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.operators.directory import (
    AGENT_KEYS,
    agent_attribute,
    normalize_agent_rows,
)
from ringledger.operators.joins import broadcast_if_small, salted_lookup
from ringledger.operators.report import TOTALS, daily_report, reported_agent_days
from ringledger.operators.statuses import (
    STATUS_KEYS,
    flags_by_status,
    status_listings,
    with_flags,
)
from ringledger.periods import REPORT_DATE
from ringledger.schemas import COUNT_COLUMNS
from ringledger.sources.tables import (
    read_combined_logs,
    read_dialer,
    read_flags,
    read_table,
)


def agent_performance(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the eight call and time metrics per agent active on ``report_date``, for all sites."""
    return daily_report(read_dialer(spark, data_dir, DayRange.of(report_date)))


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for every day in the logs, using the central table's twelve-column schema."""
    return daily_report(read_dialer(spark, data_dir))


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by site and day, with contact, drop and booking rates."""
    return (
        reported_agent_days(read_dialer(spark, data_dir))
        .groupBy("call_center", "log_date")
        .agg(
            *aliased_columns(agents="count(*)"),
            *sum_columns(*COUNT_COLUMNS),
            *aliased_columns(dialer_hours="double(sum(total_dialer_time))"),
        )
        .selectExpr(
            "*",
            "try_divide(human_answered_calls, total_calls) AS contact_rate",
            "try_divide(drop_calls, total_calls) AS drop_rate",
            "try_divide(booked_calls, dialer_hours) AS booked_per_hour",
        )
    )


def booked_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events counted in ``booked_calls``, with agent names, for commission checks.

    ``flagged_by`` indicates whether the system list, a campaign or both flag the status as a sale.
    """
    events = normalize_agent_rows(
        read_table(spark, data_dir, "agent_log").filter("event_time IS NOT NULL")
    )
    names = agent_attribute(read_table(spark, data_dir, "dialer_users"), "full_name")
    bookings = with_flags(events, read_flags(spark, data_dir)).filter("is_sale")
    return salted_lookup(bookings, names, AGENT_KEYS, row_id="event_id").selectExpr(
        "call_center",
        "event_id",
        "agent_id",
        "full_name",
        "event_time",
        "status",
        "talk_sec",
        "IF(is_system_sale, IF(is_campaign_sale, 'both', 'system'), 'campaign') AS flagged_by",
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call metrics per campaign across all agents.

    The report treats a status code as a sale site-wide if any campaign flags it.
    ``own_booked_calls`` counts only bookings flagged by the system list or their own campaign.
    """
    system_statuses = read_table(spark, data_dir, "system_statuses")
    campaign_statuses = read_table(spark, data_dir, "campaign_statuses")
    join_keys = [*STATUS_KEYS, "campaign_id"]
    campaign_sale_flags = (
        status_listings(system_statuses, campaign_statuses)
        .filter("NOT in_system")
        .groupBy(*join_keys)
        .agg(*aliased_columns(is_own_sale="bool_or(says_sale)"))
    )
    logs = read_combined_logs(spark, data_dir).filter("logged_at IS NOT NULL")
    count_columns = (
        "total_calls",
        "human_answered_calls",
        "drop_calls",
        "booked_calls",
    )
    return (
        with_flags(logs, flags_by_status(system_statuses, campaign_statuses))
        .join(
            broadcast_if_small(campaign_sale_flags, campaign_statuses),
            join_keys,
            "left",
        )
        .groupBy("call_center", "campaign_id", "log_date")
        .agg(
            *aliased_columns(
                **{column: TOTALS[column] for column in count_columns},
                own_booked_calls="count_if(NOT is_call AND (is_system_sale OR is_own_sale))",
            )
        )
    )


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site and status code with its human-answered and sale flags.

    ``sale_conflict`` marks codes whose sale flag differs between rows of the status tables.
    """
    listings = status_listings(
        read_table(spark, data_dir, "system_statuses"),
        read_table(spark, data_dir, "campaign_statuses"),
    )
    return listings.groupBy(*STATUS_KEYS).agg(
        *aliased_columns(
            in_system="bool_or(in_system)",
            campaigns="count(DISTINCT campaign_id)",
            is_human="bool_or(says_human)",
            is_sale="bool_or(says_sale)",
            sale_conflict="bool_or(says_sale) AND NOT bool_and(says_sale)",
        )
    )
