"""Metrics on the call outcomes that agents record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.codes import IS_DROP, normalize_code
from ringledger.functions.expressions import aliased_columns, over
from ringledger.functions.times import week_start
from ringledger.operators.directory import (
    AGENT_KEYS,
    agent_attribute,
    normalize_agent_rows,
)
from ringledger.operators.histograms import histogram, with_median, with_rank_stats
from ringledger.operators.logs import LEAD_KEYS, dated_lead_calls, distinct_calls
from ringledger.operators.ordering import with_following_aggregates
from ringledger.operators.statuses import STATUS_KEYS, filter_by_flag, with_flags
from ringledger.sources.tables import read_flags, read_table


def agent_leaderboard(
    spark: SparkSession, data_dir: str, max_rank: int = 3
) -> DataFrame:
    """Return the top agents by bookings per site and week. Ties share a rank and are all kept."""
    events = normalize_agent_rows(
        read_table(spark, data_dir, "agent_log").filter("event_time IS NOT NULL")
    )
    bookings = (
        filter_by_flag(events, read_flags(spark, data_dir), "is_sale")
        .withColumn("week_start", week_start("event_time"))
        .groupBy(*AGENT_KEYS, "week_start")
        .agg(*aliased_columns(booked_calls="count(*)"))
        .join(
            agent_attribute(read_table(spark, data_dir, "dialer_users"), "full_name"),
            AGENT_KEYS,
        )
    )
    site_week_keys = ["call_center", "week_start"]
    return (
        with_rank_stats(bookings, site_week_keys, "booked_calls")
        .filter(f"place <= {max_rank:d}")
        .selectExpr(
            *site_week_keys,
            "agent_id",
            "full_name",
            "booked_calls",
            "int(place) AS place",
        )
    )


def agent_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and median talk time per agent and status, plus the site share."""
    events = normalize_agent_rows(read_table(spark, data_dir, "agent_log")).withColumn(
        "status", normalize_code("status")
    )
    agent_status_keys = [*AGENT_KEYS, "status"]
    # The join implies this filter for one side only. Applying it to both lets them share one scan.
    talk_histogram = histogram(
        events.filter("call_center IS NOT NULL"), agent_status_keys, "talk_sec"
    )
    agent_stats = (
        with_median(talk_histogram, agent_status_keys, "talk_sec", "middle")
        .groupBy(*agent_status_keys)
        .agg(*aliased_columns(log_rows="sum(frequency)", median_talk_sec="max(middle)"))
    )
    # After aggregation, each agent or site has one row per status, so window partitions are small.
    site_shares = (
        talk_histogram.groupBy(*STATUS_KEYS)
        .agg(*aliased_columns(count="sum(frequency)"))
        .selectExpr(
            "call_center AS site",
            "status AS code",
            f"count / sum(count) {over(['call_center'])} AS site_share",
        )
    )
    return (
        agent_stats.selectExpr(
            "*", f"log_rows / sum(log_rows) {over(AGENT_KEYS)} AS agent_share"
        )
        .join(site_shares, F.expr("call_center = site AND status <=> code"))
        .select(
            *agent_status_keys,
            "log_rows",
            "agent_share",
            "site_share",
            "median_talk_sec",
        )
    )


def sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to all agents who spoke with the lead (linear multi-touch attribution).

    The report, by contrast, credits only the closing agent. A sale's contacts are the sale call and
    the lead's human-answered, non-dropped calls since its previous sale. Each contact gets an equal
    share of the sale's ``credit``. Contacts with a missing login are grouped as a single agent.
    """
    calls = dated_lead_calls(read_table(spark, data_dir, "call_log"))
    contacts = (
        with_flags(calls, read_flags(spark, data_dir))
        .filter(f"is_sale OR is_human AND NOT {IS_DROP}")
        .withColumn("agent_id", normalize_code("agent_id"))
    )
    deduplicated_contacts = distinct_calls(
        contacts, "lead_id", "call_date", "agent_id", "is_sale"
    )
    # Number each lead's sales, latest first. The share window sees only one row per sale and agent.
    return (
        with_following_aggregates(
            deduplicated_contacts,
            LEAD_KEYS,
            "call_date",
            "call_id",
            later_sales=("sum", "IF(is_sale, 1, NULL)"),
        )
        .selectExpr("*", "later_sales + int(is_sale) AS sale")
        .filter("sale > 0")
        .groupBy(*LEAD_KEYS, "sale", "agent_id")
        .agg(*aliased_columns(contacts="count(*)", closed="bool_or(is_sale)"))
        .selectExpr(
            "*", f"contacts / sum(contacts) {over(['sale', *LEAD_KEYS])} AS share"
        )
        .groupBy(*AGENT_KEYS)
        .agg(
            *aliased_columns(
                closed_sales="count_if(closed)", assisted_sales="count_if(NOT closed)"
            ),
            *aliased_columns(credit="sum(share)"),
        )
    )
