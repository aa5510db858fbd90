"""Agent metrics over time. Days loaded more than once are deduplicated to the latest load."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.expressions import aliased_columns, over, sum_columns
from ringledger.operators.directory import AGENT_KEYS, AGENT_DAY_KEYS
from ringledger.operators.histograms import histogram, with_median, with_rank_stats
from ringledger.operators.history import get_latest_records
from ringledger.operators.joins import lookup
from ringledger.operators.report import fill_missing_metrics
from ringledger.sources.tables import read_table


def agent_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and rates per agent, ranked by bookings across all sites."""
    scorecards = (
        fill_missing_metrics(
            get_latest_records(read_table(spark, data_dir, "report_history"))
        )
        .groupBy(*AGENT_KEYS, *aliased_columns(month_start="trunc(log_date, 'month')"))
        .agg(
            *aliased_columns(
                full_name="max_by(full_name, log_date)", report_days="count(*)"
            ),
            *sum_columns("total_calls", "human_answered_calls", "booked_calls"),
            *aliased_columns(dialer_hours="sum(total_dialer_time)"),
        )
    )
    return with_rank_stats(scorecards, ["month_start"], "booked_calls").selectExpr(
        *scorecards.columns,
        "try_divide(booked_calls, human_answered_calls) AS conversion_rate",
        "try_divide(booked_calls, dialer_hours) AS booked_per_hour",
        "place AS overall_rank",
        "share_below",
    )


def agent_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics per agent over the seven calendar days ending on each reported day."""
    rolling_window = over(AGENT_KEYS, "log_date", "RANGE 6 PRECEDING")
    return (
        fill_missing_metrics(
            get_latest_records(read_table(spark, data_dir, "report_history"))
        )
        .selectExpr(
            *AGENT_DAY_KEYS,
            f"count(*) {rolling_window} AS days_7d",
            f"sum(total_calls) {rolling_window} AS calls_7d",
            f"sum(booked_calls) {rolling_window} AS booked_7d",
            f"sum(total_dialer_time) {rolling_window} AS hours_7d",
        )
        .selectExpr("*", "try_divide(booked_7d, hours_7d) AS booked_per_hour_7d")
    )


def agent_booking_droughts(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find agents' streaks of at least ``min_days`` working days with no bookings, for coaching."""
    return (
        get_latest_records(read_table(spark, data_dir, "report_history"))
        .selectExpr(
            "*",
            f"count_if(NOT booked_calls <=> 0) {over(AGENT_KEYS, 'log_date')} AS run",
            f"lead(log_date) {over(AGENT_KEYS, 'log_date')} IS NULL AS is_latest",
        )
        .filter("booked_calls = 0")
        .groupBy(*AGENT_KEYS, "run")
        .agg(
            *aliased_columns(
                first_day="min(log_date)",
                last_day="max(log_date)",
                report_days="count(*)",
                total_calls="sum(coalesce(total_calls, 0))",
                ongoing="bool_or(is_latest)",
            )
        )
        .filter(f"report_days >= {min_days:d}")
        .drop("run")
    )


def agent_day_outliers(
    spark: SparkSession, data_dir: str, min_score: float = 5.0
) -> DataFrame:
    """Find agent-days whose call count is an outlier for their site.

    The score is the deviation from the site median in units of median absolute deviation (MAD),
    so the outliers themselves do not skew the baseline.
    """
    agent_days = get_latest_records(read_table(spark, data_dir, "report_history"))
    agent_days = agent_days.filter("total_calls IS NOT NULL").select(
        *AGENT_DAY_KEYS, "total_calls"
    )
    site_keys = ["call_center"]
    call_histogram = with_median(
        histogram(agent_days, site_keys, "total_calls"),
        site_keys,
        "total_calls",
        "site_median",
    )
    deviations = call_histogram.selectExpr(
        "*", "abs(total_calls - site_median) AS distance"
    )
    outlier_counts = (
        with_median(deviations, site_keys, "distance", "site_mad")
        .filter(f"site_mad > 0 AND distance > {min_score} * site_mad")
        .select(*site_keys, "total_calls", "site_median", "site_mad")
    )
    return lookup(agent_days, outlier_counts, [*site_keys, "total_calls"]).selectExpr(
        *agent_days.columns,
        "site_median",
        "site_mad",
        "(total_calls - site_median) / site_mad AS score",
    )
