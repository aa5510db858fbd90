"""Site totals and headcount over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.expressions import aliased_columns, over, sum_columns
from ringledger.functions.times import week_start
from ringledger.operators.directory import AGENT_KEYS
from ringledger.operators.grids import fill_missing_steps
from ringledger.operators.history import filter_attributed_rows, get_latest_records
from ringledger.operators.report import fill_missing_metrics
from ringledger.sources.tables import read_table


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by site and month, by site, by month and overall, after deduplicating reruns."""
    count_columns = (
        "total_calls",
        "human_answered_calls",
        "drop_calls",
        "booked_calls",
    )
    agent_months = (
        fill_missing_metrics(
            get_latest_records(read_table(spark, data_dir, "report_history"))
        )
        .groupBy(*AGENT_KEYS, *aliased_columns(month_start="trunc(log_date, 'month')"))
        .agg(
            *aliased_columns(
                agent_days="count(*)", dialer_hours="sum(total_dialer_time)"
            ),
            *sum_columns(*count_columns),
        )
    )
    return (
        agent_months.cube("call_center", "month_start")
        .agg(
            *aliased_columns(
                rollup_level="array('site_month', 'site', 'month', 'all')[grouping_id()]",
                agents="count(DISTINCT call_center, agent_id)",
            ),
            *sum_columns("agent_days", *count_columns, "dialer_hours"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def site_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's week-over-week change in calls and bookings, and its agent turnover."""
    prev_week_frame = "RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    prev_week_window = over(["call_center"], "week_start", prev_week_frame)

    def build_change_expr(metric: str) -> str:
        prev_total_expr = f"sum({metric}) {prev_week_window}"
        return f"try_divide({metric} - {prev_total_expr}, {prev_total_expr})"

    return (
        fill_missing_metrics(
            get_latest_records(read_table(spark, data_dir, "report_history"))
        )
        .withColumn("week_start", week_start("log_date"))
        .groupBy(*AGENT_KEYS, "week_start")
        .agg(*sum_columns("total_calls", "booked_calls"))
        .selectExpr(
            "*", f"count(*) {over(AGENT_KEYS, 'week_start', prev_week_frame)} AS stayed"
        )
        .groupBy("call_center", "week_start")
        .agg(
            *sum_columns("total_calls", "booked_calls", "stayed"),
            *aliased_columns(agents="count(*)"),
        )
        .selectExpr(
            "* EXCEPT (stayed)",
            f"{build_change_expr('total_calls')} AS calls_change",
            f"{build_change_expr('booked_calls')} AS booked_change",
            "agents - stayed AS agents_joined",
            f"coalesce(sum(agents) {prev_week_window}, 0) - stayed AS agents_left",
        )
    )


def agent_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per site, grouping agents into cohorts by their first active week."""
    history = read_table(spark, data_dir, "report_history")
    cohort_keys = ["call_center", "cohort_week"]
    active_counts = (
        filter_attributed_rows(history)
        .withColumn("week", week_start("log_date"))
        .select(*AGENT_KEYS, "week")
        .distinct()
        .selectExpr("*", f"min(week) {over(AGENT_KEYS)} AS cohort_week")
        .groupBy(*cohort_keys, "week")
        .agg(*aliased_columns(active_agents="count(*)"))
    )
    last_day = history.selectExpr("max(log_date)").scalar()
    weeks = F.sequence("cohort_week", last_day, F.expr("INTERVAL 7 DAYS"))
    cohort_size_expr = f"first(active_agents) {over(cohort_keys, 'week')}"
    return (
        fill_missing_steps(active_counts, cohort_keys, "week", weeks, ["active_agents"])
        .selectExpr(
            *cohort_keys,
            "int(datediff(week, cohort_week) DIV 7) AS weeks_since",
            f"{cohort_size_expr} AS cohort_size",
            "active_agents",
        )
        .selectExpr("*", "active_agents / cohort_size AS retention")
    )
