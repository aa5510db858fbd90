"""Check the central report table for completeness and consistency with the logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.days import DayRange
from ringledger.functions.expressions import aliased_columns, over
from ringledger.functions.times import run_time
from ringledger.operators.directory import AGENT_DAY_KEYS
from ringledger.operators.history import get_latest_records
from ringledger.operators.report import reported_agent_days
from ringledger.operators.sites import active_rows, outage_covers
from ringledger.periods import FIRST_DAY, REPORT_DATE
from ringledger.sources.tables import read_dialer, read_table

_SITE_DAY_KEYS = ["call_center", "log_date"]


def report_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Reconcile stored call and booking counts with those recomputed from the logs, per agent-day."""
    history = read_table(spark, data_dir, "report_history")
    stored = get_latest_records(
        history.filter(F.col("log_date").between(first_day, last_day))
    )
    computed = reported_agent_days(
        read_dialer(spark, data_dir, DayRange(first_day, last_day))
    )
    metrics_expr = "struct(total_calls, booked_calls)"
    match_status_expr = """CASE WHEN computed IS NULL THEN 'stored_only'
                      WHEN stored IS NULL THEN 'computed_only'
                      WHEN stored = computed THEN 'same'
                      ELSE 'different' END"""
    return (
        stored.selectExpr(*AGENT_DAY_KEYS, f"{metrics_expr} AS stored")
        .join(
            computed.selectExpr(*AGENT_DAY_KEYS, f"{metrics_expr} AS computed"),
            AGENT_DAY_KEYS,
            "full",
        )
        .select(
            *AGENT_DAY_KEYS,
            *aliased_columns(
                stored_calls="stored.total_calls",
                computed_calls="computed.total_calls",
                stored_booked="stored.booked_calls",
                computed_booked="computed.booked_calls",
                verdict=match_status_expr,
            ),
        )
    )


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no stored rows per active site, counting days explained by outages."""
    history = read_table(spark, data_dir, "report_history")
    calendar = history.selectExpr("sequence(min(log_date), max(log_date))").scalar()
    missing_days = (
        active_rows(read_table(spark, data_dir, "site_registry"))
        .filter("call_center != ''")
        .select("call_center")
        .distinct()
        .withColumn("calendar", calendar)
        .selectExpr("call_center", "explode(calendar) AS log_date")
        .join(
            history.select("call_center", "log_date").distinct(),
            _SITE_DAY_KEYS,
            "left_anti",
        )
        .withColumn("run_at", run_time("log_date"))
    )
    outages = read_table(spark, data_dir, "site_outages").withColumnRenamed(
        "call_center", "site"
    )
    flagged_days = (
        missing_days.join(
            outages, F.expr(f"site = call_center AND {outage_covers('run_at')}"), "left"
        )
        .groupBy(*_SITE_DAY_KEYS)
        .agg(*aliased_columns(in_outage="count(outage_id) > 0"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    gap_key_expr = f"log_date - row_number() {over(['call_center'], 'log_date')}"
    return (
        flagged_days.selectExpr("*", f"{gap_key_expr} AS run")
        .groupBy("call_center", "run")
        .agg(
            *aliased_columns(
                gap_start="min(log_date)",
                gap_end="max(log_date)",
                missing_days="count(*)",
                outage_days="count_if(in_outage)",
            )
        )
        .drop("run")
    )
