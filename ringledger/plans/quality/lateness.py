"""Late-arriving log rows and their impact on the report."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import is_late_arrival, seconds_between
from ringledger.operators.directory import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    normalize_agent_rows,
    listed_agents,
)
from ringledger.operators.histograms import with_percentiles
from ringledger.operators.logs import LOG_NAME
from ringledger.operators.statuses import with_flags
from ringledger.sources.tables import read_combined_logs, read_flags, read_table


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nightly-run counts with final counts for agent-days with late-arriving rows."""
    logs = normalize_agent_rows(
        read_combined_logs(spark, data_dir).filter("logged_at IS NOT NULL")
    )
    predicates = {
        "calls": "is_call",
        "events": "NOT is_call",
        "booked": "NOT is_call AND is_sale",
    }
    agg_exprs = {}
    for metric, predicate in predicates.items():
        agg_exprs[f"{metric}_seen"] = f"count_if({predicate} AND NOT is_late)"
        agg_exprs[f"{metric}_final"] = f"count_if({predicate})"
    return (
        with_flags(logs, read_flags(spark, data_dir))
        .withColumn("is_late", is_late_arrival("logged_at"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(*aliased_columns(**agg_exprs))
        .filter(
            "events_final > 0 AND (calls_seen < calls_final OR events_seen < events_final)"
        )
        .join(listed_agents(read_table(spark, data_dir, "dialer_users")), AGENT_KEYS)
        .selectExpr(*AGENT_DAY_KEYS, *agg_exprs, "events_seen = 0 AS was_missing")
    )


def write_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile write lag per site and log, to choose a safe start time for the nightly run."""
    group_keys = ["is_call", "call_center"]
    lag_histogram = (
        read_combined_logs(spark, data_dir)
        .filter("logged_at IS NOT NULL")
        .selectExpr(
            *group_keys,
            "IF(is_call, call_id, event_id) AS row_id",
            "logged_at",
            "written_at",
        )
        .distinct()
        .withColumns(
            {
                "lag_sec": seconds_between("logged_at", "written_at"),
                "is_late": is_late_arrival("logged_at"),
            }
        )
        .groupBy(*group_keys, "lag_sec")
        .agg(*aliased_columns(frequency="count(*)", missed="count_if(is_late)"))
    )
    return (
        with_percentiles(lag_histogram, group_keys, "lag_sec", p50=50, p99=99)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                row_count="sum(frequency)",
                median_lag_sec="max(p50)",
                p99_lag_sec="max(p99)",
                max_lag_sec="max(lag_sec)",
                early_rows="sum(IF(lag_sec < 0, frequency, 0))",
                missed_rows="sum(missed)",
            )
        )
        .selectExpr(f"{LOG_NAME} AS log_name", "* EXCEPT (is_call)")
    )
