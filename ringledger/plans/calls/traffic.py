"""Call traffic by hour, peak concurrency, and call sampling for quality review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.codes import IS_DROP
from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import MAX_DURATION_SEC, plus_seconds, week_start
from ringledger.operators.directory import AGENT_KEYS, normalize_agent_rows
from ringledger.operators.grids import fill_missing_steps
from ringledger.operators.intervals import daily_peaks
from ringledger.operators.logs import distinct_calls
from ringledger.operators.ordering import top_n_per_group
from ringledger.operators.statuses import filter_by_flag, with_flags
from ringledger.sources.tables import read_system_flags, read_table


def hourly_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and contact rate per site for each of the 168 hours of the week."""
    calls = read_table(spark, data_dir, "call_log").filter("call_date IS NOT NULL")
    agg_exprs = {
        "total_calls": "count(*)",
        "human_answered_calls": "count_if(is_human)",
        "drop_calls": f"count_if({IS_DROP})",
    }
    counts = (
        with_flags(calls, read_system_flags(spark, data_dir))
        .groupBy(
            "call_center",
            *aliased_columns(hour="24 * weekday(call_date) + hour(call_date)"),
        )
        .agg(*aliased_columns(**agg_exprs))
    )
    filled_counts = fill_missing_steps(
        counts, ["call_center"], "hour", F.expr("sequence(0, 167)"), list(agg_exprs)
    )
    return filled_counts.selectExpr(
        "call_center",
        "int(hour DIV 24) + 1 AS day_of_week",
        "hour % 24 AS hour_of_day",
        *agg_exprs,
        "try_divide(human_answered_calls, total_calls) AS contact_rate",
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent calls per site and day, for line capacity planning."""
    calls = read_table(spark, data_dir, "call_log").filter(
        f"call_date IS NOT NULL AND length_in_sec BETWEEN 1 AND {MAX_DURATION_SEC}"
    )
    intervals = distinct_calls(calls, "call_date", "length_in_sec").withColumns(
        {
            "start_at": F.col("call_date"),
            "end_at": plus_seconds("call_date", "length_in_sec"),
        }
    )
    peaks = daily_peaks(intervals, ["call_center"])
    return peaks.withColumnsRenamed({"starts": "calls_started", "peak": "peak_calls"})


def call_review_sample(
    spark: SparkSession, data_dir: str, per_week: int = 3, seed: int = 42
) -> DataFrame:
    """Randomly sample human-answered calls per agent and week for quality review.

    Calls are ranked by a seeded hash of their key, so the sample is independent of row order.
    """
    calls = normalize_agent_rows(
        read_table(spark, data_dir, "call_log").filter("call_date IS NOT NULL")
    )
    human_answered = filter_by_flag(
        calls, read_system_flags(spark, data_dir), "is_human"
    )
    calls_with_week = human_answered.withColumn("week_start", week_start("call_date"))
    eligible = distinct_calls(calls_with_week, "agent_id", "week_start").selectExpr(
        "*", f"xxhash64({seed:d}L, call_center, call_id) AS lot"
    )
    group_keys = [*AGENT_KEYS, "week_start"]
    group_sizes = eligible.groupBy(*group_keys).agg(
        *aliased_columns(eligible_calls="count(*)")
    )
    sampled = top_n_per_group(eligible, group_keys, "lot, call_id", per_week, "pick")
    return sampled.join(group_sizes, group_keys).select(
        *group_keys, "pick", "call_id", "eligible_calls"
    )
