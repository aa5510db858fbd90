"""Lead analytics: distinct lead counts, dial frequency and outcomes."""

import math

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import create_scratch_dir
from ringledger.functions.codes import IS_DISCONNECTED, normalize_code
from ringledger.functions.expressions import aliased_columns, over
from ringledger.jobs.lead_sketches import LeadSketches
from ringledger.operators.joins import lookup
from ringledger.operators.logs import LEAD_KEYS, dated_lead_calls, distinct_calls
from ringledger.operators.ordering import top_n_per_group
from ringledger.operators.statuses import with_flags
from ringledger.sources.tables import read_flags, read_table


def lead_attempt_funnel(
    spark: SparkSession, data_dir: str, last_attempt: int = 10
) -> DataFrame:
    """Count contacts and sales by attempt number, to help decide when to stop dialing.

    The ``last_attempt`` bucket covers that attempt and all later ones. Its counts are the site's
    totals minus the earlier attempts, which avoids ranking all of a lead's calls.
    """
    dated_calls = dated_lead_calls(read_table(spark, data_dir, "call_log"))
    deduped_calls = distinct_calls(dated_calls, "lead_id", "call_date", "status")
    calls = with_flags(deduped_calls, read_flags(spark, data_dir))
    count_aggs = aliased_columns(
        calls="count(*)",
        human_calls="count_if(is_human)",
        sale_calls="count_if(is_sale)",
    )
    running_contacts = f"count_if(is_human) {over(LEAD_KEYS, 'attempt')}"
    early_attempts = (
        top_n_per_group(
            calls, LEAD_KEYS, "call_date, call_id", last_attempt - 1, "attempt"
        )
        .selectExpr("*", f"is_human AND {running_contacts} = 1 AS is_first_contact")
        .groupBy("call_center", "attempt")
        .agg(*count_aggs, *aliased_columns(first_contacts="count_if(is_first_contact)"))
    )
    site_totals = calls.groupBy("call_center").agg(
        *count_aggs,
        *aliased_columns(first_contacts="count(DISTINCT IF(is_human, lead_id, NULL))"),
    )
    metrics = ("calls", "human_calls", "sale_calls", "first_contacts")
    signed_counts = early_attempts.selectExpr(
        "call_center",
        *metrics,
        f"stack(2, attempt, 1, {last_attempt:d}, -1) AS (attempt, sign)",
    ).unionByName(
        site_totals.selectExpr("*", f"{last_attempt:d} AS attempt", "1 AS sign")
    )
    return (
        signed_counts.groupBy("call_center", "attempt")
        .agg(
            *aliased_columns(**{metric: f"sum(sign * {metric})" for metric in metrics})
        )
        .filter("calls > 0")
        .selectExpr("*", "human_calls / calls AS contact_rate")
    )


def disconnected_redials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads that were redialed after their number was found to be disconnected."""
    calls = dated_lead_calls(read_table(spark, data_dir, "call_log"))
    calls = calls.withColumn("status", normalize_code("status"))
    first_disconnects = (
        calls.filter(IS_DISCONNECTED)
        .groupBy(*LEAD_KEYS)
        .agg(*aliased_columns(first_adc_at="min(call_date)"))
    )
    later_calls = lookup(calls, first_disconnects, LEAD_KEYS).filter(
        "call_date > first_adc_at"
    )
    redials = distinct_calls(
        later_calls, "lead_id", "first_adc_at", "call_date", "status"
    )
    return redials.groupBy(*LEAD_KEYS, "first_adc_at").agg(
        *aliased_columns(
            redials="count(*)",
            adc_again=f"count_if({IS_DISCONNECTED})",
            last_call_at="max(call_date)",
            last_status="max_by(status, struct(call_date, call_id))",
        )
    )


def approx_distinct_leads(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate distinct leads per site and week, and overall, from daily sketches under ``path``."""
    sketches = LeadSketches(spark, path or create_scratch_dir(spark, "sketches"))
    sketches.update(read_table(spark, data_dir, "call_log"))
    return sketches.weeks_and_totals()


def approx_overdialed_leads(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: leads with an outsized share of a site's calls, such as test numbers.

    Every lead with at least ``share`` of the calls is returned, and none with less than half that.
    Only a frequent-items sketch per task and site is shuffled, instead of a count for every lead.
    """
    # Sketch error is at most 3.5 / max_tracked of the calls, well within a quarter of the share.
    max_tracked = math.ceil(40 / share)
    threshold = 0.75 * share
    top_k_expr = f"approx_top_k(lead_id, {math.ceil(2 / share)}, {max_tracked})"
    return (
        read_table(spark, data_dir, "call_log")
        .filter("lead_id IS NOT NULL")
        .groupBy("call_center")
        .agg(*aliased_columns(site_calls="count(*)", frequent=top_k_expr))
        .selectExpr(
            "call_center", "inline(frequent) AS (lead_id, approx_calls)", "site_calls"
        )
        .filter(f"approx_calls >= {threshold} * site_calls")
    )
