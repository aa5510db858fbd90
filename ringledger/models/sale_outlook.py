"""Estimate the probability that further dialing results in a sale, given a lead's latest status."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.codes import normalize_code
from ringledger.functions.expressions import aliased_columns
from ringledger.models.absorption import FAILURE, GOAL, absorption_probabilities
from ringledger.operators.logs import LEAD_KEYS, dated_lead_calls, distinct_calls
from ringledger.operators.ordering import with_next
from ringledger.operators.statuses import with_flags
from ringledger.sources.tables import read_flags, read_table

_OUTLOOK_SCHEMA = "call_center STRING, status STRING, calls BIGINT, last_calls BIGINT, sale_chance DOUBLE"


def status_transitions(call_log: DataFrame) -> DataFrame:
    """Count transitions per site from ``status`` to ``next_status`` (null for a lead's last call)."""
    calls = dated_lead_calls(call_log).where("status IS NOT NULL")
    calls = calls.withColumn("status", normalize_code("status"))
    deduplicated = distinct_calls(calls, "lead_id", "call_date", "status")
    return (
        with_next(deduplicated, LEAD_KEYS, "call_date", "call_id", "status")
        .groupBy("call_center", "status", "next_status")
        .agg(*aliased_columns(calls="count(*)"))
    )


def status_sale_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of an eventual sale for each status, to help choose leads to recycle.

    Statuses form an absorbing Markov chain, solved per site. Each task receives only a site's
    observed transition counts, so memory scales with the number of distinct transitions.
    """

    # Nested functions are serialized with the tasks, so executors need only NumPy and pandas.
    def solve_site(site_transitions: pd.DataFrame) -> pd.DataFrame:
        last_call_mask = site_transitions["next_status"].isna()
        states = (
            site_transitions.assign(
                last_calls=site_transitions["calls"].where(last_call_mask, 0)
            )
            .groupby(["call_center", "status", "is_sale"], as_index=False)[
                ["calls", "last_calls"]
            ]
            .sum()
        )
        probabilities = absorption_probabilities(
            (
                row.status,
                GOAL if row.is_sale else FAILURE if is_last_call else row.next_status,
                row.calls,
            )
            for row, is_last_call in zip(site_transitions.itertuples(), last_call_mask)
        )
        return states.drop(columns="is_sale").assign(
            sale_chance=states["status"].map(probabilities)
        )

    transitions = status_transitions(read_table(spark, data_dir, "call_log"))
    flagged = with_flags(transitions, read_flags(spark, data_dir))
    per_site = flagged.select(*transitions.columns, "is_sale").groupBy("call_center")
    return per_site.applyInPandas(solve_site, _OUTLOOK_SCHEMA)
