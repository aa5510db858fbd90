"""Estimate each agent's booking strength, adjusted for campaign difficulty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.files import materialize
from ringledger.frames import cached
from ringledger.functions.expressions import aliased_columns, over
from ringledger.operators.directory import AGENT_KEYS, normalize_agent_rows
from ringledger.operators.joins import broadcast_if_small
from ringledger.operators.logs import distinct_events
from ringledger.operators.statuses import with_flags
from ringledger.sources.tables import read_flags, read_table

_CAMPAIGN_KEYS = ["call_center", "campaign_id"]

# With a longer lineage, query planning takes more time than materializing the rates.
_PASSES_PER_PLAN = 3
_MAX_BROADCAST_CAMPAIGNS = 200_000


def _campaign_rates(agent_campaigns: DataFrame) -> DataFrame:
    """Return each campaign's bookings per event, normalized to an agent strength of 1."""
    return agent_campaigns.groupBy(*_CAMPAIGN_KEYS).agg(
        *aliased_columns(rate="sum(bookings) / sum(events * strength)")
    )


def _with_strength(agent_campaigns: DataFrame, rates: DataFrame) -> DataFrame:
    agent_window = over(AGENT_KEYS)
    return agent_campaigns.join(rates, _CAMPAIGN_KEYS).selectExpr(
        "*",
        f"(sum(bookings) {agent_window} + 1) / (sum(events * rate) {agent_window} + 1) AS strength",
    )


def campaign_adjusted_bookings(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Return each agent's ratio of actual to expected bookings for their campaigns; 1 is average.

    Campaign rates and agent strengths are fitted alternately. Add-one smoothing of the numerator and
    denominator shrinks the ratio towards 1 for agents with few events. The log is read once: each
    pass runs on data aggregated to one row per agent and campaign.
    """
    events = normalize_agent_rows(read_table(spark, data_dir, "agent_log")).filter(
        "campaign_id IS NOT NULL AND status IS NOT NULL"
    )
    flagged = with_flags(events, read_flags(spark, data_dir))
    agent_campaigns = materialize(
        distinct_events(flagged, "agent_id", "campaign_id", "is_sale")
        .groupBy(*AGENT_KEYS, "campaign_id")
        .agg(*aliased_columns(events="count(*)", bookings="count_if(is_sale)")),
        "cells",
    )
    # Partitioning by agent and caching avoids reshuffling these rows if the rates can be broadcast.
    # Spark cannot estimate the size of the rates before computing them, so count them explicitly.
    with cached(
        agent_campaigns.repartition(len(agent_campaigns.inputFiles()) + 1, *AGENT_KEYS)
    ) as partitioned:
        rates = _campaign_rates(partitioned.selectExpr("*", "1D AS strength"))
        can_broadcast = rates.count() <= _MAX_BROADCAST_CAMPAIGNS
        for iteration in range(2, passes + 1):
            strengths = _with_strength(
                partitioned, F.broadcast(rates) if can_broadcast else rates
            )
            rates = _campaign_rates(strengths)
            if iteration % _PASSES_PER_PLAN == 0 or iteration == passes:
                rates = materialize(rates, "rates")
    return (
        agent_campaigns.join(broadcast_if_small(rates), _CAMPAIGN_KEYS)
        .groupBy(*AGENT_KEYS)
        .agg(
            *aliased_columns(
                event_count="sum(events)",
                bookings="sum(bookings)",
                expected_bookings="sum(events * rate)",
            )
        )
        .selectExpr("*", "(bookings + 1) / (expected_bookings + 1) AS strength")
    )
