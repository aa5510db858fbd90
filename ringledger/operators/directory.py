"""Deduplicated views of the agent directory, so duplicate entries cannot cause join fan-out."""

from pyspark.sql import DataFrame

from ringledger.functions.codes import normalize_code
from ringledger.functions.expressions import aliased_columns

AGENT_KEYS = ["call_center", "agent_id"]
AGENT_DAY_KEYS = [*AGENT_KEYS, "log_date"]


def normalize_agent_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``agent_id`` and normalize the IDs so that login variants match."""
    return df.filter("agent_id IS NOT NULL").withColumn(
        "agent_id", normalize_code("agent_id")
    )


def listed_agents(dialer_users: DataFrame) -> DataFrame:
    """Return one row per listed agent, with an ``is_listed`` flag for use after an outer join."""
    return (
        normalize_agent_rows(dialer_users)
        .select(*AGENT_KEYS)
        .distinct()
        .selectExpr("*", "true AS is_listed")
    )


def agent_names(dialer_users: DataFrame) -> DataFrame:
    """Return one row per agent and distinct name, including null names."""
    return (
        normalize_agent_rows(dialer_users).select(*AGENT_KEYS, "full_name").distinct()
    )


def agent_attribute(dialer_users: DataFrame, column: str) -> DataFrame:
    """Return one row per agent with the minimum non-null value of ``column``."""
    return (
        normalize_agent_rows(dialer_users)
        .groupBy(*AGENT_KEYS)
        .agg(*aliased_columns(**{column: f"min({column})"}))
    )
